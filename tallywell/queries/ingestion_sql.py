"""DuckDB SQL for the ingestion queries."""

from tallywell import questionnaire as q
from tallywell.queries.tables_sql import format_each

_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'BIGINT', 'UBIGINT', 'VARCHAR'",
}


def _json_field_sql(key: str, data_type: str) -> str:
    cast_expr = f"try_cast(record ->> '$.{key}' AS {data_type})"
    return f"CASE WHEN json_type(record, '$.{key}') IN ({_JSON_TYPES[data_type]}) THEN {cast_expr} END"


_ARRAY_COLUMN_EXPRS = {
    q.ITEMS[0]: f"[{', '.join(q.ITEMS)}] AS item_answers",
    q.WEEK_COLUMNS[0]: f"[{', '.join(q.WEEK_COLUMNS)}] AS week_answers",
}
_OUTPUT_COLUMNS = ", ".join(
    _ARRAY_COLUMN_EXPRS.get(name, name)
    for name in q.RESPONSE_COLUMNS
    if name not in q.ITEMS[1:] + q.WEEK_COLUMNS[1:]
)
_PARSED_ANSWER_COLUMNS = ", ".join(
    f"{_json_field_sql(name, q.RESPONSE_TYPES[name])} AS {name}"
    for name in q.RESPONSE_COLUMNS[1:]
)
_TEXT_COLUMNS = [
    name for name, data_type in q.RESPONSE_TYPES.items() if data_type == "string"
]

_RECORDS_CTE = f"""
batches AS (
    SELECT batch_id, received_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body,
            '$[*]') END END AS elements
    FROM (SELECT DISTINCT * FROM response_batches)
), elements AS (
    SELECT batch_id, received_at, unnest(elements) AS record, generate_subscripts(elements, 1) AS position FROM batches
), records AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at, batch_id, position) = 1 AS is_first
    FROM (SELECT *, {_json_field_sql("ID", "bigint")} AS response_id FROM elements) WHERE response_id IS NOT NULL
), delivered AS (
    SELECT response_id, {_PARSED_ANSWER_COLUMNS}, batch_id
    FROM records WHERE is_first
)"""

INGESTED_STORE = (
    f"WITH {_RECORDS_CTE} SELECT {_OUTPUT_COLUMNS}, batch_id FROM delivered"
)

MERGED_STORE = f"""
WITH {_RECORDS_CTE}
SELECT {_OUTPUT_COLUMNS}, NULL::BIGINT AS batch_id FROM responses
UNION ALL SELECT {_OUTPUT_COLUMNS}, batch_id FROM delivered ANTI JOIN responses USING (response_id)"""

BATCH_AUDIT = f"""
WITH {_RECORDS_CTE}
SELECT batch_id, readable, record_count, record_count - count(response_id) AS invalid_count,
    count(*) FILTER (is_first) AS accepted_count, count(*) FILTER (NOT is_first) AS repeated_count
FROM (SELECT batch_id, elements IS NOT NULL AS readable, coalesce(len(elements), 0) AS record_count FROM batches)
LEFT JOIN records USING (batch_id) GROUP BY batch_id, readable, record_count"""

RESPONSES_AFTER_CSV = f"""
SELECT {_OUTPUT_COLUMNS} FROM (
    SELECT * REPLACE (if(isnan(safety_toplay_scale), NULL, safety_toplay_scale) AS safety_toplay_scale,
        {format_each("nullif({0}, '') AS {0}", _TEXT_COLUMNS)})
    FROM responses
)"""
