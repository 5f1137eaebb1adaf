"""DuckDB SQL for the exact profiles."""

from tallywell import questionnaire as q
from tallywell.plans.explore import PROFILED_COLUMNS, PROFILED_TYPES
from tallywell.queries.tables_sql import (
    ANSWERS_CTE,
    CLASS_NAMES,
    unpivot_sql,
    format_each,
    texts,
)

_VALUE_COUNTS_CTE = f"""{ANSWERS_CTE}, cells AS ({unpivot_sql("answers", PROFILED_COLUMNS, "wellbeing_class")}),
counts AS (SELECT column_name, answer, count(*) AS n FROM cells WHERE answer IS NOT NULL GROUP BY ALL)"""
_ROW_COUNT = "(SELECT count(*) FROM answers)"
_COLUMN_METADATA = ", ".join(
    f"('{name}', {position}, '{data_type}')"
    for position, (name, data_type) in enumerate(PROFILED_TYPES.items(), 1)
)

COLUMN_PROFILE = f"""
WITH {_VALUE_COUNTS_CTE}
SELECT column_name, column_no, data_type, coalesce(sum(n), 0)::BIGINT AS non_null_count,
    {_ROW_COUNT} - coalesce(sum(n), 0)::BIGINT AS null_count, count(answer) AS distinct_count,
    first(answer ORDER BY n DESC, CASE WHEN data_type != 'string' THEN answer::DOUBLE END, answer) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (VALUES {_COLUMN_METADATA}) AS listed(column_name, column_no, data_type) LEFT JOIN counts USING (column_name)
GROUP BY column_name, column_no, data_type"""

NULL_COUNTS = (
    f"SELECT column_name, null_count FROM ({COLUMN_PROFILE}) WHERE null_count > 0"
)

CLASS_DISTRIBUTION = f"""
WITH {ANSWERS_CTE}
SELECT wellbeing_class, count(response_id) AS n, 100 * n / nullif({_ROW_COUNT}, 0) AS pct
FROM (SELECT unnest({CLASS_NAMES}) AS wellbeing_class) LEFT JOIN answers USING (wellbeing_class)
GROUP BY wellbeing_class"""

NUMERIC_SUMMARY = f"WITH {ANSWERS_CTE} " + format_each(
    """SELECT '{0}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {0}::DOUBLE AS x FROM answers) WHERE isfinite(x)""",
    q.NUMERIC_TYPES,
    " UNION ALL ",
)

VALUE_COUNTS = f"""
WITH {_VALUE_COUNTS_CTE}
SELECT *, CASE WHEN count(*) OVER (PARTITION BY column_name) < 50 THEN 100 * n / {_ROW_COUNT} END AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, answer) AS place
FROM counts"""

TOKEN_COUNTS = f"""
WITH {ANSWERS_CTE}
SELECT column_name, token, count(*) AS n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, token) AS place
FROM (SELECT column_name, unnest(string_split(answer, ';')) AS token FROM ({unpivot_sql("answers", q.LIST_COLUMNS, "label")}))
GROUP BY column_name, token"""

ANSWERS_BY_CLASS = f"""
WITH {_VALUE_COUNTS_CTE}
SELECT column_name, answer, wellbeing_class, count(*) AS n, 100 * count(*) / {_ROW_COUNT} AS pct
FROM cells
WHERE answer IS NOT NULL AND column_name NOT IN ({texts(q.ITEMS)})
    AND column_name IN (SELECT column_name FROM counts GROUP BY column_name HAVING count(*) < 50)
GROUP BY column_name, answer, wellbeing_class"""

MISSING_BY_CLASS = f"""
WITH {_VALUE_COUNTS_CTE}
SELECT column_name, wellbeing_class,
    count(*) FILTER (answer IS NULL OR column_name IN ({texts(q.ITEMS)}) AND answer NOT IN ({texts(q.ITEM_ANSWERS)}))
        AS missing_count,
    count(*) - missing_count AS present_count
FROM cells GROUP BY column_name, wellbeing_class QUALIFY sum(missing_count) OVER (PARTITION BY column_name) > 0"""

WELLBEING_BY_AREA = f"""
WITH {ANSWERS_CTE}
SELECT coalesce(areas.area_code, 'not found') AS area_code, areas.area_name, areas.area_rank, count(*) AS n,
    {format_each("count(*) FILTER (label = {0}) AS n_{0}", range(4))}, avg((label > 0)::INT) AS significant_share,
    avg(emotional_score) AS mean_emotional, avg(behaviour_score) AS mean_behaviour
FROM answers LEFT JOIN areas ON answers.area_code = areas.area_code GROUP BY ALL"""
