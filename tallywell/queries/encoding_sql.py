"""DuckDB SQL for the encoders."""

from tallywell import questionnaire as q
from tallywell.plans.encode import LAYOUT
from tallywell.plans.features import CYCLIC_COLUMNS
from tallywell.queries import preparation_sql as derived
from tallywell.queries.tables_sql import (
    ANSWERS_CTE,
    UNPIVOTED_FEATURES_CTE,
    REQUESTS_CTE,
    unpivot_sql,
    format_each,
)

_RARE_GROUPED_COLUMNS = format_each(
    """CASE WHEN {0} IS NOT NULL AND count(DISTINCT {0}) OVER () > 10
        AND 20 * count(*) OVER (PARTITION BY {0}) < count({0}) OVER () THEN 'Rare' ELSE {0} END AS {0}""",
    q.OPEN_TEXT_COLUMNS,
)
_PRECEDING_ROWS_WINDOW = "OVER (PARTITION BY {0} ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ORDERED_STATISTIC = f"(coalesce(sum(label) {_PRECEDING_ROWS_WINDOW}, 0) + avg(label) OVER ()) / (count(*) {_PRECEDING_ROWS_WINDOW} + 1)"
_ANGLE = "2 * pi() * {0} / nullif(max({0}) OVER (), 0)"

RARE_GROUPED = (
    f"WITH {ANSWERS_CTE} SELECT response_id, {_RARE_GROUPED_COLUMNS} FROM answers"
)

ORDERED_TARGET_STATISTICS = f"""
WITH {ANSWERS_CTE} SELECT response_id, {format_each(_ORDERED_STATISTIC + " AS {0}", q.NOMINAL_COLUMNS)} FROM answers"""

REQUEST_TARGET_STATISTICS = f"""
WITH {ANSWERS_CTE}, {REQUESTS_CTE}, overall AS (SELECT avg(label) AS prior FROM answers)
SELECT request_id, {format_each("if(of_{0}.n >= 2, (of_{0}.s + prior) / (of_{0}.n + 1), prior) AS {0}", q.NOMINAL_COLUMNS)}
FROM (SELECT *, (SELECT prior FROM overall) AS prior FROM requests) AS requests
""" + format_each(
    """LEFT JOIN (SELECT {0} AS answer, count(*) AS n, sum(label) AS s FROM answers GROUP BY ALL) AS of_{0}
        ON of_{0}.answer IS NOT DISTINCT FROM requests.{0}""",
    q.NOMINAL_COLUMNS,
    " ",
)

REQUEST_INDICATORS = f"""
WITH {ANSWERS_CTE}, {REQUESTS_CTE}, categories AS (
    SELECT coalesce(list([column_name, answer] ORDER BY column_name, answer), []) AS known
    FROM (SELECT DISTINCT column_name, answer FROM ({unpivot_sql("answers", q.SINGLE_CHOICE_COLUMNS, "label")}))
    WHERE answer IS NOT NULL
)
SELECT request_id, [list_contains(given, category)::INT FOR category IN known] AS indicators
FROM (
    SELECT request_id, [{format_each("['{0}', {0}]", q.SINGLE_CHOICE_COLUMNS)}] AS given,
        (SELECT known FROM categories) AS known
    FROM requests
)"""

CYCLICAL_PAIRS = f"""
WITH {ANSWERS_CTE}
SELECT response_id, {format_each(f"sin({_ANGLE}) AS {{0}}_sin, cos({_ANGLE}) AS {{0}}_cos", CYCLIC_COLUMNS)}
FROM (SELECT response_id, {derived.SLEEP_COLUMNS}, {derived.CALENDAR_COLUMNS} FROM answers)"""

_FEATURE_VALUE = "COLUMNS(* EXCLUDE (row_id, label))"
_TRAINING_VALUE = f"CASE WHEN label BETWEEN 0 AND 3 AND isfinite({_FEATURE_VALUE}) THEN {_FEATURE_VALUE} END"
SCALED_FEATURES = f"""
SELECT row_id, label, CASE WHEN isfinite({_FEATURE_VALUE}) THEN ({_FEATURE_VALUE} - min({_TRAINING_VALUE}) OVER ())
    / coalesce(nullif(max({_TRAINING_VALUE}) OVER () - min({_TRAINING_VALUE}) OVER (), 0), 1) END
FROM feature_rows"""

FEATURE_SCREEN = f"""
WITH {UNPIVOTED_FEATURES_CTE}
SELECT feature, count(row_id) - count(x) AS missing_count, missing_count > 0 AS has_missing,
    min(x) AS min_value, max(x) AS max_value, count(DISTINCT x) <= 1 AS is_constant
FROM features LEFT JOIN (FROM feature_cells WHERE label BETWEEN 0 AND 3) USING (feature) GROUP BY feature"""

_SOURCES_CTE = f"""{derived.PREPARED_CTE}, sources AS MATERIALIZED (
    SELECT response_id, (SELECT label FROM answers WHERE answers.response_id = prepared.response_id) AS label,
        {derived.CALENDAR_COLUMNS}, {derived.SLEEP_COLUMNS}, {derived.AREA_COLUMNS}, {derived.CODE_COLUMNS},
        {derived.CONTACT_AND_PLAY_COLUMNS}, {derived.BREAKFAST_COLUMNS}, {_RARE_GROUPED_COLUMNS},
            {", ".join(q.FREQUENCY_COLUMNS[:-1])}
    FROM prepared
), frequencies AS ({unpivot_sql("sources", q.FREQUENCY_COLUMNS, "response_id, label")}
), levels AS (
    SELECT column_name, answer, row_number() OVER (PARTITION BY column_name ORDER BY min(response_id)) - 1 AS i
    FROM frequencies WHERE answer IS NOT NULL GROUP BY column_name, answer
), contrasts AS (
    SELECT response_id, label, column_name || '_' || j AS feature, i, j, k
    FROM frequencies LEFT JOIN levels USING (column_name, answer)
    JOIN (SELECT column_name, count(*) AS k, unnest(range(count(*) - 1)) AS j FROM levels GROUP BY column_name)
        USING (column_name)
)"""


def _terms_sql(name_template: str, value_template: str, columns: list[str]) -> str:
    return format_each(
        f"SELECT response_id, label, {name_template} AS feature, ({value_template})::DOUBLE AS x FROM sources",
        columns,
        " UNION ALL ",
    )


LINEAR_MATRIX = f"""
WITH {_SOURCES_CTE}, nominal AS ({unpivot_sql("sources", q.NOMINAL_COLUMNS, "response_id, label")}), terms AS (
    {_terms_sql("'{0}'", "{0}", LAYOUT.numeric)}
    UNION ALL {_terms_sql("'{0}_sin'", f"sin({_ANGLE})", CYCLIC_COLUMNS)}
    UNION ALL {_terms_sql("'{0}_cos'", f"cos({_ANGLE})", CYCLIC_COLUMNS)}
    UNION ALL SELECT response_id, label, feature, CASE i WHEN j THEN 1 WHEN k - 1 THEN -1 ELSE 0 END FROM contrasts
    UNION ALL SELECT response_id, label, column_name || '=' || category, (answer IS NOT DISTINCT FROM category)::INT
    FROM nominal JOIN (SELECT DISTINCT column_name, answer AS category FROM nominal WHERE answer IS NOT NULL)
        USING (column_name)
)
SELECT response_id, label, list((x - low) / if(high = low, 1, high - low) ORDER BY feature) AS features
FROM terms JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM terms GROUP BY feature) USING (feature)
GROUP BY ALL"""

TREE_MATRIX = f"""
WITH {_SOURCES_CTE}, terms AS (
    {_terms_sql("'{0}'", "{0}", LAYOUT.numeric)}
    UNION ALL {_terms_sql("'{0}'", _ORDERED_STATISTIC, LAYOUT.target_encoded)}
    UNION ALL SELECT response_id, label, feature, CASE WHEN i <= j THEN -1 WHEN i = j + 1 THEN i ELSE 0 END
    FROM contrasts
)
SELECT response_id, label, list(x ORDER BY feature) AS features FROM terms GROUP BY ALL"""
