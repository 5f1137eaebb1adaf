"""DuckDB SQL for the row sets that several queries start from.

The ``*_sql`` modules state what queries return in a second, independent way; the tests compare the two.
"""

from collections.abc import Iterable

from tallywell import questionnaire as q
from tallywell.functions.times import MONTHS


def text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def texts(values: Iterable[str]) -> str:
    return ", ".join(map(text, values))


def format_each(template: str, names: Iterable, joined_by: str = ", ") -> str:
    return joined_by.join(template.replace("{0}", str(name)) for name in names)


def unpivot_sql(table: str, columns: Iterable[str], keep: str) -> str:
    """One row per cell of the table, with ``column_name`` and the text ``answer``."""
    return format_each(
        f"SELECT {keep}, '{{0}}' AS column_name, {{0}}::VARCHAR AS answer FROM {table}",
        columns,
        " UNION ALL ",
    )


def bucket(rank: str, name: str) -> str:
    cuts = format_each(f"({rank} >= {{0}})::INT", q.AREA_CUT_POINTS[name], " + ")
    return f"CASE WHEN {rank} BETWEEN 1 AND 1909 THEN 1 + {cuts} END"


def _score(items: Iterable[str]) -> str:
    worst = {item: "Never" if item in q.REVERSED_ITEMS else "Always" for item in items}
    return " + ".join(
        f"CASE {item} WHEN 'Sometimes' THEN 1 WHEN '{worst[item]}' THEN 2 ELSE 0 END"
        for item in worst
    )


def _minute_of_day_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%I:%M%p')"
    is_clock = f"regexp_full_match({column}, '(0?[1-9]|1[0-2]):[0-5][0-9][aApP][mM]')"
    return (
        f"CASE WHEN {is_clock} THEN (60 * hour({parsed}) + minute({parsed}))::INT END"
    )


CLASS_NAMES = f"[{texts(q.CLASSES)}]"

# The consenting responses with their scores, class and parsed times.
ANSWERS_CTE = rf"""
scored AS (
    SELECT * REPLACE (if(isnan(safety_toplay_scale), NULL, safety_toplay_scale) AS safety_toplay_scale),
        {_score(q.EMOTIONAL_ITEMS)} AS emotional_score,
        {_score(q.BEHAVIOUR_ITEMS)} AS behaviour_score,
        {_minute_of_day_sql("sleeptime_ytd")} AS bed_clock
    FROM responses WHERE use_questionnaire = 'Yes'
), answers AS (
    SELECT * EXCLUDE (bed_clock),
        (emotional_score >= 10)::INT + 2 * (behaviour_score >= 6)::INT AS label,
        {CLASS_NAMES}[label + 1] AS wellbeing_class,
        CASE WHEN regexp_full_match(submitted, '\d{{4}}/\d\d/\d\d (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [aApP][mM] CES?T')
            THEN try_strptime(regexp_replace(submitted, ' CES?T', ''), '%Y/%m/%d %I:%M:%S %p') END AS submitted_at,
        CASE WHEN birth_year BETWEEN 1 AND 9999 AND birth_day BETWEEN 1 AND 31
            THEN try(make_date(birth_year, list_position([{texts(MONTHS)}], birth_month), birth_day)) END AS birth_date,
        bed_clock + if(bed_clock < 780, 1440, 0) AS sleep_minute,
        {_minute_of_day_sql("awaketime_today")} + 1440 AS awake_minute
    FROM scored
)"""

# The distinct form submissions with their lists joined.
_ARRAY_JOIN_TEMPLATE = "CASE WHEN {0} IS NOT NULL THEN coalesce(list_aggregate({0}, 'string_agg', ';'), '') END AS {0}"
REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT * REPLACE ({format_each(_ARRAY_JOIN_TEMPLATE, q.LIST_COLUMNS)}) FROM score_requests
)"""

# The numeric matrix in long form, and its complete labelled part.
UNPIVOTED_FEATURES_CTE = """
features AS (
    SELECT column_name AS feature, row_number() OVER () AS feature_no
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, label) FROM feature_rows)
), feature_cells AS (
    SELECT row_id, label, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, label))))
), complete_cells AS (
    SELECT * FROM feature_cells QUALIFY count(x) OVER (PARTITION BY row_id) = count(*) OVER (PARTITION BY row_id)
), training_cells AS (
    SELECT * FROM complete_cells WHERE label BETWEEN 0 AND 3
)"""
