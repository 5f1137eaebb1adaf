"""DuckDB SQL for the expected output of the streaming jobs once all available data is processed."""

from tallywell import questionnaire as q
from tallywell.queries.tables_sql import (
    ANSWERS_CTE,
    CLASS_NAMES,
    unpivot_sql,
    format_each,
)
from tallywell.streaming.monitoring import MONITORED_COLUMNS

DAILY_CLASSES = f"""
WITH {ANSWERS_CTE}
SELECT submitted_at::DATE AS survey_date, wellbeing_class, count(*) AS n,
    avg(emotional_score) AS mean_emotional, avg(behaviour_score) AS mean_behaviour
FROM answers WHERE submitted_at IS NOT NULL GROUP BY ALL"""

_SINGLE_VALUE_COLUMNS = [
    name for name in MONITORED_COLUMNS if name not in q.LIST_COLUMNS
]
UNSEEN_ANSWERS = f"""
WITH {ANSWERS_CTE}, known AS (
    {unpivot_sql("answers", _SINGLE_VALUE_COLUMNS, "label")}
    {format_each("UNION ALL SELECT label, '{0}', unnest(string_split({0}, ';')) FROM answers", q.LIST_COLUMNS, " ")}
), given AS (
    {unpivot_sql("score_requests", _SINGLE_VALUE_COLUMNS, "request_id, requested_at")}
    {format_each("UNION ALL SELECT request_id, requested_at, '{0}', unnest({0}) FROM score_requests", q.LIST_COLUMNS, " ")}
)
SELECT requested_at::DATE AS request_date, column_name, answer, count(DISTINCT request_id) AS requests
FROM given ANTI JOIN known USING (column_name, answer) WHERE answer IS NOT NULL GROUP BY ALL"""

_MINUTE_OF_DAY = """CASE WHEN regexp_full_match({0}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN 60 * {0}[1:2]::INT + {0}[4:5]::INT END"""
_TERMS = (
    "intercept",
    "age",
    "hours_slept",
    "area_rank",
    "brush_teeth_ytd",
    *q.SCALE_COLUMNS,
)
LINEAR_PREDICTIONS = f"""
WITH inputs AS (
    SELECT DISTINCT request_id, area_rank, brush_teeth_ytd, {", ".join(q.SCALE_COLUMNS)}, 1 AS intercept,
        floor((requested_at::DATE - birth_date) / 365.2425) AS age, {_MINUTE_OF_DAY.format("sleeptime_ytd")} AS bed,
        ({_MINUTE_OF_DAY.format("awaketime_today")} + 1440 - bed - if(bed < 780, 1440, 0)) / 60 AS hours_slept
    FROM score_requests LEFT JOIN areas USING (area_code)
), scaled AS (
    SELECT *, if(term = 'intercept', 1, (x - scale_min) / (scale_max - scale_min)) AS z
    FROM inputs UNPIVOT INCLUDE NULLS (x FOR term IN ({", ".join(_TERMS)})) JOIN linear_terms USING (term)
), margins AS (
    SELECT request_id, CASE WHEN count(z) = count(*) THEN [{format_each("sum(w_{0} * z)", range(4))}] END AS margin
    FROM scaled GROUP BY request_id
)
SELECT request_id, {CLASS_NAMES}[list_position(margin, list_max(margin))] AS predicted,
    {format_each("chance[{0} + 1] / list_sum(chance) AS p_{0}", range(4))}
FROM (SELECT *, [1 / (1 + exp(-m)) FOR m IN margin] AS chance FROM margins)"""
