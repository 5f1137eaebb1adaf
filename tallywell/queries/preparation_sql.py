"""DuckDB SQL for cleaning and feature engineering. The ``*_COLUMNS`` apply to both raw and prepared rows."""

from tallywell import questionnaire as q
from tallywell.plans.features import RECODED_TEXT_COLUMNS
from tallywell.plans.prepare import ANSWER_COLUMNS
from tallywell.queries.tables_sql import (
    ANSWERS_CTE,
    REQUESTS_CTE,
    bucket,
    unpivot_sql,
    format_each,
    texts,
)


def _parse_rank_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}(\.[0-9]+)?') THEN split_part({column}, '.', 1)::INT END"


def _has_token_sql(column: str, *tokens: str) -> str:
    trimmed_expr = (
        rf"regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
    )
    return f"list_has_any(string_split({trimmed_expr}, ';'), [{texts(tokens)}])::INT"


def _calendar_parts_sql(column: str, prefix: str) -> str:
    return f"""month({column})::INT AS {prefix}_month, quarter({column})::INT AS {prefix}_quarter,
    week({column})::INT AS {prefix}_week, isodow({column})::INT - 1 AS {prefix}_day_of_week,
    day({column})::INT AS {prefix}_day_of_month, dayofyear({column})::INT AS {prefix}_day_of_year"""


def _ordinal_encode_sql(column: str, categories: tuple[str, ...]) -> str:
    return f"list_position([{texts(categories)}], {column}) - 1 AS {column}"


def _select_per_response(columns: str) -> str:
    return f"WITH {ANSWERS_CTE} SELECT response_id, {columns} FROM answers"


AREA_COLUMNS = f"{_parse_rank_sql('area_rank')} AS area_rank, " + ", ".join(
    f"{bucket(_parse_rank_sql('area_rank'), name)} AS {name}"
    for name in q.AREA_CUT_POINTS
)
CALENDAR_COLUMNS = f"""floor((submitted_at::DATE - birth_date) / 365.2425)::INT AS age,
    year(birth_date)::INT - 2007 AS born_year, {_calendar_parts_sql("submitted_at", "submitted")},
        {_calendar_parts_sql("birth_date", "born")}"""
SLEEP_COLUMNS = "(awake_minute - sleep_minute) / 60 AS hours_slept, " + ", ".join(
    format_each(template, ["sleep", "awake"])
    for template in (
        "{0}_minute % 1440 // 60 AS {0}_hour",
        "CASE {0}_minute % 60 WHEN 0 THEN 0 WHEN 30 THEN 1 END AS {0}_halfhour",
        "CASE WHEN {0}_minute IS NOT NULL THEN (dense_rank() OVER (ORDER BY {0}_minute) - 1)::INT END AS {0}_code",
    )
)
CODE_COLUMNS = ", ".join(
    [
        *(_ordinal_encode_sql(name, q.YES_NO_ANSWERS) for name in q.YES_NO_COLUMNS),
        _ordinal_encode_sql("study_year", q.STUDY_YEARS),
        """CASE WHEN fruitveg_ytd = 'No' THEN 0 WHEN fruitveg_ytd IN ('1 Piece', '1') THEN 1
            WHEN fruitveg_ytd IN ('2 Or More Fruit and Veg', '2') THEN 2 END AS fruitveg_ytd""",
        *(
            _ordinal_encode_sql(name, q.AGREEMENT_ANSWERS)
            for name in q.AGREEMENT_COLUMNS
        ),
        *(_ordinal_encode_sql(*item) for item in q.PLAY_ANSWERS.items()),
        "brush_teeth_ytd",
        "try_cast(trunc(safety_toplay_scale) AS BIGINT) AS safety_toplay_scale",
        *q.SCALE_COLUMNS[1:],
    ]
)
CONTACT_AND_PLAY_COLUMNS = f"""
    len(string_split(method_of_keepintouch, ';'))::INT AS num_contact_methods,
    len(string_split(type_of_play_places, ';'))::INT AS num_play_places,
    (method_of_keepintouch LIKE '%phone%')::INT AS contact_by_phone,
    (method_of_keepintouch LIKE '%social distance%')::INT AS contact_by_visit,
    (method_of_keepintouch LIKE '%social media%')::INT AS contact_by_social_media,
    (method_of_keepintouch LIKE '%games%')::INT AS contact_by_game,
    {_has_token_sql("type_of_play_places", "In my house")} AS play_in_house,
    {_has_token_sql("type_of_play_places", "In my garden")} AS play_in_garden,
    {_has_token_sql("type_of_play_places", "On a local grassy area")} AS play_in_grass_area,
    {_has_token_sql("type_of_play_places", "In a place with bushes, trees and flowers")} AS play_in_bushes,
    {_has_token_sql("type_of_play_places", "In the street", "on my street")} AS play_in_street,
    {_has_token_sql("type_of_play_places", "In my school playground")} AS play_in_playground,
    (type_of_play_places ILIKE '%woods%')::INT AS play_in_woods,
    (type_of_play_places ILIKE '%field%')::INT AS play_in_field,
    regexp_matches(lower(type_of_play_places), 'bike|park')::INT AS play_in_bike_or_park,
    regexp_matches(lower(type_of_play_places), 'beach|river|stream|lake|canal|water')::INT AS play_near_water"""
_HEALTHY_CEREAL = (
    "Healthy cereal e.g. porridge, weetabix, readybrek, muesli, branflakes, cornflakes"
)
# Keyword regex for each food category. Misspellings are intentional and match the children's answers.
_FOOD_PATTERNS = {
    "bread_brk": "toast|sandwich|bread|bagel|au choc|pano|croissant|brioch|crumpet|bun|danish|roll|muffins|bacon bap",
    "fruits_brk": "fruit|strawberries|strawberreis|apple|healthy shake|smoothy",
    "yogurt_brk": "yoghurt|yogurt",
    "cooked_brk": "cooked|omlet|boiled|rice|beans|porige|egg|portage|pancake|pankaces|waffle",
    "snacks_brk": "snacks|finger|pop tarts|biscuits|marshmallow|nutella|crackerbread",
}
_FOOD_FLAG_EXPRS = (
    f"regexp_matches(lower(breakfast_ytd), '{pattern}')::INT AS {name}"
    for name, pattern in _FOOD_PATTERNS.items()
)
BREAKFAST_COLUMNS = f"""
    len(string_split(breakfast_ytd, ';'))::INT AS num_breakfast, {", ".join(_FOOD_FLAG_EXPRS)},
    (breakfast_ytd LIKE '%Sugary cereal%')::INT AS sugary_cereal_brk, (breakfast_ytd = 'Nothing')::INT AS nothing_brk,
    {_has_token_sql("breakfast_ytd", "cereal", "GRANOLA", "Shreddies", _HEALTHY_CEREAL)} AS healthy_cereal_brk"""

WELLBEING_TARGET = _select_per_response(
    "emotional_score, behaviour_score, label, wellbeing_class"
)
PARSED_TIMES = _select_per_response(
    "submitted_at, birth_date, sleep_minute, awake_minute"
)
AREA_BUCKETS = _select_per_response(AREA_COLUMNS)
CALENDAR_FEATURES = _select_per_response(CALENDAR_COLUMNS)
SLEEP_FEATURES = _select_per_response(SLEEP_COLUMNS)
RECODED_ANSWERS = _select_per_response(CODE_COLUMNS)
CONTACT_AND_PLAY_FLAGS = _select_per_response(CONTACT_AND_PLAY_COLUMNS)
BREAKFAST_FLAGS = _select_per_response(BREAKFAST_COLUMNS)

UNMAPPED_ANSWERS = f"""
WITH {ANSWERS_CTE}, recoded AS (SELECT response_id, {CODE_COLUMNS} FROM answers)
SELECT column_name, raw.answer, count(*) AS n
FROM ({unpivot_sql("answers", RECODED_TEXT_COLUMNS, "response_id")}) AS raw
JOIN ({unpivot_sql("recoded", RECODED_TEXT_COLUMNS, "response_id")}) AS coded USING (response_id, column_name)
WHERE raw.answer IS NOT NULL AND coded.answer IS NULL GROUP BY ALL"""

_DEDUP_COLUMNS = f"{', '.join(ANSWER_COLUMNS)}, wellbeing_class"
REMOVED_DUPLICATES = f"""
WITH {ANSWERS_CTE}
SELECT response_id, min(response_id) OVER copies AS kept_response_id, count(*) OVER copies AS group_size
FROM answers WINDOW copies AS (PARTITION BY {_DEDUP_COLUMNS}) QUALIFY response_id > kept_response_id"""

_MODE = "(SELECT {0} FROM kept WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"
_IMPUTED_BUCKET_EXPRS = (
    f"if({name} = 'not found', ({bucket('usual_rank', name)})::VARCHAR, {name}) AS {name}"
    for name in q.AREA_CUT_POINTS
)
PREPARED_CTE = f"""{ANSWERS_CTE}, kept AS MATERIALIZED (
    SELECT * REPLACE (nullif(area_rank, 'not found') AS area_rank)
    FROM (SELECT min(response_id) AS response_id, {_DEDUP_COLUMNS} FROM answers GROUP BY ALL)
), filled AS (
    SELECT response_id, {format_each(f"coalesce({{0}}, {_MODE}) AS {{0}}", ANSWER_COLUMNS)}, wellbeing_class,
        (SELECT {_parse_rank_sql("area_rank")} FROM {_MODE.format("area_rank")}) AS usual_rank
    FROM kept
), prepared AS MATERIALIZED (SELECT * EXCLUDE (usual_rank) REPLACE ({", ".join(_IMPUTED_BUCKET_EXPRS)}) FROM filled)"""
PREPARED_ROWS = f"WITH {PREPARED_CTE} SELECT * FROM prepared"
_FILL_VALUE = (
    f"SELECT '{{0}}' AS column_name, {{0}}::VARCHAR AS fill_value FROM {_MODE}"
)
FILL_VALUES = (
    f"WITH {PREPARED_CTE} {format_each(_FILL_VALUE, ANSWER_COLUMNS, ' UNION ALL ')}"
)

_FORM_TEXT_EXPRS = {
    "submitted_at": "strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS submitted",
    "sleep_minute": "'1900-01-01 ' || sleeptime_ytd AS sleeptime_ytd",
    "awake_minute": "'1900-01-01 ' || awaketime_today AS awaketime_today",
    **{
        name: f"({bucket('area_rank', name)})::VARCHAR AS {name}"
        for name in q.AREA_CUT_POINTS
    },
}
FORM_INPUTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, {", ".join(_FORM_TEXT_EXPRS.get(name, f"{name}::VARCHAR AS {name}") for name in ANSWER_COLUMNS)}
FROM requests LEFT JOIN areas USING (area_code)"""
