"""Row-level columns derived from a single questionnaire response: its class, times, codes and flags.

Each feature group maps column names to Spark SQL expressions, so any combination is a single
projection, works on streaming DataFrames and needs no shuffle.
"""

from pyspark.sql import DataFrame

from tallywell import questionnaire as q
from tallywell.functions import times
from tallywell.functions.answers import (
    bucket,
    ordinal_decode,
    ordinal_encode,
    recode,
    scale_score,
    truncate_to_bigint,
    parse_integer,
)
from tallywell.functions.lists import (
    contains_text,
    has_token,
    equals_option,
    contains_keyword,
    token_count,
)
from tallywell.functions.sql import extend
from tallywell.operators.cleaning import find_matching_columns

PARSED_TIME_EXPRS = {
    "submitted_at": times.parse_timestamp_12h("submitted"),
    "birth_date": times.date_from_parts("birth_year", "birth_month", "birth_day"),
    "sleep_minute": times.bed_minute(times.parse_minute_of_day_12h("sleeptime_ytd")),
    "awake_minute": times.waking_minute(
        times.parse_minute_of_day_12h("awaketime_today")
    ),
}

CALENDAR_PART_EXPRS = {
    **times.calendar_parts("date(submitted_at)", "submitted"),
    **times.calendar_parts("birth_date", "born"),
}
CALENDAR_EXPRS = {
    "age": times.age_in_years("birth_date", "date(submitted_at)"),
    "born_year": f"year(birth_date) - {q.FIRST_BIRTH_YEAR}",
    **CALENDAR_PART_EXPRS,
}

SLEEP_EXPRS = {
    "hours_slept": times.elapsed_hours("sleep_minute", "awake_minute"),
    "sleep_hour": times.clock_hour("sleep_minute"),
    "awake_hour": times.clock_hour("awake_minute"),
    "sleep_halfhour": times.half_hour_flag("sleep_minute"),
    "awake_halfhour": times.half_hour_flag("awake_minute"),
}
# Maps the fitted rank encodings of the two time-of-day answers to their source columns.
TIME_CODE_SOURCES = {"sleep_code": "sleep_minute", "awake_code": "awake_minute"}
CYCLIC_COLUMNS = (*TIME_CODE_SOURCES, "sleep_hour", "awake_hour", *CALENDAR_PART_EXPRS)

# These expressions require area_rank to be an integer.
AREA_BUCKET_EXPRS = {
    name: bucket("area_rank", cut_points, q.AREA_RANK_RANGE)
    for name, cut_points in q.AREA_CUT_POINTS.items()
}

RECODE_EXPRS = {
    **{name: ordinal_encode(name, q.YES_NO_ANSWERS) for name in q.YES_NO_COLUMNS},
    "study_year": ordinal_encode("study_year", q.STUDY_YEARS),
    "fruitveg_ytd": recode("fruitveg_ytd", q.FRUIT_CODES),
    **{name: ordinal_encode(name, q.AGREEMENT_ANSWERS) for name in q.AGREEMENT_COLUMNS},
    **{name: ordinal_encode(name, answers) for name, answers in q.PLAY_ANSWERS.items()},
    **{name: name for name in ("brush_teeth_ytd", *q.SCALE_COLUMNS)},
    "safety_toplay_scale": truncate_to_bigint("safety_toplay_scale"),
}

RECODED_TEXT_COLUMNS = tuple(
    name for name in RECODE_EXPRS if name not in q.NUMERIC_TYPES
)

_CONTACT, _BREAKFAST, _PLAY = q.LIST_COLUMNS

# The options and keywords that set each flag. Misspellings are intentional and match the children's answers.
CONTACT_AND_PLAY_EXPRS = {
    "num_contact_methods": token_count(_CONTACT),
    "num_play_places": token_count(_PLAY),
    "contact_by_phone": contains_text(_CONTACT, "phone"),
    "contact_by_visit": contains_text(_CONTACT, "social distance"),
    "contact_by_social_media": contains_text(_CONTACT, "social media"),
    "contact_by_game": contains_text(_CONTACT, "games"),
    "play_in_house": has_token(_PLAY, "In my house"),
    "play_in_garden": has_token(_PLAY, "In my garden"),
    "play_in_grass_area": has_token(_PLAY, "On a local grassy area"),
    "play_in_bushes": has_token(_PLAY, "In a place with bushes, trees and flowers"),
    "play_in_street": has_token(_PLAY, "In the street", "on my street"),
    "play_in_playground": has_token(_PLAY, "In my school playground"),
    "play_in_woods": contains_keyword(_PLAY, "woods"),
    "play_in_field": contains_keyword(_PLAY, "field"),
    "play_in_bike_or_park": contains_keyword(_PLAY, "bike", "park"),
    "play_near_water": contains_keyword(
        _PLAY, "beach", "river", "stream", "lake", "canal", "water"
    ),
}
BREAKFAST_KEYWORDS = {
    "bread_brk": (
        "toast",
        "sandwich",
        "bread",
        "bagel",
        "au choc",
        "pano",
        "croissant",
        "brioch",
        "crumpet",
        "bun",
        "danish",
        "roll",
        "muffins",
        "bacon bap",
    ),
    "fruits_brk": (
        "fruit",
        "strawberries",
        "strawberreis",
        "apple",
        "healthy shake",
        "smoothy",
    ),
    "yogurt_brk": ("yoghurt", "yogurt"),
    "cooked_brk": (
        "cooked",
        "omlet",
        "boiled",
        "rice",
        "beans",
        "porige",
        "egg",
        "portage",
        "pancake",
        "pankaces",
        "waffle",
    ),
    "snacks_brk": (
        "snacks",
        "finger",
        "pop tarts",
        "biscuits",
        "marshmallow",
        "nutella",
        "crackerbread",
    ),
}
BREAKFAST_EXPRS = {
    "num_breakfast": token_count(_BREAKFAST),
    **{
        name: contains_keyword(_BREAKFAST, *keywords)
        for name, keywords in BREAKFAST_KEYWORDS.items()
    },
    "sugary_cereal_brk": contains_text(_BREAKFAST, "Sugary cereal"),
    "nothing_brk": equals_option(_BREAKFAST, "Nothing"),
    "healthy_cereal_brk": has_token(
        _BREAKFAST,
        "cereal",
        "GRANOLA",
        "Shreddies",
        "Healthy cereal e.g. porridge, weetabix, readybrek, muesli, branflakes, cornflakes",
    ),
}


def filter_consenting(responses_df: DataFrame) -> DataFrame:
    """Keep only responses whose respondent consented to their use."""
    return responses_df.filter("use_questionnaire = 'Yes'")


def with_target(responses_df: DataFrame) -> DataFrame:
    """Add the two scale scores and the target class, as a numeric ``label`` and a ``wellbeing_class`` name."""
    score_exprs = {
        f"{scale}_score": scale_score(
            find_matching_columns(responses_df, f"_{scale}_wellbeing$"),
            q.ITEM_ANSWERS,
            q.REVERSED_ITEMS,
        )
        for scale in ("emotional", "behaviour")
    }
    label_expr = f"int(emotional_score >= {q.EMOTIONAL_THRESHOLD}) + 2 * int(behaviour_score >= {q.BEHAVIOUR_THRESHOLD})"
    labelled_df = extend(extend(responses_df, score_exprs), {"label": label_expr})
    return extend(labelled_df, {"wellbeing_class": ordinal_decode("label", q.CLASSES)})


def with_parsed_times(responses_df: DataFrame) -> DataFrame:
    """Add the submission time, birth date, bedtime and wake time, parsed from their raw strings."""
    return extend(responses_df, PARSED_TIME_EXPRS)


def with_area_buckets(df: DataFrame) -> DataFrame:
    """Parse the string ``area_rank`` as an integer and recompute its decile, quintile and quartile."""
    return extend(
        extend(df, {"area_rank": parse_integer("area_rank")}), AREA_BUCKET_EXPRS
    )


def with_all_features(prepared_df: DataFrame) -> DataFrame:
    """Add all features that need no fitting to prepared rows; recoded answers overwrite their source columns."""
    return extend(
        with_area_buckets(prepared_df),
        {
            **CALENDAR_EXPRS,
            **SLEEP_EXPRS,
            **RECODE_EXPRS,
            **CONTACT_AND_PLAY_EXPRS,
            **BREAKFAST_EXPRS,
        },
    )
