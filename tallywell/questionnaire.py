"""Questionnaire schemas, answer vocabularies, scoring rules and target classes."""

SEED = 120

# Class names, indexed by label.
CLASSES = (
    "normal",
    "emotional_significant",
    "behaviour_significant",
    "emotional_and_behaviour_significant",
)
PROBABILITY_COLUMNS = tuple(f"p_{label}" for label in range(len(CLASSES)))

# The two wellbeing scales: their items, item scoring and the minimum total scores that count as significant.
EMOTIONAL_ITEMS = (
    "felt_lonely_emotional_wellbeing",
    "cry_a_lot_emotional_wellbeing",
    "unhappy_emotional_wellbeing",
    "nobody_likes_me_emotional_wellbeing",
    "worry_lots_emotional_wellbeing",
    "trouble_sleep_emotional_wellbeing",
    "wakeup_night_emotional_wellbeing",
    "shy_emotional_wellbeing",
    "scared_emotional_wellbeing",
    "worry_at_school_emotional_wellbeing",
)
BEHAVIOUR_ITEMS = (
    "angry_behaviour_wellbeing",
    "lose_temper_behaviour_wellbeing",
    "hit_when_angry_behaviour_wellbeing",
    "hurt_people_behaviour_wellbeing",
    "calm_behaviour_wellbeing",
    "break_things_purposefully_behaviour_wellbeing",
)
ITEMS = EMOTIONAL_ITEMS + BEHAVIOUR_ITEMS
REVERSED_ITEMS = ("calm_behaviour_wellbeing",)
ITEM_ANSWERS = ("Never", "Sometimes", "Always")
EMOTIONAL_THRESHOLD = 10
BEHAVIOUR_THRESHOLD = 6

SCALE_COLUMNS = (
    "safety_toplay_scale",
    "health_scale",
    "school_scale",
    "family_scale",
    "friends_scale",
    "looks_scale",
    "life_scale",
)
YES_NO_COLUMNS = (
    "read_info_sheet",
    "school_health_records",
    "other_children_inhouse",
    "easywalk_topark",
    "easywalk_somewhere",
    "garden",
    "keep_in_touch_family_outside_household",
    "keep_in_touch_friends",
)
AGREEMENT_COLUMNS = (
    "doingwell_schoolwork",
    "lots_of_choices_important",
    "lots_of_things_good_at",
    "feel_partof_community",
)
WEEK_COLUMNS = (
    "sports_in_week",
    "internet_in_week",
    "tired_in_week",
    "concentrate_in_week",
    "softdrink_in_week",
    "sugarsnack_in_week",
    "takeawayfood_in_week",
)
UNORDERED_COLUMNS = ("gender", "going_school", "homespace_relax")
LIST_COLUMNS = ("method_of_keepintouch", "breakfast_ytd", "type_of_play_places")

# Ordinal categories; each answer is encoded by its position.
YES_NO_ANSWERS = ("No", "Yes")
STUDY_YEARS = ("Year 3", "Year 4", "Year 5", "Year 6")
AGREEMENT_ANSWERS = (
    "Strongly disagree",
    "Disagree",
    "Don't agree or disagree",
    "Agree",
    "Strongly agree",
)
PLAY_ANSWERS = {
    "outdoorplay_freq": (
        "I don't play",
        "Hardly ever",
        "A few days each week",
        "Most days",
    ),
    "enoughtime_toplay": (
        "No, I need a lot more",
        "No, I would like to have a bit more",
        "Yes, it's just about enough",
        "Yes, I have loads",
    ),
    "play_inall_places": (
        "I can hardly play in any of the places I would like to",
        "I can only play in a few places I would like to",
        "I can play in some of the places I would like to",
        "I can play in all the places I would like to",
    ),
}
FRUIT_CODES = {"No": 0, "1 Piece": 1, "1": 1, "2 Or More Fruit and Veg": 2, "2": 2}

PLAY_COLUMNS = tuple(PLAY_ANSWERS)
SINGLE_CHOICE_COLUMNS = AGREEMENT_COLUMNS + PLAY_COLUMNS + UNORDERED_COLUMNS
NOMINAL_COLUMNS = SINGLE_CHOICE_COLUMNS + LIST_COLUMNS
OPEN_TEXT_COLUMNS = UNORDERED_COLUMNS + LIST_COLUMNS
FREQUENCY_COLUMNS = (*WEEK_COLUMNS, "number_people_household", "fruitveg_ytd")

# Deprivation ranks range from 1 to 1909; each cut point is the inclusive lower bound of the next bucket.
AREA_RANK_RANGE = (1, 1909)
AREA_CUT_POINTS = {
    "area_decile": (192, 383, 574, 765, 956, 1147, 1338, 1529, 1720),
    "area_quintile": (383, 765, 1147, 1529),
    "area_quartile": (479, 956, 1433),
}
AREA_NOT_FOUND = "not found"
FIRST_BIRTH_YEAR = 2007

RESPONSE_COLUMNS = (
    "response_id",
    "submitted",
    "use_questionnaire",
    "read_info_sheet",
    "school_health_records",
    "study_year",
    "gender",
    "birth_year",
    "birth_month",
    "birth_day",
    "breakfast_ytd",
    "fruitveg_ytd",
    "brush_teeth_ytd",
    "sleeptime_ytd",
    "awaketime_today",
    "safety_toplay_scale",
    "doingwell_schoolwork",
    "lots_of_choices_important",
    "lots_of_things_good_at",
    *SCALE_COLUMNS[1:],
    *ITEMS,
    "area_code",
    "area_name",
    "area_name_local",
    "area_rank",
    *AREA_CUT_POINTS,
    "form_id",
    "going_school",
    "other_children_inhouse",
    "number_people_household",
    "easywalk_topark",
    "easywalk_somewhere",
    "garden",
    "outdoorplay_freq",
    "enoughtime_toplay",
    "type_of_play_places",
    "play_inall_places",
    "homespace_relax",
    "feel_partof_community",
    "keep_in_touch_family_outside_household",
    "keep_in_touch_friends",
    "method_of_keepintouch",
    *WEEK_COLUMNS,
)
NUMERIC_TYPES = {
    **dict.fromkeys(
        (
            "response_id",
            "form_id",
            "birth_year",
            "birth_day",
            "brush_teeth_ytd",
            *SCALE_COLUMNS,
        ),
        "bigint",
    ),
    "safety_toplay_scale": "double",
}
RESPONSE_TYPES = {name: NUMERIC_TYPES.get(name, "string") for name in RESPONSE_COLUMNS}

REQUEST_TYPES = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "birth_date": "date",
    **dict.fromkeys(("area_code", "sleeptime_ytd", "awaketime_today"), "string"),
    **dict.fromkeys(
        ("fruitveg_ytd", "brush_teeth_ytd", "number_people_household", *SCALE_COLUMNS),
        "int",
    ),
    **dict.fromkeys(LIST_COLUMNS, "array<string>"),
    **dict.fromkeys(
        ("study_year", *YES_NO_COLUMNS, *SINGLE_CHOICE_COLUMNS, *WEEK_COLUMNS), "string"
    ),
}
