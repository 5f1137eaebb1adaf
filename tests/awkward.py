"""Copy the smallest test tables and inject edge cases. All injected values are synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywell import questionnaire as q

TABLES = (
    "responses",
    "response_batches",
    "score_requests",
    "areas",
    "feature_rows",
    "fold_predictions",
    "search_trials",
    "importance_history",
    "tree_nodes",
    "linear_terms",
    "final_model_terms",
    "exemplar_rows",
)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    ";",
    "Rare",
    "null",
    '""',
    'say "hi", \\',
    "two\r\nlines\n",
    "lone\rreturn",
    "\x00nul\tand tab",
    "it's ${spark.app.name}",
    "\ufeff#caf\xe9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    "\u2003In my garden;GRANOLA\xa0",
    "LA\u212aE;Healthy Shake",
]
EDGE_CASE_ANSWERS = {
    "submitted": [
        "2020/03/29 2:30:00 am CET",
        "2020/06/09 12:00:59 AM CEST",
        "2020/06/09 12:05:31 pm CEST\n",
        "2021/02/29 1:00:00 pm CET",
        "2020/06/09 13:05:31 pm CEST",
        "2020/06/09 1:05:60 pm CEST",
    ],
    "sleeptime_ytd": ["12:00am", "12:59pm", "1:00PM", "0:30am", " 9:30pm", "9:60pm"],
    "birth_year": [0, 1, 1582, 9999, 10_000, 2**40],
    "birth_day": [-1, 0, 31, 2**40],
    "safety_toplay_scale": [math.nan, -0.5, 9.9, 12345.5],
    "area_rank": [
        "0",
        "191",
        "192",
        "1909",
        "1910",
        "956.0",
        "956.",
        "1234567890",
        "\u0663",
        "not found",
    ],
}
EDGE_CASE_JSON_BODIES = [
    "",
    "[]",
    "null",
    '[{"ID": 70001}] trailing',
    '[{"ID": 70002}][{"ID": 70003}]',
    '[{"ID": 70004}],[]',
    '"[{\\"ID\\": 70005}]"',
    '[1, null, "x", [], {}, {"id": 70006}, {"ID": 70007.0}, {"ID": 7e4}, {"ID": "70008"}, {"ID": true}]',
    '[{"ID": 9223372036854775807}, {"ID": 9223372036854775808}, {"\\u0049D": -5, "gender": "\\u0042oy"}]',
    json.dumps(
        [
            {
                "ID": 70009,
                "gender": 12,
                "garden": 100.0,
                "area_rank": 1.5,
                "life_scale": "7",
                "safety_toplay_scale": 8,
            },
            {"ID": 70009, "gender": "second"},
            {
                "ID": 70010,
                "Gender": "Boy",
                "garden": ["Yes"],
                "study_year": False,
                "life_scale": 7.0,
                "area_name": "",
            },
        ],
        indent=2,
    ),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows, rng = table.to_pylist(), random.Random(name)
        _EDGE_CASE_INJECTORS.get(name, lambda rows, rng: None)(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _inject_values(
    rows: list[dict], rng: random.Random, column: str, values: list
) -> None:
    for row, value in zip(rng.sample(rows, len(values)), values):
        row[column] = value


def _add_response_edge_cases(rows: list[dict], rng: random.Random) -> None:
    for column in (
        *q.LIST_COLUMNS,
        "gender",
        "tired_in_week",
        "doingwell_schoolwork",
        "area_code",
        q.ITEMS[0],
    ):
        _inject_values(rows, rng, column, EDGE_CASE_STRINGS * 2)
    for column, values in EDGE_CASE_ANSWERS.items():
        _inject_values(rows, rng, column, values * 2)
    # Duplicate one submission so that it makes up a third of the rows.
    rows += [
        {**rows[0], "use_questionnaire": "Yes", "response_id": -i}
        for i in range(10, 10 + len(rows) // 2)
    ]


def _add_batch_edge_cases(rows: list[dict], rng: random.Random) -> None:
    rows += [
        {**rows[0], "batch_id": 900 + i, "body": body}
        for i, body in enumerate(EDGE_CASE_JSON_BODIES)
    ] * 2


def _add_request_edge_cases(rows: list[dict], rng: random.Random) -> None:
    overrides = [
        *(
            {"gender": text, "breakfast_ytd": [text, None, text]}
            for text in EDGE_CASE_STRINGS
        ),
        *(
            {"sleeptime_ytd": text}
            for text in ("24:00:00", "12:59:59", "13:00:00", "7:00:00", "")
        ),
        {"method_of_keepintouch": [], "type_of_play_places": [None]},
        dict.fromkeys(list(q.REQUEST_TYPES)[2:]),
    ]
    rows += [
        {**rows[i], **override, "request_id": -1 - i}
        for i, override in enumerate(overrides)
    ] * 2 + rows[:1] * 100


def _add_feature_edge_cases(rows: list[dict], rng: random.Random) -> None:
    for column in ("life_scale", "age", "schoolwork_encoded"):
        _inject_values(rows, rng, column, NON_FINITE_VALUES * 2)
    _inject_values(rows, rng, "label", [-1, 4, 99])
    rows += [{**rows[0], "row_id": -1, "label": None, "area_rank": 1e6}]
    rows += [
        {**rows[1], "row_id": -i, "label": [0, 1, None][i % 3]} for i in range(2, 300)
    ]


def _add_prediction_edge_cases(rows: list[dict], rng: random.Random) -> None:
    _inject_values(
        rows,
        rng,
        "probabilities",
        [
            None,
            [],
            [0.5] * 5,
            [0.0, -0.0, 0.5, 0.5],
            *([value, 0.1, 0.2, 0.3] for value in NON_FINITE_VALUES),
        ],
    )
    _inject_values(rows, rng, "actual", [None, "Normal", ""])
    rows += [
        {**rows[0], "model": "one class", "actual": "normal", "predicted": "normal"}
    ] * 300


def _add_trial_edge_cases(rows: list[dict], rng: random.Random) -> None:
    objectives_by_study = {
        -1: [0.1] * 7,
        -2: NON_FINITE_VALUES,
        -3: [math.nan, 0.2, 0.5, 0.5, math.inf, 0.4],
    }
    for study_id, objectives in objectives_by_study.items():
        for trial_no, objective in enumerate(objectives):
            trial = {
                "study_id": study_id,
                "trial_no": trial_no,
                "trial_state": "COMPLETE",
                "objective": objective,
            }
            rows.append(
                {
                    **rows[0],
                    **trial,
                    "params_c": [0.5, math.nan, 0.25, 1.0][trial_no % 4],
                }
            )


def _add_history_edge_cases(rows: list[dict], rng: random.Random) -> None:
    _inject_values(rows, rng, "importance", NON_FINITE_VALUES)
    tied_row = {
        "selection_id": -1,
        "trial_no": 1,
        "importance": 0.1,
        "shadow_importance": 0.1,
    }
    rows += [{**tied_row, "feature": name} for name in ("Max_Shadow", "a", "A")]


_EDGE_CASE_INJECTORS = {
    "responses": _add_response_edge_cases,
    "response_batches": _add_batch_edge_cases,
    "score_requests": _add_request_edge_cases,
    "feature_rows": _add_feature_edge_cases,
    "fold_predictions": _add_prediction_edge_cases,
    "search_trials": _add_trial_edge_cases,
    "importance_history": _add_history_edge_cases,
}
