"""Test metrics, search reports and answer flags against hand-computed cases."""

import math

import pytest

from tallywell.functions.sql import project
from tallywell.plans import features
from tallywell.sources.inputs import create_local_frame

CLASSES = ["a", "b"]
PREDICTIONS = [
    ("m", "a", "a", [0.9, 0.1]),
    ("m", "b", "a", [0.7, 0.3]),
    ("m", "a", "a", [0.7, 0.3]),
    ("m", "a", "b", [0.4, 0.6]),
    ("m", "b", "b", [0.2, 0.8]),
]


@pytest.fixture(scope="module")
def predictions(spark):
    return create_local_frame(
        spark,
        PREDICTIONS,
        "model string, actual string, predicted string, probabilities array<double>",
    )


@pytest.mark.parametrize(
    ("breakfast", "places", "contact", "raised"),
    [
        (
            "Nothing",
            "In my house",
            "By phone",
            {"nothing_brk", "play_in_house", "contact_by_phone"},
        ),
        ("Nothing;TOAST", " In the street;x", "Phone", {"bread_brk", "play_in_street"}),
        (
            "cereal;a Healthy Shake",
            "x; In my garden",
            "games",
            {"healthy_cereal_brk", "fruits_brk", "contact_by_game"},
        ),
        ("Sugary cereal;eggs", "", "", {"sugary_cereal_brk", "cooked_brk"}),
        ("", "Skate PARK by a lake", "", {"play_in_bike_or_park", "play_near_water"}),
    ],
)
def test_answer_flags(spark, breakfast, places, contact, raised):
    schema = (
        "breakfast_ytd string, type_of_play_places string, method_of_keepintouch string"
    )
    answers_df = create_local_frame(spark, [(breakfast, places, contact)], schema)
    flags = (
        project(
            answers_df,
            derived=features.BREAKFAST_EXPRS | features.CONTACT_AND_PLAY_EXPRS,
        )
        .first()
        .asDict()
    )
    assert {
        name for name, value in flags.items() if value and not name.startswith("num_")
    } == raised
    assert flags["num_breakfast"] == breakfast.count(";") + 1
