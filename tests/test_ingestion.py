import json

import pytest
from tallywell.questionnaire import RESPONSE_TYPES
from tallywell.sources.inputs import read_input
from tallywell.sources.outputs import MissingInputError


def stored(store_df) -> list[tuple]:
    return sorted(
        map(tuple, store_df.select("response_id", "gender", "batch_id").collect())
    )


def test_read_input_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="responses"):
        read_input(spark, str(tmp_path), "responses")
