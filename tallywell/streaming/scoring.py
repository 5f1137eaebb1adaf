"""Streaming scoring of form submissions.

Each request's result is appended exactly once. There is no watermark, so even very late retries are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywell.explain.linear import LinearTerms
from tallywell.plans import features, forms
from tallywell.plans.serving import FinalModel
from tallywell.questionnaire import CLASSES
from tallywell.sources.outputs import Workspace
from tallywell.streaming.runner import start

LIVE_PREDICTIONS = "live_predictions"


def start_linear_scoring(
    requests_df: DataFrame,
    areas_df: DataFrame,
    model: LinearTerms,
    out: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of requests with a linear model whose terms are derived features, such as age or a scale."""
    features_df = features.with_all_features(
        forms.parse_text_inputs(forms.as_text_inputs(requests_df, areas_df))
    )
    return _start_prediction_sink(
        model.predict(features_df, "request_id", CLASSES), out, interval
    )


def start_model_scoring(
    requests_df: DataFrame,
    areas_df: DataFrame,
    model: FinalModel,
    out: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of requests with a saved final model. Nearest-neighbour models are not supported."""
    return _start_prediction_sink(model.score(requests_df, areas_df), out, interval)


def read_live_predictions(out: Workspace) -> DataFrame:
    return out.spark.read.parquet(f"{out.path}/{LIVE_PREDICTIONS}")


def _start_prediction_sink(
    predictions_df: DataFrame, out: Workspace, interval: str | None
) -> StreamingQuery:
    writer = predictions_df.writeStream.format("parquet").option(
        "path", f"{out.path}/{LIVE_PREDICTIONS}"
    )
    return start(writer, out, LIVE_PREDICTIONS, interval)
