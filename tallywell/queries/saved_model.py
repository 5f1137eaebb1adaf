"""Scoring and explanation queries for an already trained final model. None of them runs any training.

The model is loaded from the final training output in ``model_folder`` if given, otherwise from ``final_model_terms``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators.partitioning import spread
from tallywell.plans import serving
from tallywell.questionnaire import REQUEST_TYPES
from tallywell.sources.inputs import input_path, read_input
from tallywell.sources.outputs import Workspace
from tallywell.streaming import scoring
from tallywell.streaming.runner import read_stream


def score_with_saved_model(
    spark: SparkSession, sf_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Return the predicted and actual class of each consenting response and write the evaluation reports."""
    model = _load_final_model(spark, sf_dir, model_folder)
    return serving.score_store(
        _read_responses(spark, sf_dir), model, Workspace.fresh(spark, "score-store")
    )


def explain_final_model(
    spark: SparkSession, sf_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Return feature contributions to each class margin per consenting response, relative to the mean response."""
    model = _load_final_model(spark, sf_dir, model_folder)
    return serving.explain_store(
        _read_responses(spark, sf_dir), model, Workspace.fresh(spark, "explain-store")
    )


def stream_score_final_model(
    spark: SparkSession, sf_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score each request in the stream once and return the predictions table."""
    model = _load_final_model(spark, sf_dir, model_folder)
    workspace = Workspace.fresh(spark, "stream-final")
    requests = read_stream(
        spark, input_path(spark, sf_dir, "score_requests"), REQUEST_TYPES
    )
    scoring.start_model_scoring(
        requests, read_input(spark, sf_dir, "areas"), model, workspace
    ).awaitTermination()
    return scoring.read_live_predictions(workspace).drop("inputs")


def _load_final_model(
    spark: SparkSession, sf_dir: str, model_folder: str | None
) -> serving.FinalModel:
    if model_folder:
        return serving.FinalModel.load(Workspace(spark, model_folder))
    return serving.FinalModel.from_terms(read_input(spark, sf_dir, "final_model_terms"))


def _read_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_input(spark, sf_dir, "responses"), "response_id")
