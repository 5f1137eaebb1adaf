"""Queries that run the streaming jobs over the input tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.explain.linear import LinearTerms
from tallywell.queries.ingestion import pack_answer_arrays
from tallywell.questionnaire import REQUEST_TYPES, RESPONSE_TYPES
from tallywell.sources.deliveries import DELIVERY_TYPES
from tallywell.sources.inputs import input_path, read_input
from tallywell.sources.outputs import Workspace
from tallywell.streaming import ingest, monitoring, scoring
from tallywell.streaming.runner import read_stream, replay_as_stream

REPLAY_MICRO_BATCHES = 3


def stream_ingest_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries in several micro-batches and return the response store."""
    workspace = Workspace.fresh(spark, "stream-ingest")
    deliveries = replay_as_stream(
        input_path(spark, sf_dir, "response_batches"),
        DELIVERY_TYPES,
        REPLAY_MICRO_BATCHES,
        workspace,
    )
    ingest.start_ingestion(deliveries, workspace).awaitTermination()
    return pack_answer_arrays(ingest.read_live_store(workspace))


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request once with the saved linear model and return the predictions table."""
    model = LinearTerms.from_table(read_input(spark, sf_dir, "linear_terms"))
    workspace = Workspace.fresh(spark, "stream-score")
    requests = read_stream(
        spark, input_path(spark, sf_dir, "score_requests"), REQUEST_TYPES
    )
    scoring.start_linear_scoring(
        requests, read_input(spark, sf_dir, "areas"), model, workspace
    ).awaitTermination()
    return scoring.read_live_predictions(workspace)


def stream_unseen_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily request counts for answers that do not appear in any consenting response."""
    workspace = Workspace.fresh(spark, "stream-unseen")
    requests = read_stream(
        spark, input_path(spark, sf_dir, "score_requests"), REQUEST_TYPES
    )
    monitoring.start_unseen_answer_monitor(
        requests, read_input(spark, sf_dir, "responses"), workspace
    ).awaitTermination()
    return monitoring.unseen_answers(workspace).read()


def stream_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return response counts and mean scores per submission date and wellbeing class."""
    workspace = Workspace.fresh(spark, "stream-classes")
    responses = read_stream(
        spark, input_path(spark, sf_dir, "responses"), RESPONSE_TYPES
    )
    monitoring.start_class_counts(responses, workspace).awaitTermination()
    return monitoring.daily_classes(workspace).read()
