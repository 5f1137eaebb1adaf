"""Streaming ingestion. Produces the same store as batch ingestion, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywell.functions.sql import project
from tallywell.plans import ingest
from tallywell.sources.outputs import Workspace
from tallywell.streaming.runner import UpsertTable, start

LIVE_STORE_TABLE = "live_store"


def start_ingestion(
    deliveries_df: DataFrame, out: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch of deliveries and quarantines invalid records."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        records_df = ingest.delivered_records(batch_df).persist()
        try:
            _get_live_store(out).upsert(
                ingest.first_records(records_df).drop("readable", "reason", "record"),
                micro_batch_id,
            )
            out.table(ingest.QUARANTINE).append_new(
                ingest.unusable_records(records_df), ["batch_id"]
            )
        finally:
            records_df.unpersist()

    return start(
        deliveries_df.writeStream.foreachBatch(write_batch),
        out,
        LIVE_STORE_TABLE,
        interval,
    )


def read_live_store(out: Workspace) -> DataFrame:
    """Return the earliest record ingested so far for each response ID."""
    return project(_get_live_store(out).read_mostly_unique(), ingest.STORE_COLUMNS)


def _get_live_store(out: Workspace) -> UpsertTable:
    return UpsertTable(
        out.table(LIVE_STORE_TABLE), ["response_id"], ingest.ARRIVAL_ORDER
    )
