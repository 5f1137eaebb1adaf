"""Structured Streaming helpers: file sources, query startup and keyed upsert sinks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywell.functions.sql import to_ddl
from tallywell.operators.partitioning import checkpoint_frame, top_n_per_key, lookup
from tallywell.sources.outputs import Table, Workspace

MICRO_BATCH_BYTES = 64 * 2**30
PARTS_PER_MERGE = 8
STATE_STORE_OPTION = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream with an explicit schema and a bounded micro-batch size."""
    file_limit = {"maxFilesPerTrigger": files_per_trigger}
    byte_limit = {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
    rate_limit = file_limit if files_per_trigger else byte_limit
    # The file source accepts a single file only as a glob; a brace glob matches either a file or a folder.
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(to_ddl(column_types))
        .options(**rate_limit)
        .parquet(f"{parent}/{{{name}}}")
    )


def replay_as_stream(
    path: str, column_types: Mapping[str, str], min_batches: int, staging: Workspace
) -> DataFrame:
    """Replay a stored table as a stream of at least ``min_batches`` micro-batches, for backfills.

    Files are read in place. A table with too few files is first repartitioned into a staging copy.
    """
    source_df = staging.spark.read.schema(to_ddl(column_types)).parquet(path)
    if (num_files := len(source_df.inputFiles())) < min_batches:
        staging_table = staging.table("inbox")
        staging_table.replace(source_df.repartition(min_batches))
        num_files, [path] = min_batches, staging_table.current_folders()
    return read_stream(staging.spark, path, column_types, num_files // min_batches)


def start(
    writer: DataStreamWriter, out: Workspace, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval`` or, if unset, processes available data and stops.

    State is kept off-heap in RocksDB unless the session configures a state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    configured_provider = out.spark.conf.get(STATE_STORE_OPTION, None)
    out.spark.conf.set(STATE_STORE_OPTION, configured_provider or ROCKSDB_PROVIDER)
    try:
        return (
            writer.option("checkpointLocation", f"{out.path}/{name}_progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        if not configured_provider:
            out.spark.conf.unset(STATE_STORE_OPTION)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the first row per key according to ``order``.

    Upserts are append-only and idempotent, and their cost scales with the micro-batch size.
    Superseded rows are filtered out on read and dropped when parts of similar age are compacted.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str | Column]

    def upsert(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.table.append(rows, once_as=f"increment-{micro_batch_id}")
        self.table.compact(self._winners, PARTS_PER_MERGE)

    def read(self) -> DataFrame:
        return self._winners(self.table.read())

    def read_mostly_unique(self) -> DataFrame:
        """Return the same rows as ``read``, ranking only duplicate keys. Suits large tables with few duplicates."""
        df = self.table.read()
        duplicate_keys_df = (
            df.groupBy(*self.keys).agg(count("*").alias("_rows")).filter("_rows > 1")
        )
        with_path_df = df.withColumn("_file", col("_metadata.file_path"))
        joined_df = lookup(
            with_path_df,
            checkpoint_frame(duplicate_keys_df),
            self.keys,
            salt_by="_file",
        )
        return (
            joined_df.filter("_rows IS NULL")
            .union(self._winners(joined_df.filter("_rows > 1")))
            .drop("_rows", "_file")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return top_n_per_key(rows, self.keys, self.order)


@dataclass(frozen=True)
class StreamingAggregateTable:
    """A table that materializes a streaming aggregation, keeping the latest update for each key."""

    out: Workspace
    name: str
    keys: Sequence[str]

    def follow(
        self,
        aggregated_df: DataFrame,
        interval: str | None,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            self._table().upsert(
                keep(batch_df).withColumn(
                    "increment", lit(micro_batch_id).cast("bigint")
                ),
                micro_batch_id,
            )

        return start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch),
            self.out,
            self.name,
            interval,
        )

    def read(self) -> DataFrame:
        return self._table().read().drop("increment")

    def _table(self) -> UpsertTable:
        return UpsertTable(self.out.table(self.name), self.keys, [desc("increment")])
