"""Corpus-wide n-gram aggregation that shuffles only a few bytes per n-gram.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be many times larger than
the text. Instead, documents are partitioned into blocks. Each block pre-aggregates its n-grams and emits
one packed row per hash bucket. Buckets are aggregated across blocks, and each block receives only the
values that differ from its local ones. An n-gram costs one entry per block regardless of its frequency.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallywell.functions.sql import project, quote
from tallywell.llm.arrays import group_starts, pack, unpack
from tallywell.session import configure_session

BLOCK_BYTES = 6 * 2**20

# Takes entry values sorted by key and each key's start offset; returns one column per key.
type Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BlockPartitioning:
    """Hash partitioning of documents into ``count`` blocks, and of n-grams into about as many buckets."""

    count: int

    def block_of(self, id_column: str) -> Column:
        return pmod(xxhash64(id_column), lit(self.count))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to the bucket prefix plus 36 bits, which keeps collisions within a bucket rare."""
        return (hashes >> (64 - self._key_bits)).view(np.int64)

    def entries(self, block_id: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Pack a block's sorted distinct keys and values (one matrix row per measure) into one row per bucket."""
        buckets, payloads = pack_by_group(
            keys >> (self._key_bits - self._bucket_bits), keys, *values
        )
        return pa.table(
            {
                "bucket": buckets,
                "block": np.full(len(buckets), block_id),
                "payload": payloads,
            }
        )

    @property
    def _bucket_bits(self) -> int:
        return (self.count - 1).bit_length()

    @property
    def _key_bits(self) -> int:
        return min(self._bucket_bits + 36, 63)


ENTRY_SCHEMA = "bucket bigint, block bigint, payload binary"


def partition_texts(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> tuple[DataFrame, BlockPartitioning]:
    """Return ``block``, ``doc_id`` and binary ``text`` for non-null ids, in blocks of about ``block_bytes``."""
    spark = configure_session(docs.sparkSession)
    columns = {
        "doc_id": f"bigint({quote(id_column)})",
        "text": f"binary(coalesce({quote(text_column)}, ''))",
    }
    texts_df = project(docs, derived=columns).filter("doc_id IS NOT NULL")
    total_bytes = texts_df.selectExpr("coalesce(sum(64L + length(text)), 0)").first()[0]
    partitioning = BlockPartitioning(
        max(
            math.ceil(total_bytes / block_bytes),
            3 * spark.sparkContext.defaultParallelism,
        )
    )
    return (
        texts_df.select(partitioning.block_of("doc_id").alias("block"), "*"),
        partitioning,
    )


def get_block_documents(block: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return a block's ids in ascending order and their texts, deduplicated by keeping the maximum text per id."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    ids = sorted_block["doc_id"].to_numpy()
    starts = group_starts(ids)
    return ids[starts], sorted_block["text"].take(starts).combine_chunks()


def pack_by_group(
    group: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the group key and a packed payload for each run of equal ``group`` values."""
    starts = group_starts(group)
    bounds = pairwise([*starts.tolist(), len(group)])
    return group[starts], pa.array(
        [pack(*(column[lo:hi] for column in columns)) for lo, hi in bounds], pa.binary()
    )


def compute_corrections(
    entries_df: DataFrame, num_measures: int, combine: Combine
) -> DataFrame:
    """Aggregate entries by key across blocks. Returns ``block`` and a ``payload`` for :func:`apply_corrections`."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        partials = [
            unpack([payload], 1 + num_measures)
            for payload in bucket["payload"].to_pylist()
        ]
        block_ids = np.repeat(
            bucket["block"].to_numpy(), [partial.shape[1] for partial in partials]
        )
        entries = np.concatenate(partials, axis=1)
        order = np.argsort(entries[0])
        starts = group_starts(entries[0, order])
        merged = np.empty_like(entries[1:])
        merged[:, order] = np.repeat(
            combine(entries[1:, order], starts),
            np.diff(starts, append=len(order)),
            axis=1,
        )
        is_changed = (merged != entries[1:]).any(axis=0)
        changed_blocks, payloads = pack_by_group(
            block_ids[is_changed], entries[0, is_changed], *merged[:, is_changed]
        )
        return pa.table({"block": changed_blocks, "payload": payloads})

    return entries_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "block bigint, payload binary"
    )


def apply_corrections(
    keys: np.ndarray, values: np.ndarray, corrections: pa.Table
) -> np.ndarray:
    """Return corpus-wide values by updating a block's local values with its rows from :func:`compute_corrections`."""
    updates = unpack(corrections["payload"].to_pylist(), 1 + len(values))
    values = values.copy()
    values[:, np.searchsorted(keys, updates[0])] = updates[1:]
    return values
