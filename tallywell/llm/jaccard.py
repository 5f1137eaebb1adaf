"""Exact n-gram Jaccard self-join as a blocked sparse matrix product.

Given the binary document-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise intersection
sizes. Rows of ``A`` are partitioned into tiles, and each block of the product is computed only for the
rows of its two tiles that pass these filters:

* Prefix filter: with shingles sorted by ascending frequency, two linked documents must share one of the
  first ``size - ceil(threshold * size) + 1`` shingles of each. Boilerplate sorts last, so it generates no
  candidates, and a document whose prefix shingles are all unique to it is excluded from the product.
* Positional filter: the number of shingles after the first shared one bounds the other document's size.

Identical sets are deduplicated first, and each block returns a spanning forest with link counts instead of pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    first,
    flatten,
)

from tallywell.functions.sql import quote
from tallywell.llm import blocks
from tallywell.llm.arrays import (
    group_starts,
    lengths_to_offsets,
    overlap_counts,
    lengths_to_segment_ids,
    ranges,
    mix64,
    slices_by_weight,
)
from tallywell.llm.frames import deduplicate_by_key, unique_column_name
from tallywell.llm.links import FOREST_SCHEMA, build_link_forest, summarize_links
from tallywell.llm.words import Words, shingle_hashes
from tallywell.operators.partitioning import checkpoint_frame

TILE_ROWS = 512
SHINGLES_PER_TILE_ROW = 1024

_SET_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, min_hash bigint, leading array<bigint>, text binary"
_PATTERN_SCHEMA = "shingle bigint, tile bigint, nodes array<bigint>, min_size bigint, max_partner bigint"


def jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``n_links`` (directly linked documents) and
    ``component_id`` (the minimum id in its connected component). ASCII letters are lowercased, and shingles
    are compared by 64-bit hash. ``tile_rows`` and ``block_bytes`` control task size and don't affect the result.

    A text shorter than a shingle counts as one shingle; null or blank texts have none and are never linked.
    The threshold is inclusive. Rows with the same id are treated as one document with the maximum text,
    rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts, partitioning = blocks.partition_texts(
        docs, id_column, text_column, block_bytes
    )
    shingle_sets = checkpoint_frame(
        _summarize_shingle_sets(texts, partitioning, shingle_words, ratio)
    )

    non_empty = shingle_sets.filter("n_shingles > 0")
    set_aggs = [
        first(name).alias(name) for name in ("n_shingles", "min_hash", "leading")
    ]
    by_digest = non_empty.filter("size(leading) > 0").groupBy("digest")
    nodes = checkpoint_frame(
        by_digest.agg(
            F.min("doc_id").alias("node"), count("*").alias("copies"), *set_aggs
        )
    )

    node_texts = nodes.select("node", "copies").join(
        non_empty.selectExpr("doc_id AS node", "text").dropna(), "node"
    )
    forests = (
        _assign_candidate_blocks(nodes, ratio, tile_rows)
        .join(node_texts, "node")
        .groupBy("left_tile", "right_tile")
        .applyInArrow(
            lambda block: _link_similar_pairs(block, shingle_words, ratio),
            FOREST_SCHEMA,
        )
    )
    members = shingle_sets.join(
        nodes.select("digest", "node", "copies"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(node, doc_id) AS node",
        "coalesce(copies, 1) AS copies",
    )
    return summarize_links(members, forests)


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_components` component, preserving all columns.

    Rows with the same id are deduplicated to one with the maximum text. Rows with a null id are dropped.
    """
    join_key = unique_column_name(docs, "kept_id")
    roots = jaccard_components(docs, id_column, text_column, **options).filter(
        "doc_id = component_id"
    )
    rows = docs.join(
        roots.select(col("doc_id").alias(join_key)),
        col(quote(id_column)) == col(join_key),
        "semi",
    )
    return deduplicate_by_key(
        rows, [quote(id_column)], [desc_nulls_last(quote(text_column))]
    )


def _build_incidence_matrix(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices in row-major order, and the columns' sorted shingle hashes."""
    words = Words.of(texts, lower_case=True)
    hashes, counts = shingle_hashes(words.hashes(), words.counts, shingle_words)
    shingles, columns = np.unique(hashes, return_inverse=True)
    packed_indices = np.sort(lengths_to_segment_ids(counts) << 32 | columns)
    packed_indices = packed_indices[group_starts(packed_indices)]
    return packed_indices >> 32, packed_indices & 0xFFFFFFFF, shingles


def _summarize_shingle_sets(
    texts: DataFrame,
    partitioning: blocks.BlockPartitioning,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Compute each document's set size, digest, and the prefix shingles it shares with other documents.

    Shingles with colliding keys are counted together. This keeps their order consistent across documents
    and never makes a shared shingle look unique, so key collisions can't cause false negatives.
    """

    def count_local_keys(
        columns: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = partitioning.keys(shingles)
        starts = group_starts(keys)
        key_indices = lengths_to_segment_ids(np.diff(starts, append=len(keys)))[columns]
        return (
            keys[starts],
            np.bincount(key_indices, minlength=len(starts))[None],
            key_indices,
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        _, columns, shingles = _build_incidence_matrix(
            blocks.get_block_documents(block)[1], shingle_words
        )
        keys, counts, _ = count_local_keys(columns, shingles)
        return partitioning.entries(block["block"][0].as_py(), keys, counts)

    def summarize(block: pa.Table, corrections: pa.Table) -> pa.Table:
        ids, block_texts = blocks.get_block_documents(block)
        rows, columns, shingles = _build_incidence_matrix(block_texts, shingle_words)
        keys, counts, key_indices = count_local_keys(columns, shingles)
        frequency = blocks.apply_corrections(keys, counts, corrections)[0][key_indices]
        return _summarize_block(
            ids, block_texts, rows, shingles[columns], frequency, threshold
        )

    entries = texts.groupBy("block").applyInArrow(count_shingles, blocks.ENTRY_SCHEMA)
    corrections = blocks.compute_corrections(
        entries, 1, partial(np.add.reduceat, axis=1)
    )
    return (
        texts.groupBy("block")
        .cogroup(corrections.groupBy("block"))
        .applyInArrow(summarize, _SET_SCHEMA)
    )


def _summarize_block(
    ids: np.ndarray,
    texts: pa.Array,
    rows: np.ndarray,
    hashes: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.bincount(rows, minlength=len(ids))
    digests = np.zeros((2, len(ids)), np.uint64)
    np.add.at(digests[0], rows, hashes)
    np.add.at(digests[1], rows, mix64(hashes))

    shared = np.flatnonzero(frequency > 1)
    shared = shared[np.lexsort((frequency[shared], rows[shared]))]
    shared_counts = np.bincount(rows[shared], minlength=len(ids))
    min_hashes = np.full(len(ids), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, rows[shared], hashes[shared])

    prefix_lengths = np.clip(
        shared_counts - _min_overlap(sizes, threshold) + 1, 0, shared_counts
    )
    prefix_hashes = hashes[
        shared[ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)]
    ]
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "digest": pa.array([digest.tobytes() for digest in digests.T], pa.binary()),
            "min_hash": min_hashes.view(np.int64),
            "leading": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefix_hashes.view(np.int64)
            ),
            "text": pc.if_else(prefix_lengths > 0, texts, None),
        }
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _assign_candidate_blocks(
    nodes: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return the product blocks that may contain a link, with one row per candidate ``node`` and its ``tile``.

    Sorting by MinHash colocates similar rows in the same tile, so most links fall in diagonal blocks.
    """

    def split_into_tiles(batches):
        for batch in batches:
            weights = np.maximum(batch["n_shingles"].to_numpy(), SHINGLES_PER_TILE_ROW)
            for tile in slices_by_weight(weights, tile_rows * SHINGLES_PER_TILE_ROW):
                yield _build_tile_pattern(batch[tile], threshold)

    sorted_nodes = nodes.orderBy("min_hash", "n_shingles", "node").select(
        "node", "n_shingles", "leading"
    )
    prefix_index = checkpoint_frame(
        sorted_nodes.mapInArrow(split_into_tiles, _PATTERN_SCHEMA)
    )
    join_condition = """a.shingle = b.shingle AND a.min_size <= b.max_partner AND b.min_size <= a.max_partner
        AND (a.tile < b.tile OR a.tile = b.tile AND size(a.nodes) > 1)"""
    explode_sides = "inline(array_distinct(array(struct(a.tile, a.nodes), struct(b.tile, b.nodes))))"
    return (
        prefix_index.alias("a")
        .join(prefix_index.alias("b"), expr(join_condition))
        .selectExpr("a.tile AS left_tile", "b.tile AS right_tile", explode_sides)
        .groupBy("left_tile", "right_tile", "tile")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .selectExpr("left_tile", "right_tile", "tile", "explode(nodes) AS node")
    )


def _build_tile_pattern(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Build a tile's inverted index from each prefix shingle to its nodes and their size bounds for a match."""
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    counts = tile["leading"].value_lengths().to_numpy()
    shingles = tile["leading"].flatten().to_numpy()
    rows = lengths_to_segment_ids(counts)
    suffix_lengths = (
        _min_overlap(sizes, threshold) + lengths_to_offsets(counts)[1:] - 1
    )[rows] - np.arange(len(rows))
    max_match_size = (
        suffix_lengths
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes[rows]
    )

    order = np.argsort(shingles, kind="stable")
    starts = group_starts(shingles[order])
    return pa.record_batch(
        {
            "shingle": shingles[order[starts]],
            "tile": np.full(len(starts), nodes[0]),
            "nodes": pa.ListArray.from_arrays(
                np.append(starts, len(order)), nodes[rows[order]]
            ),
            "min_size": np.minimum.reduceat(sizes[rows[order]], starts),
            "max_partner": np.maximum.reduceat(max_match_size[order], starts),
        }
    )


def _link_similar_pairs(
    block: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    is_left, is_right = (
        block["tile"].to_numpy() == block[side].to_numpy()
        for side in ("left_tile", "right_tile")
    )
    rows, columns, _ = _build_incidence_matrix(block["text"], shingle_words)
    sizes = np.bincount(rows, minlength=len(block))
    overlap = overlap_counts(rows, columns, is_left, is_right)
    union = sizes[is_left, None] + sizes[is_right] - overlap
    src, dst = np.nonzero(
        overlap * threshold.denominator >= union * threshold.numerator
    )
    src = np.flatnonzero(is_left)[src]
    dst = np.flatnonzero(is_right)[dst]
    is_canonical = (src < dst) | ~is_right[src]
    return build_link_forest(
        block["node"].to_numpy(),
        block["copies"].to_numpy(),
        src[is_canonical],
        dst[is_canonical],
    )
