"""Substring deduplication: remove passages that exactly or nearly match an earlier document.

A *window* is any ``min_words`` consecutive words, and its tokens are its word shingles.

1. Group each document's windows into intervals by signature: the min-hashes under one band of hash
   functions (:mod:`tallywell.llm.compact_windows`).
2. Join each interval to the earliest document with the same signature, so a passage in ``n`` documents
   produces ``n - 1`` candidates per band, not ``n^2``.
3. Verify candidates against the shingles of that source. Only the relevant ranges are shuffled.
4. A signature's earliest occurrence may be a fragment or another variant, which masks the real source.
   An interval not yet fully removed is *open*, and is compared with all other earlier occurrences of its
   signature, deduplicated by content (:mod:`tallywell.llm.stretches`). Frequent signatures are split
   into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tallywell.llm import blocks
from tallywell.llm.arrays import (
    group_starts,
    merge_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    ranges,
    mix64,
    slices_by_weight,
    unpack,
)
from tallywell.llm.compact_windows import signature_intervals
from tallywell.llm.stretches import (
    Excerpts,
    find_copied_passages,
    find_additional_copies,
)
from tallywell.llm.words import Words, shingle_hashes
from tallywell.operators.partitioning import repartition_across_cores

TREE_BATCH_TOKENS = 2**17
TILE_ROWS = 4096
REGION_HOLDERS = 1024

# source_id is null for block-local messages and set for excerpt requests and responses.
_MESSAGE_SCHEMA = "home bigint, kind string, source_id bigint, payload binary"
_LOCAL_MESSAGE_SCHEMA = "block bigint, kind string, payload binary"
_TILE_SCHEMA = (
    "bucket bigint, left_tile bigint, right_tile bigint, ranges binary, shingles binary"
)
_MATCH_SCHEMA = "doc_id bigint, start bigint, end bigint, source_id bigint"
_MATCH_COLUMNS = ["doc_id", "start", "end", "source_id"]
_RESULT_SCHEMA = """doc_id bigint, text binary, n_words bigint, removed_words bigint,
    passages array<struct<start_word: bigint, end_word: bigint, source_doc_id: bigint>>"""


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and MinHash LSH parameters for detecting duplicate passages.

    A window is a duplicate if its source contains as many of its shingles as two windows with the Jaccard
    ``similarity`` have in common. Such a pair shares a signature with probability
    ``1 - (1 - similarity ** band_hashes) ** bands`` (0.94 by default); recall is higher for longer
    passages, which span many windows.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 3

    def __post_init__(self):
        if not (1 <= self.shingle_words < self.min_words and 0 < self.similarity <= 1):
            raise ValueError(
                "A stretch must be longer than a shingle, and the similarity must lie in (0, 1]."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        return math.ceil(
            round(2 * self.width * self.similarity / (1 + self.similarity), 9)
        )


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: PassageRule = PassageRule(),
    block_bytes: int = blocks.BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Remove from each document the passages that already appear in a document with a smaller id.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``removed_words`` and ``passages``: half-open word ranges with their ``source_doc_id``. A passage is a
    union of duplicate windows, each trimmed to its first and last shared shingle, and has at least
    ``rule.min_words`` words. Matching ignores ASCII case and the type of whitespace. Repeats within a
    single document are kept.

    Null text is treated as empty, and text shorter than a window is left unchanged. Rows are deduplicated
    by id, keeping the greatest text. Rows with a null id are dropped, and other columns are ignored.
    ``block_bytes`` controls task size and does not affect the result. A signature's occurrences are
    compared in tiles of about ``tile_rows`` rows, and each tile reports its own sources.
    """
    texts, partitioning = blocks.partition_texts(
        docs, id_column, text_column, block_bytes
    )
    by_block = texts.groupBy("block")

    def cogroup_with_texts(df: DataFrame, step, schema: str) -> DataFrame:
        grouped = by_block.cogroup(df.groupBy("block"))
        return grouped.applyInArrow(
            lambda block, rows: step(_BlockProcessor(block, rule, partitioning), rows),
            schema,
        )

    entries = by_block.applyInArrow(
        lambda block: _BlockProcessor(block, rule, partitioning).first_holders(),
        blocks.ENTRY_SCHEMA,
    )
    messages = cogroup_with_texts(
        blocks.compute_corrections(entries, 4, _merge_earliest_occurrences),
        _BlockProcessor.candidates,
        _MESSAGE_SCHEMA,
    )
    target_block = when(isnull("source_id"), col("home")).otherwise(
        partitioning.block_of("source_id")
    )
    responses = cogroup_with_texts(
        messages.withColumn("block", target_block),
        _BlockProcessor.excerpts,
        _MESSAGE_SCHEMA,
    )
    # The three consumers below reuse this shuffle as long as none of them filters it.
    verified = cogroup_with_texts(
        responses.withColumnRenamed("home", "block"),
        _BlockProcessor.verified,
        _LOCAL_MESSAGE_SCHEMA,
    )
    verified = verified.repartition("block")

    demand = verified.groupBy("block").applyInArrow(
        lambda rows: partitioning.entries(
            rows["block"][0].as_py(),
            *_count_open_intervals(_unpack_messages(rows, "crowded", 7)),
        ),
        blocks.ENTRY_SCHEMA,
    )
    with_demand = verified.unionByName(
        blocks.compute_corrections(demand, 2, _merge_open_interval_counts).withColumn(
            "kind", lit("demand")
        )
    )
    tiles = cogroup_with_texts(
        with_demand, lambda block, rows: block.tiles(rows, tile_rows), _TILE_SCHEMA
    )
    tile_keys = ["bucket", "left_tile", "right_tile"]
    tile_matches = (
        repartition_across_cores(tiles, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda rows: _find_tile_matches(rows, rule), _MATCH_SCHEMA)
    )
    matches = verified.unionByName(
        tile_matches.withColumn("block", partitioning.block_of("doc_id")),
        allowMissingColumns=True,
    )
    return cogroup_with_texts(
        matches, _BlockProcessor.without, _RESULT_SCHEMA
    ).withColumn("text", col("text").cast("string"))


def _merge_earliest_occurrences(
    occurrences: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    min_doc_id = np.repeat(
        np.minimum.reduceat(occurrences[0], starts),
        np.diff(starts, append=occurrences.shape[1]),
    )
    return np.vstack(
        [
            occurrences[:3, occurrences[0] == min_doc_id],
            np.add.reduceat(occurrences[3], starts),
        ]
    )


def _count_open_intervals(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct keys, with the count and maximum document id of each key's open intervals."""
    keys, doc_id, *_, is_open = intervals
    starts = group_starts(keys)
    return keys[starts], _merge_open_interval_counts(
        np.stack([is_open, np.where(is_open, doc_id, np.iinfo(np.int64).min)]), starts
    )


def _merge_open_interval_counts(demand: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.add.reduceat(demand[0], starts), np.maximum.reduceat(demand[1], starts)]
    )


def _find_tile_matches(tile: pa.Table, rule: PassageRule) -> pa.Table:
    (flagged_shingles,) = unpack(tile["shingles"].to_pylist(), 1)
    excerpts = Excerpts(
        *unpack(tile["ranges"].to_pylist(), 6),
        flagged_shingles & 0xFFFFFFFF,
        flagged_shingles > 0xFFFFFFFF,
    )
    return pa.table(
        list(find_additional_copies(excerpts, rule.width, rule.least_shared)),
        _MATCH_COLUMNS,
    )


class _BlockProcessor:
    """Pipeline steps that need a block's texts, defined in execution order."""

    def __init__(
        self, block: pa.Table, rule: PassageRule, partitioning: blocks.BlockPartitioning
    ):
        self.number = block["block"][0].as_py()
        self.rule = rule
        self.blocking = partitioning
        self.ids, self.texts = blocks.get_block_documents(block)

    def first_holders(self) -> pa.Table:
        """Return each signature's earliest document and position in the block, and its interval count."""
        doc, first, last, keys = self._intervals()
        starts = group_starts(keys)
        return self.blocking.entries(
            self.number, keys[starts], self._holders(doc, first, last, starts)
        )

    def candidates(self, corrections: pa.Table) -> pa.Table:
        """Return the ranges to compare for each (document, source) pair, and one excerpt request per source."""
        doc, first, last, keys = self._intervals()
        starts = group_starts(keys)
        earliest = blocks.apply_corrections(
            keys[starts], self._holders(doc, first, last, starts), corrections
        )
        key_idx = lengths_to_segment_ids(np.diff(starts, append=len(keys)))
        has_source = earliest[0, key_idx] < self.ids[doc]
        doc, first, last, keys = (
            doc[has_source],
            first[has_source],
            last[has_source],
            keys[has_source],
        )
        source_id, source_first, source_extent, frequency = earliest[
            :, key_idx[has_source]
        ]

        # Pad both ranges by one window so that verification finds the true passage boundaries.
        width = self.rule.width
        source_ids, source = np.unique(source_id, return_inverse=True)
        pairs, pair = np.unique(doc << 32 | source, return_inverse=True)
        source_ranges = (
            np.maximum(source_first - width, 0),
            source_first + source_extent + 2 * width,
        )
        # Adjacent signatures have overlapping ranges, which pack compactly in one bucket.
        # Frequent signatures are bucketed by key instead to avoid skew.
        region = mix64(source_id.view(np.uint64)).view(np.int64) + source_first // (
            2 * width
        )
        bucket = (
            np.where(frequency > REGION_HOLDERS, keys, region) % self.blocking.count
        )
        local_messages = {
            "pairs": pack(pairs >> 32, pairs & 0xFFFFFFFF),
            "own ranges": pack(
                *merge_ranges(pair, np.maximum(first - width, 0), last + 2 * width)
            ),
            "source ranges": pack(*merge_ranges(pair, *source_ranges)),
            "crowded": pack(
                *(
                    column[frequency > 2]
                    for column in (keys, doc, first, last, frequency, bucket)
                )
            ),
        }
        _, requests = blocks.pack_by_group(*merge_ranges(source, *source_ranges))
        return _build_messages(
            [self.number] * (len(local_messages) + len(requests)),
            [*local_messages, *["request"] * len(requests)],
            [None] * len(local_messages) + source_ids.tolist(),
            [*local_messages.values(), *requests.to_pylist()],
        )

    def excerpts(self, messages: pa.Table) -> pa.Table:
        """Respond to excerpt requests with positions and shingles, and pass block-local messages through."""
        is_request = pc.field("kind") == "request"
        requests = messages.filter(is_request)
        local_messages = messages.filter(~is_request).drop_columns("block")
        doc = np.searchsorted(self.ids, requests["source_id"].to_numpy())
        tokens, offsets = self._tokens(doc)
        payloads = []
        for start, end, request in zip(
            offsets[doc], offsets[doc + 1], requests["payload"].to_pylist()
        ):
            low, high = unpack([request], 2)
            positions = ranges(low, np.minimum(high, end - start) - low)
            payloads.append(
                pack(positions, _truncate_hashes(tokens[start + positions]))
            )
        home_blocks = requests["home"].to_pylist()
        source_ids = requests["source_id"].to_pylist()
        responses = _build_messages(
            home_blocks, ["excerpt"] * len(payloads), source_ids, payloads
        )
        return pa.concat_tables([responses, local_messages.cast(responses.schema)])

    def verified(self, messages: pa.Table) -> pa.Table:
        """Return verified passages with their sources, and flag open intervals among those with further occurrences."""
        width = self.rule.width
        excerpts = messages.filter(pc.field("kind") == "excerpt").sort_by("source_id")
        pair_doc, pair_source = _unpack_messages(messages, "pairs", 2)
        tokens, offsets = self._tokens(pair_doc)
        pair, low, high = _unpack_messages(messages, "own ranges", 3)
        doc = pair_doc[pair]
        lengths = np.minimum(high, np.diff(offsets)[doc]) - low
        position = ranges(offsets[doc] + low, lengths)
        segment = lengths_to_segment_ids(lengths)
        source_shingles = _source_shingles(
            excerpts["payload"].to_pylist(),
            pair_source,
            *_unpack_messages(messages, "source ranges", 3),
        )
        matched = np.isin(
            pair[segment] << 32 | _truncate_hashes(tokens[position]), source_shingles
        )
        begin, end = find_copied_passages(
            matched, lengths, width, self.rule.least_shared
        )
        match_segment = segment[begin]
        start = position[begin] - offsets[doc[match_segment]]
        source_id = excerpts["source_id"].to_numpy()[pair_source[pair[match_segment]]]
        removed_ranges = doc[match_segment], start, start + end - begin

        keys, doc, first, last, frequency, bucket = _unpack_messages(
            messages, "crowded", 6
        )
        retained_cumsum = lengths_to_offsets(~_in_ranges_mask(offsets, *removed_ranges))
        is_open = (
            retained_cumsum[offsets[doc] + last + width]
            > retained_cumsum[offsets[doc] + first]
        )
        payloads = [
            pack(*removed_ranges, source_id),
            pack(keys, self.ids[doc], first, last, frequency, bucket, is_open),
        ]
        return pa.table(
            {
                "block": [self.number] * 2,
                "kind": ["passages", "crowded"],
                "payload": payloads,
            }
        )

    def tiles(self, messages: pa.Table, tile_rows: int) -> pa.Table:
        """Emit open intervals, and earlier intervals with the same key, to every tile pair they belong to."""
        keys, doc_id, first, last, frequency, buckets, is_open = intervals = (
            _unpack_messages(messages, "crowded", 7)
        )
        distinct_keys, local_demand = _count_open_intervals(intervals)
        demand = blocks.apply_corrections(
            distinct_keys, local_demand, messages.filter(pc.field("kind") == "demand")
        )
        n_left_tiles, n_right_tiles = (
            -(-count // tile_rows)
            for count in (demand[0], frequency[group_starts(keys)])
        )
        is_open = is_open > 0
        is_source = doc_id < demand[1, np.searchsorted(distinct_keys, keys)]

        doc = np.searchsorted(self.ids, doc_id)
        width = self.rule.width
        tokens, offsets = self._tokens(doc[is_open | is_source])
        removed_ranges = _unpack_messages(messages, "passages", 4)[:3]
        is_removed = _in_ranges_mask(
            offsets, *removed_ranges[:, np.diff(offsets)[removed_ranges[0]] > 0]
        )
        low = np.maximum(first - width, 0)
        length = np.minimum(last + 2 * width, np.diff(offsets)[doc]) - low

        def build_excerpts(indices: np.ndarray, is_query: bool) -> Excerpts:
            positions = ranges(offsets[doc[indices]] + low[indices], length[indices])
            location = (column[indices] for column in (keys, doc_id, low, length))
            query_windows = (
                first[indices] - low[indices],
                (last[indices] - first[indices] + 1) * is_query,
            )
            return Excerpts(
                *location,
                *query_windows,
                _truncate_hashes(tokens[positions]),
                is_removed[positions] & is_query,
            )

        rows = []
        active_indices = np.flatnonzero(is_open | is_source)
        for bucket, indices in _group_by_labels(
            active_indices, buckets[active_indices]
        ):
            sides = (
                build_excerpts(indices[is_open[indices]], True),
                build_excerpts(indices[is_source[indices]], False).distinct(),
            )
            combined = Excerpts(*map(np.concatenate, zip(*sides)))
            combined = combined.take(np.lexsort((combined.start, combined.doc_id)))
            key_idx = np.searchsorted(distinct_keys, combined.key)
            for tile, members in _group_by_labels(
                *_assign_tiles(combined, n_left_tiles[key_idx], n_right_tiles[key_idx])
            ):
                rows.append((*bucket, *tile, *_pack_excerpts(combined.take(members))))
        key_types = dict.fromkeys(["bucket", "left_tile", "right_tile"], pa.int64())
        types = key_types | dict.fromkeys(["ranges", "shingles"], pa.binary())
        return pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )

    def without(self, matches: pa.Table) -> pa.Table:
        """Return every document in the block with its verified passages and tile matches removed."""
        tile_matches = matches.filter(pc.field("kind").is_null())
        doc_id, *rest = (tile_matches[name].to_numpy() for name in _MATCH_COLUMNS)
        match_arrays = [
            _unpack_messages(matches, "passages", 4),
            np.stack([np.searchsorted(self.ids, doc_id), *rest]),
        ]
        doc, start, end, source_id = np.concatenate(match_arrays, axis=1)
        end = end + self.rule.shingle_words - 1
        source_ids, source = np.unique(source_id, return_inverse=True)
        pairs, pair = np.unique(doc << 32 | source, return_inverse=True)
        pair, low, high = merge_ranges(pair, start, end)
        order = np.lexsort((high, low, pairs[pair] >> 32))
        fields = [low[order], high[order], source_ids[pairs[pair[order]] & 0xFFFFFFFF]]
        passages = pa.StructArray.from_arrays(
            fields, ["start_word", "end_word", "source_doc_id"]
        )
        passage_counts = np.bincount(pairs[pair] >> 32, minlength=len(self.ids))

        words = Words.of(self.texts)
        doc, low, high = merge_ranges(doc, start, end)
        return pa.table(
            {
                "doc_id": self.ids,
                "text": _remove_word_ranges(self.texts, words, doc, low, high),
                "n_words": words.counts,
                "removed_words": np.bincount(doc, high - low, len(self.ids)).astype(
                    np.int64
                ),
                "passages": pa.ListArray.from_arrays(
                    lengths_to_offsets(passage_counts), passages
                ),
            }
        )

    def _tokens(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected documents' shingle hashes, and offsets into them for every document in the block."""
        is_selected = np.bincount(doc_indices, minlength=len(self.ids)) > 0
        words = Words.of(pc.if_else(is_selected, self.texts, None), lower_case=True)
        tokens, counts = shingle_hashes(
            words.hashes(), words.counts, self.rule.shingle_words
        )
        return tokens, lengths_to_offsets(counts)

    def _intervals(self) -> np.ndarray:
        """Return (document, first start, last start, signature key) for the intervals of all bands, sorted by key."""
        rule = self.rule
        tokens, offsets = self._tokens(np.arange(len(self.ids)))
        counts, parts = np.diff(offsets), []
        for batch in slices_by_weight(counts, TREE_BATCH_TOKENS):
            batch_offset = offsets[batch.start]
            for band in range(rule.bands):
                hash_functions = range(
                    band * rule.band_hashes, (band + 1) * rule.band_hashes
                )
                batch_tokens = tokens[batch_offset : offsets[batch.stop]]
                first, last, signature = signature_intervals(
                    batch_tokens, counts[batch], rule.width, hash_functions
                )
                doc = np.searchsorted(offsets, batch_offset + first, "right") - 1
                shift = batch_offset - offsets[doc]
                parts.append(
                    np.stack(
                        [
                            doc,
                            first + shift,
                            last + shift,
                            self.blocking.keys(signature),
                        ]
                    )
                )
        intervals = np.concatenate(parts, axis=1)
        return intervals.take(np.argsort(intervals[3]), axis=1)

    def _holders(
        self, doc: np.ndarray, first: np.ndarray, last: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return per key the smallest document id, its first start, the distance to its last, and the key's count."""
        earliest = np.minimum.reduceat(doc << 32 | first, starts)
        extent = (
            earliest
            - np.minimum.reduceat((doc << 32) - last, starts)
            - 2 * (earliest & 0xFFFFFFFF)
        )
        return np.stack(
            [
                self.ids[earliest >> 32],
                earliest & 0xFFFFFFFF,
                extent,
                np.diff(starts, append=len(doc)),
            ]
        )


def _build_messages(
    home_blocks: list, kinds: list, source_ids: list, payloads: list
) -> pa.Table:
    types = {
        "home": pa.int64(),
        "kind": pa.string(),
        "source_id": pa.int64(),
        "payload": pa.binary(),
    }
    return pa.table([home_blocks, kinds, source_ids, payloads], schema=pa.schema(types))


def _unpack_messages(messages: pa.Table, kind: str, n_columns: int) -> np.ndarray:
    return unpack(
        messages.filter(pc.field("kind") == kind)["payload"].to_pylist(), n_columns
    )


def _truncate_hashes(tokens: np.ndarray) -> np.ndarray:
    """Keep the upper 32 bits of each shingle hash, which is enough to compare two passages."""
    return (tokens >> 32).view(np.int64)


def _in_ranges_mask(
    offsets: np.ndarray, doc: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the shingles inside any of the half-open ranges, for documents starting at ``offsets``."""
    doc, starts, ends = merge_ranges(doc, starts, ends)
    mask = np.zeros(offsets[-1], bool)
    mask[ranges(offsets[doc] + starts, ends - starts)] = True
    return mask


def _assign_tiles(
    excerpts: Excerpts, n_left_tiles: np.ndarray, n_right_tiles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (row, left tile, right tile) assignments.

    An open range is hashed to one left tile and replicated across all right tiles, and vice versa for a source.
    """
    is_query = excerpts.stretches > 0
    tile_hash = (
        excerpts.contents()
        + mix64(excerpts.doc_id.view(np.uint64)).view(np.int64) * is_query
    )
    n_tiles, n_replicas = np.where(
        is_query, [n_left_tiles, n_right_tiles], [n_right_tiles, n_left_tiles]
    )
    row = lengths_to_segment_ids(n_replicas)
    tiles = np.stack(
        [(tile_hash % n_tiles)[row], ranges(np.zeros_like(n_replicas), n_replicas)]
    )
    return row, *np.where(is_query[row], tiles, tiles[::-1])


def _group_by_labels(
    rows: np.ndarray, *labels: np.ndarray
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each distinct combination of labels with its rows."""
    order = np.lexsort(labels)
    for members in np.split(order, group_starts(*(label[order] for label in labels)))[
        1:
    ]:
        yield [int(label[members[0]]) for label in labels], rows[members]


def _pack_excerpts(excerpts: Excerpts) -> tuple[bytes, bytes]:
    return pack(*excerpts[:-2]), pack(
        excerpts.cut.astype(np.int64) << 32 | excerpts.shingles
    )


def _source_shingles(
    excerpts: list[bytes],
    pair_source: np.ndarray,
    pair: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the shingles in each pair's source ranges, with the pair index in the upper 32 bits."""
    parts = [
        unpack([payload], 2) + [[source << 32], [0]]
        for source, payload in enumerate(excerpts)
    ]
    positions, shingles = np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)
    begin, end = (
        np.searchsorted(positions, pair_source[pair] << 32 | bound)
        for bound in (low, high)
    )
    return np.repeat(pair, end - begin) << 32 | shingles[ranges(begin, end - begin)]


def _remove_word_ranges(
    texts: pa.Array, words: Words, doc: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint word ranges from the texts, including each range's trailing whitespace."""
    first_word = lengths_to_offsets(words.counts)[doc]
    word_starts = np.append(words.starts, len(words.data))
    begins, ends = (
        word_starts[first_word + bound] - words.text_starts[doc]
        for bound in (low, high)
    )
    contents = texts.to_pylist()
    for range_indices in np.split(np.arange(len(doc)), group_starts(doc))[1:]:
        text = contents[doc[range_indices[0]]]
        retained_ranges = zip(
            [0, *ends[range_indices]], [*begins[range_indices], len(text)]
        )
        contents[doc[range_indices[0]]] = b"".join(
            text[start:end] for start, end in retained_ranges
        )
    return pa.array(contents, pa.binary())
