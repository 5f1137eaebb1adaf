"""A text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of words and of word shapes. A shape encodes a word's first and last character class,
its length, and whether it repeats the previous word, so it generalises to out-of-vocabulary words. Each
feature value is the square root of its relative frequency, so texts of any length map to unit vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, desc

from tallywell.functions.sql import project, quote
from tallywell.llm.arrays import (
    byte_lengths,
    group_starts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
    slices_by_weight,
)
from tallywell.llm.frames import bounded_sample, deduplicate_by_key
from tallywell.llm.words import Words, shingle_hashes
from tallywell.operators.partitioning import checkpoint_frame
from tallywell.session import configure_session

SLICE_BYTES = 2**19

# Digits, uppercase letters, lowercase letters and non-ASCII bytes form one class each; other bytes map to themselves.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    _BYTE_CLASS[_first : _last + 1] = _first


@dataclass(frozen=True)
class Features:
    """Feature hasher that maps n-grams of up to ``max_words`` words into ``2 ** bits`` buckets."""

    max_words: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of weights; the last is the intercept."""
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero features in sparse COO format (row, feature index, value), sorted by row."""
        words = Words.of(texts)
        hashes = words.hashes()
        coords = []
        for tokens in (hashes, _hash_word_shapes(words, hashes)):
            for size in range(1, self.max_words + 1):
                ngrams, counts = shingle_hashes(tokens, words.counts, size)
                coords.append(
                    lengths_to_segment_ids(counts) << 32
                    | (ngrams >> (64 - self.bits)).view(np.int64)
                )
        coords = np.sort(
            np.concatenate([*coords, np.arange(len(texts)) << 32 | self.size - 1])
        )
        starts = group_starts(coords)
        rows = coords[starts] >> 32
        indices = coords[starts] & 0xFFFFFFFF
        counts = np.diff(starts, append=len(coords))
        totals = np.where(
            indices == self.size - 1, 1, np.bincount(rows, counts)[rows] - 1
        )
        return rows, indices, np.sqrt(counts / totals)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates ``alpha / (beta + sqrt(n))``.

    The state has two rows: the adjusted sum of gradients ``z`` and the sum of squared gradients ``n``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    batch_rows: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: tuple[np.ndarray, ...], labels: np.ndarray
    ) -> None:
        """Update the state in place, processing the rows in order in mini-batches."""
        for start in range(0, len(labels), self.batch_rows):
            batch = slice(
                *np.searchsorted(features[0], [start, start + self.batch_rows])
            )
            rows, indices, values = (column[batch] for column in features)
            active_indices, inverse = np.unique(indices, return_inverse=True)
            z, n = state[:, active_indices]
            weights = self.weights((z, n))
            margins = np.bincount(rows - start, weights[inverse] * values)
            errors = _sigmoid(margins) - labels[start : start + self.batch_rows]
            gradient = np.bincount(inverse, errors[rows - start] * values)
            new_n = n + gradient**2
            state[:, active_indices] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
                new_n,
            )


@dataclass(frozen=True)
class QualityModel:
    features: Features
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for each full text. Null or blank text is scored by the intercept alone."""
        broadcast_model = configure_session(spark).sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                scores = np.empty(len(texts))
                for chunk in slices_by_weight(byte_lengths(texts), SLICE_BYTES):
                    rows, indices, values = broadcast_model.value.features.of(
                        texts[chunk]
                    )
                    scores[chunk] = _sigmoid(
                        np.bincount(
                            rows, broadcast_model.value.weights[indices] * values
                        )
                    )
                yield pa.array(scores)

        return quality_score(text.cast("string"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_training_rows: int = 50_000,
    shard_rows: int = 4096,
    epochs: int = 3,
    features: Features = Features(),
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> QualityModel:
    """Train on the full texts of at most ``max_training_rows`` labelled ids, sampled by hash.

    In each epoch, shards of about ``shard_rows`` rows run FTRL in parallel from the same state, and the
    resulting states are averaged. Sharding and row order are derived from the ids, so training is
    deterministic across clusters.

    Labels other than 0 and 1 and rows with a null id are ignored. Rows are deduplicated by id, using the
    mean label and the greatest text. If there is no labelled text, every score is 0.5.
    """
    sc = configure_session(docs.sparkSession).sparkContext
    raw_labels = project(
        labels,
        derived={"id": quote(id_column), "label": f"double({quote(label_column)})"},
    )
    valid_labels = (
        raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    n_labels = valid_labels.count()
    sampled_labels = broadcast(
        bounded_sample(valid_labels, "id", n_labels, max_training_rows, seed)
    )
    n_shards = max(math.ceil(min(n_labels, max_training_rows) / shard_rows), 1)

    texts = project(
        docs, derived={"id": quote(id_column), "text": f"string({quote(text_column)})"}
    )
    shuffled = texts.join(sampled_labels, "id").selectExpr(
        "*", f"xxhash64({seed}, id) AS turn"
    )
    sharded = shuffled.selectExpr(
        "*", f"int(pmod(turn, {n_shards})) AS shard"
    ).repartitionById(n_shards, "shard")
    examples = checkpoint_frame(
        deduplicate_by_key(sharded, ["shard", "turn", "id"], [desc("text")]).select(
            "text", "label"
        )
    )

    state = np.zeros((2, features.size))
    for _ in range(epochs):
        broadcast_state = sc.broadcast(state)
        results = examples.mapInArrow(
            _make_shard_trainer(broadcast_state, features, ftrl),
            "rows bigint, state binary",
        ).toArrow()
        broadcast_state.unpersist()
        if len(results):
            states = [
                np.frombuffer(state_bytes, np.float32)
                for state_bytes in results["state"].to_pylist()
            ]
            state = np.average(
                states, axis=0, weights=results["rows"].to_numpy()
            ).reshape(state.shape)
    return QualityModel(features, ftrl.weights(state))


def _make_shard_trainer(broadcast_state, features: Features, ftrl: Ftrl):
    def train_shard(batches):
        state, n_rows = broadcast_state.value.copy(), 0
        for batch in batches:
            for chunk in slices_by_weight(byte_lengths(batch["text"]), SLICE_BYTES):
                ftrl.learn(
                    state,
                    features.of(batch["text"][chunk]),
                    batch["label"][chunk].to_numpy(),
                )
            n_rows += len(batch)
        if n_rows:
            yield pa.record_batch(
                {"rows": [n_rows], "state": [state.astype(np.float32).tobytes()]}
            )

    return train_shard


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    repeats = np.zeros(len(hashes) + 1, np.uint64)
    repeats[1:-1] = hashes[1:] == hashes[:-1]
    repeats[lengths_to_offsets(words.counts)] = 0
    first_class = _BYTE_CLASS[words.data[words.starts]]
    last_class = _BYTE_CLASS[words.data[words.ends - 1]]
    length_class = np.minimum((words.ends - words.starts) // 8, 4).view(np.uint64)
    return mix64(
        first_class << 24 | last_class << 16 | length_class << 8 | repeats[:-1] << 1 | 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
