"""Synthetic texts and vectors for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallywell.llm.words import WORD_PATTERN
from tallywell.sources.inputs import create_local_frame


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return words


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    return create_local_frame(
        spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
    ).repartition(3)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    data = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return create_local_frame(
        spark, data, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each name, with the name itself as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
