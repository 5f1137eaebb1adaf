"""Queries that run the corpus operators on a directory of tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_sort, coalesce, col, expr

from tallywell.llm import (
    bpe,
    jaccard,
    line_runs,
    mixing,
    passages,
    pivot_index,
    posting_lists,
    quality,
    warc,
)
from tallywell.operators.partitioning import checkpoint_frame, spread
from tallywell.session import new_run_folder
from tallywell.sources.inputs import read_input

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
MIN_QUALITY = 0.3
HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 = 0"
SEARCH_QUERY_FILTER = "vec_id % 50 = 0"
VOCABULARY_FILE = "word_bpe_49k.json"


def source_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix with a budget of 1.5x the corpus, cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a quality model, holding out 20% of the labels, and return a column that scores ``text``."""
    return quality.train_quality_model(
        docs, labels.filter(f"NOT ({HOLDOUT_FILTER})")
    ).score(docs.sparkSession, col("text"))


def load_word_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to ``TOKENIZER_DIR`` on the submitting machine."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    )
    return bpe.Vocabulary.load(spark, f"{tokenizer_dir}/{VOCABULARY_FILE}")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the source mix samples from each document."""
    return source_mix(_read_documents(spark, sf_dir)).shares()


def warc_bundles(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive the pages, read them back and return per-page metadata, resolving each revisit to its response."""
    archive_dir = archive_dir or new_run_folder(spark, "warc")
    warc.write_archive(read_input(spark, sf_dir, "pages"), archive_dir)
    payload_stats = "struct(page_id, bigint(length(payload)) AS bytes, sha2(payload, 256) AS digest) AS own"
    archive_df = warc.read_archive(spark, archive_dir)
    records = checkpoint_frame(
        archive_df.selectExpr("record_id", "record_type", "refers_to", payload_stats)
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS holder_id", "own AS holder"
    )
    return records.join(
        responses, coalesce("refers_to", "record_id") == col("holder_id"), "left"
    ).selectExpr(
        "own.page_id",
        "holder.bytes AS payload_bytes",
        "holder.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder.page_id, NULL) AS refers_to",
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_documents(spark, sf_dir)
    score = quality_score(docs, read_input(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id", expr(HOLDOUT_FILTER).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def embedding_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_input(spark, sf_dir, "embeddings")
    neighbours, _ = posting_lists.nearest_neighbours(
        vectors, vectors.filter(SEARCH_QUERY_FILTER)
    )
    return neighbours


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in earlier documents, and list their source documents."""
    cleaned = passages.remove_repeated_passages(read_input(spark, sf_dir, "documents"))
    return cleaned.withColumn(
        "source_doc_ids", array_sort(array_distinct("passages.source_doc_id"))
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, and single lines of three or more words, keeping the first occurrence."""
    return line_runs.remove_repeated_lines(
        read_input(spark, sf_dir, "documents").select("doc_id", "text")
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return connected components of embeddings linked by a cosine similarity of at least 0.95."""
    return pivot_index.embedding_components(read_input(spark, sf_dir, "embeddings"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return connected components of documents linked by a five-word shingle Jaccard similarity of at least 0.8."""
    components = jaccard.jaccard_components(read_input(spark, sf_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token ids and decoded text."""
    vocabulary = load_word_vocabulary(spark, tokenizer_dir)
    return bpe.round_trip(
        _read_documents(spark, sf_dir).select("doc_id", "text"), vocabulary
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_input(spark, sf_dir, "documents"), "doc_id")
