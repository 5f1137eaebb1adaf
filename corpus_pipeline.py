"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the documents table schema, with ``n_chars`` kept in sync with the text; other columns are dropped.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallywell.llm import bpe, jaccard, line_runs, queries
from tallywell.llm.words import WORD_PATTERN
from tallywell.operators.partitioning import spread
from tallywell.sources.inputs import read_input
from tallywell.sources.outputs import Workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The score depends only on the text (null is treated as empty), so duplicate rows are kept or dropped
    together. If there are no labels, all documents are kept.
    """
    docs = spread(docs.select(DOCUMENT_COLUMNS), "doc_id")
    return docs.filter(
        queries.quality_score(docs, read_input(spark, sf_dir, "labels"))
        >= queries.MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left with no words.

    Rows whose text was already null or blank, and rows with a null id, pass through unchanged.
    """
    deduped_df = line_runs.remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return _to_documents(
        deduped_df.filter((col("removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts with no words are never treated as duplicates. One row is kept per id, and rows with a null id are dropped.
    """
    return jaccard.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents so that each source, including null, meets its word budget.

    Repeated documents keep their id. Documents with no words are dropped.
    """
    return _to_documents(queries.source_mix(docs.select(DOCUMENT_COLUMNS)).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text. Null text yields no tokens."""
    return bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"),
        queries.load_word_vocabulary(spark),
    ).selectExpr(
        "* EXCEPT (decoded)",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents table, writing each result as Parquet for the next stage to read.

    Results are written to ``output_dir``, which defaults to a new directory under the session's shared directory.
    Rerunning with the same directory resumes after the last completed stage.
    """
    workspace = (
        Workspace(spark, output_dir) if output_dir else Workspace.fresh(spark, "corpus")
    )
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = workspace.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _to_documents(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
