"""Line deduplication: remove later occurrences of repeated runs of lines, using only DataFrame operations.

Each document is encoded as a sequence of line ids, and a suffix array groups identical runs.
A unique line can't be part of a repeat, so sequences are split at unique lines and only the remaining
segments are sorted. Texts are shuffled once, in the join with the runs to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    dense_rank,
    expr,
    flatten,
    isnotnull,
    lit,
    min_by,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywell.functions.sql import quote
from tallywell.llm.frames import evaluate_once, unique_column_name
from tallywell.llm.suffix_array import suffix_array, with_lcp_intervals
from tallywell.llm.words import WORD_PATTERN
from tallywell.operators.partitioning import checkpoint_frame

# The lowest bit of a line id flags whether the line is long enough to be a run by itself.
_IS_LONG_LINE = "symbol & 1 = 1"


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 2,
    min_words: int = 3,
) -> DataFrame:
    """Remove every run of lines that already occurred earlier in the same or another document.

    A run is at least ``min_lines`` lines, or a single line of at least ``min_words`` words, such as a
    footer or a paragraph. Shorter lines, like a closing brace or "Chapter 1", recur by chance.

    Returns all rows and columns with the deduplicated text, plus ``removed_lines`` and ``removed_runs``, which
    overwrite existing columns of those names. Occurrences are ordered by id, then line number, and the first
    occurrence of every line is kept. Lines are split on line feeds and matched exactly, by 63-bit hash.
    Blank lines neither count toward nor interrupt a run; those inside a removed run are removed too.

    Null and empty texts are unchanged, and a document with all lines removed retains at most whitespace.
    Rows with a null id are ignored and passed through. Rows with the same id and text are one document and get
    the same result; different texts with the same id are separate documents, ordered by text hash.
    """
    doc_col = unique_column_name(docs, "doc")
    runs_col = unique_column_name(docs, "runs")
    text = col(quote(text_column))
    repeated_runs = find_repeated_runs(
        docs, id_column, text_column, min_lines, min_words
    )
    runs_by_doc = (
        repeated_runs.groupBy("doc")
        .agg(collect_list(struct("start", "end")))
        .toDF(doc_col, runs_col)
    )
    joined = docs.join(
        runs_by_doc, _document_key(id_column, text_column) == col(doc_col), "left"
    )
    removed_lines = aggregate(
        runs_col,
        lit(0).cast("bigint"),
        lambda acc, run: acc + run["end"] - run["start"],
    )
    output_columns = {
        text_column: when(
            isnotnull(runs_col), _remove_runs(text, col(runs_col))
        ).otherwise(text),
        "removed_lines": coalesce(removed_lines, lit(0)),
        "removed_runs": coalesce(array_size(runs_col), lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(doc_col, runs_col)


def find_repeated_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 2,
    min_words: int = 3,
) -> DataFrame:
    """Find the maximal runs that :func:`remove_repeated_lines` removes.

    Returns ``doc`` (a struct of ``id`` and ``text_hash``), ``start`` and ``end`` (exclusive) as indices into
    its non-blank lines, and ``source_id``, the document in which the run's leading lines first occur.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("A run has at least one line and one word.")
    sequences = checkpoint_frame(
        _find_candidate_sequences(docs, id_column, text_column, min_lines, min_words)
    )
    suffixes = checkpoint_frame(
        with_lcp_intervals(checkpoint_frame(suffix_array(sequences)), min_lines)
    )
    # Suffixes that start with the same line also form an LCP interval, of depth one.
    single_lines = _find_later_occurrences(
        suffixes.filter(_IS_LONG_LINE), "symbol", "if(lcp > 0, 1, NULL)"
    )
    duplicates = _find_later_occurrences(
        suffixes, "interval", "if(place > interval, lcp, NULL)"
    ).union(single_lines)
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    source_id = min_by("source_id", struct("start", -col("end")))
    return (
        duplicates.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            source_id.alias("source_id"),
        )
        .drop("run")
    )


def _find_later_occurrences(
    suffixes: DataFrame, interval_column: str, lcp_expr: str
) -> DataFrame:
    """Return the line range of each interval's common prefix for every occurrence except the earliest.

    ``lcp_expr`` gives a suffix's common prefix length with the previous one in its interval, or null for the first.
    """
    repeats = suffixes.groupBy(interval_column).agg(
        F.min(struct("sequence", "offset")).alias("first"),
        F.min(expr(lcp_expr)).alias("length"),
    )
    return (
        suffixes.join(
            checkpoint_frame(repeats.filter("length IS NOT NULL")), interval_column
        )
        .filter("struct(sequence, offset) > first")
        .selectExpr(
            "sequence.doc",
            "sequence.start + offset AS start",
            "length",
            "first.sequence.doc.id AS source_id",
        )
        .withColumn("end", col("start") + col("length"))
    )


def _document_key(id_column: str, text_column: str) -> Column:
    return struct(
        col(quote(id_column)).alias("id"),
        xxhash64(quote(text_column)).alias("text_hash"),
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _line_id(line: Column, min_words: int) -> Column:
    is_long = line.rlike(rf"\A\s*+(?:\S++\s++){{{min_words - 1}}}\S")
    return shiftleft(xxhash64(line), 1).bitwiseOR(is_long.cast("bigint"))


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove each run from the text, including blank lines inside it. Run bounds index non-blank lines only."""

    def rebuild_text(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        spans = evaluate_once(
            F.filter(indices, lambda i: _is_non_blank(lines[i])),
            lambda non_blank: transform(
                runs, lambda r: sequence(non_blank[r["start"]], non_blank[r["end"] - 1])
            ),
        )
        return concat_ws(
            "\n", transform(array_except(indices, flatten(spans)), lambda i: lines[i])
        )

    return evaluate_once(split(text, "\n"), rebuild_text)


def _find_candidate_sequences(
    docs: DataFrame, id_column: str, text_column: str, min_lines: int, min_words: int
) -> DataFrame:
    """Return the line ids of each maximal segment of non-unique lines that could contain a run."""
    non_blank = F.filter(split(quote(text_column), "\n"), _is_non_blank)
    line_ids = transform(non_blank, lambda line: _line_id(line, min_words))
    encoded_docs = docs.filter(isnotnull(quote(id_column))).select(
        _document_key(id_column, text_column).alias("doc"), line_ids.alias("symbols")
    )
    lines = checkpoint_frame(encoded_docs).selectExpr(
        "doc", "posexplode(symbols) AS (line, symbol)"
    )
    # Checkpoint the aggregate, or Spark can't apply skew join optimization to frequent lines.
    repeated_ids = checkpoint_frame(
        lines.groupBy("symbol").count().filter("count > 1").drop("count")
    )
    segment_id = col("line") - dense_rank().over(
        Window.partitionBy("doc").orderBy("line")
    )
    has_long_line = expr(f"bool_or({_IS_LONG_LINE}) AS has_long_line")
    return (
        lines.join(repeated_ids, "symbol", "semi")
        .withColumn("stretch", segment_id)
        .groupBy("doc", "stretch")
        .agg(
            sort_array(collect_set(struct("line", "symbol"))).alias("lines"),
            has_long_line,
        )
        .filter(f"size(lines) >= {min_lines} OR has_long_line")
        .selectExpr(
            "struct(doc, lines[0].line AS start) AS sequence", "lines.symbol AS symbols"
        )
    )
