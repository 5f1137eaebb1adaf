"""Exact and approximate data profiles of the consenting responses."""

from pyspark.sql import DataFrame, SparkSession

from tallywell import questionnaire as q
from tallywell.functions.sql import aggregate, extend, literal, project
from tallywell.operators import profiling, sketches
from tallywell.operators.encoders import RARE_FREQUENCY_THRESHOLD
from tallywell.plans import explore
from tallywell.plans.features import with_target
from tallywell.queries.tables import read_consenting_responses, read_feature_table
from tallywell.sources.inputs import read_input
from tallywell.sources.outputs import Workspace


def exploratory_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all exploration tables and return each column's null count, distinct count and most frequent value."""
    return explore.explore(
        read_input(spark, sf_dir, "responses"), Workspace.fresh(spark, "explore")
    )


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns with missing values, ordered by null count descending."""

    def null_count_expr(name: str) -> str:
        return f"count_if({profiling.normalise_nan_and_zero(name, explore.PROFILED_TYPES[name])} IS NULL)"

    counts = sketches.aggregate_per_column(
        read_consenting_responses(spark, sf_dir),
        explore.PROFILED_COLUMNS,
        null_count_expr,
        "column_name",
    )
    return profiling.null_counts(counts.withColumnRenamed("result", "null_count"))


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of responses per wellbeing class, including empty classes."""
    stack_args = ", ".join(
        f"'{name}', count_if(label = {label}), count(*)"
        for label, name in enumerate(q.CLASSES)
    )
    labelled = with_target(read_consenting_responses(spark, sf_dir))
    counts = labelled.selectExpr(
        f"stack({len(q.CLASSES)}, {stack_args}) AS (wellbeing_class, n, total)"
    )
    return counts.selectExpr(
        "wellbeing_class", "n", "try_divide(100D * n, total) AS pct"
    )


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for each numeric column."""
    columns = list(q.NUMERIC_TYPES)
    return profiling.numeric_summary(
        profiling.count_values(read_consenting_responses(spark, sf_dir), columns),
        columns,
    )


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's values and rank them by frequency."""
    return profiling.rank_values(
        profiling.count_values(
            read_consenting_responses(spark, sf_dir), explore.PROFILED_COLUMNS
        )
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and rank the options and free-text entries in the multi-select answers."""
    return profiling.rank_tokens(
        profiling.count_values(read_consenting_responses(spark, sf_dir), q.LIST_COLUMNS)
    )


def answers_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate each low-cardinality column against wellbeing class, excluding the wellbeing scale items."""
    columns = [name for name in explore.PROFILED_COLUMNS if name not in q.ITEMS]
    responses = read_consenting_responses(spark, sf_dir)
    counts = explore.count_by_class(
        responses,
        profiling.find_low_cardinality_candidates(responses, columns) or columns[:1],
    )
    return profiling.crosstab(counts, "wellbeing_class")


def missing_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per wellbeing class for each column that has any."""
    return explore.missing_by_class(read_consenting_responses(spark, sf_dir))


def wellbeing_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return class counts and mean scores per residential area, grouping unmatched area codes into one row."""
    agg_exprs = {
        "n": "count(*)",
        **{
            f"n_{label}": f"count_if(label = {label})"
            for label in range(len(q.CLASSES))
        },
        "emotional": "sum(emotional_score)",
        "behaviour": "sum(behaviour_score)",
    }
    # Pre-aggregate to one row per join key so that areas with many responses don't skew the join.
    per_code = aggregate(
        with_target(read_consenting_responses(spark, sf_dir)), ["area_code"], agg_exprs
    )
    areas = read_input(spark, sf_dir, "areas").selectExpr(
        "area_code", "area_name", "area_rank", "true AS is_known"
    )
    joined = extend(
        per_code.join(areas, "area_code", "left"),
        {"area_code": f"if(is_known, area_code, {literal(q.AREA_NOT_FOUND)})"},
    )
    per_area = aggregate(
        joined,
        ["area_code", "area_name", "area_rank"],
        {name: f"sum({name})" for name in agg_exprs},
    )
    return project(
        per_area,
        [name for name in per_area.columns if name not in ("emotional", "behaviour")],
        {
            "significant_share": "(n - n_0) / n",
            "mean_emotional": "emotional / n",
            "mean_behaviour": "behaviour / n",
        },
    )


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.estimate_distinct_counts(
        read_consenting_responses(spark, sf_dir), explore.PROFILED_COLUMNS
    )


def approx_feature_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles of each model feature."""
    return sketches.estimate_quartiles(*read_feature_table(spark, sf_dir))


def approx_frequent_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the string values frequent enough not to be grouped as rare, without counting the long tail."""
    columns = [
        name
        for name, data_type in explore.PROFILED_TYPES.items()
        if data_type == "string"
    ]
    return sketches.estimate_frequent_values(
        read_consenting_responses(spark, sf_dir), columns, RARE_FREQUENCY_THRESHOLD
    )
