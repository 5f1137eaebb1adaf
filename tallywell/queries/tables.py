"""Base DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.sql import all_finite, extend
from tallywell.operators.splits import with_holdout
from tallywell.plans.features import filter_consenting
from tallywell.questionnaire import CLASSES, SEED
from tallywell.sources.inputs import read_input

HAS_LABEL = f"label BETWEEN 0 AND {len(CLASSES) - 1}"
LACKS_LABEL = f"label IS NULL OR NOT {HAS_LABEL}"


def read_consenting_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_consenting(read_input(spark, sf_dir, "responses"))


def read_feature_table(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the feature table and its feature column names."""
    df = read_input(spark, sf_dir, "feature_rows")
    return df, [name for name in df.columns if name not in ("row_id", "label")]


def complete_rows(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    """Filter the feature table to rows whose features are all finite."""
    df, features = read_feature_table(spark, sf_dir)
    return df.filter(all_finite(features)), features


def training_rows(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    """Filter the feature table to complete rows with a valid label."""
    df, features = complete_rows(spark, sf_dir)
    return df.filter(HAS_LABEL), features


def read_holdout_split(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    """Add a ``split`` column to the complete rows: stratified 70/30 'train'/'test' if labelled, otherwise 'new'."""
    df, features = complete_rows(spark, sf_dir)
    labelled = with_holdout(df.filter(HAS_LABEL), "label", "row_id", SEED)
    return labelled.union(extend(df.filter(LACKS_LABEL), {"split": "'new'"})), features
