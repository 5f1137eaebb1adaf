"""Helpers for reading input tables and creating DataFrames from small fitted results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywell.session import configure_session
from tallywell.sources import files
from tallywell.sources.outputs import MissingInputError


def input_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` in the input folder; raise ``MissingInputError`` if it doesn't exist."""
    path = f"{folder}/{name}.parquet"
    if not files.exists(configure_session(spark), path):
        raise MissingInputError(f"The input table '{name}' is missing from {folder}.")
    return path


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(spark, folder, name))


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
