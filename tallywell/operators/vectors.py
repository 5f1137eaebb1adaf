"""Helpers for applying NumPy functions to a DataFrame, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywell.functions.sql import project, quote


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array; null elements become NaN."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def stack_columns(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric arrays as the columns of a matrix; nulls become NaN."""
    return np.array([column.to_numpy(zero_copy_only=False) for column in columns]).T


def iter_chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``length`` items, to keep temporary arrays small."""
    chunk_size = max(chunk_size, 1)
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def runs(values: np.ndarray, longest: int | None = None) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values, splitting runs longer than ``longest``."""
    run_ends = [*(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    step = max(longest or len(values), 1)
    return (
        slice(offset, min(offset + step, end))
        for start, end in zip([0, *run_ends], run_ends)
        for offset in range(start, end, step)
    )


def map_features(
    df: DataFrame,
    features: Sequence[str],
    batch_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``batch_fn`` to each batch's feature matrix; it must return the columns declared in ``schema``.

    If it returns several consecutive rows per input row, the passthrough columns are repeated to match.
    """
    # Features that are also passthrough columns and need no cast are serialised to Python only once.
    reusable_columns = {
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name in passthrough_columns
    }
    feature_aliases = [
        name if name in reusable_columns else f"_feature_{i}"
        for i, name in enumerate(features)
    ]
    cast_exprs = {
        alias: f"double({quote(name)})"
        for alias, name in zip(feature_aliases, features)
        if name not in reusable_columns
    }
    input_df = project(df, passthrough_columns, cast_exprs)
    feature_indices = list(map(input_df.columns.index, feature_aliases))
    output_schema = StructType(
        [
            *input_df.schema.fields[: len(passthrough_columns)],
            *StructType.fromDDL(schema).fields,
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_arrays = batch_fn(
                stack_columns([batch.column(index) for index in feature_indices])
            )
            row_indices = np.arange(len(batch)).repeat(
                len(output_arrays[0]) // len(batch)
            )
            passthrough_arrays = (
                column.take(row_indices)
                for column in batch.columns[: len(passthrough_columns)]
            )
            yield pa.record_batch(
                [*passthrough_arrays, *output_arrays], schema=arrow_schema
            )

    return input_df.mapInArrow(process_batches, output_schema)
