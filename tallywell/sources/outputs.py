"""Job outputs: Parquet tables, CSV exports and fitted state.

Every write goes to a new numbered folder and is committed only once its ``_SUCCESS`` marker exists.
As a result, partial writes are never visible, a job can overwrite a table it is reading, and nothing
is ever deleted. An output consists of its latest ``full`` folder and any later ``part`` folders. A
``merged-<level>-<number>`` folder supersedes the folders from that sequence number up to its own.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.sql import extend, quote
from tallywell.operators.partitioning import disable_broadcast
from tallywell.session import run_concurrently, new_run_folder
from tallywell.sources import files, state

# Quoting follows RFC 4180. A fixed line separator preserves carriage returns inside values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so files are not splittable: each is read by a single task.
CSV_FILE_ROWS = 50_000


class MissingInputError(RuntimeError):
    """Raised when a job runs before the upstream job has written its input."""


@dataclass(frozen=True)
class _Output:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return any(map(self._is_finished, reversed(self._started())))

    def current_folders(self) -> list[str]:
        """Return the committed folders that make up the current snapshot, oldest first."""
        folders, superseded_from = [], math.inf
        for name in reversed(self._started()):
            if _parse_sequence_number(name) < superseded_from and self._is_finished(
                name
            ):
                folders.insert(0, f"{self.path}/{name}")
                # Part folders supersede nothing, and concurrent appends may share a sequence number.
                if not _parse_kind(name).startswith("part"):
                    superseded_from = _parse_first_sequence_number(name)
        if not folders:
            raise MissingInputError(
                f"Nothing has been written to {self.path}. Run the stage that makes it first."
            )
        return folders

    def _started(self) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, self.path)
            if name.partition("-")[0].isdigit()
        ]

    def _is_finished(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def _next_folder(self, kind: str) -> str:
        sequence_number = 1 + max(
            map(_parse_sequence_number, self._started()), default=0
        )
        return f"{self.path}/{sequence_number:08d}-{kind}"


class Table(_Output):
    """A Parquet table with atomic overwrites and appends."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.current_folders())

    def replace(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite the table using the given Parquet ``options`` and return the rows read back from storage."""
        folder = self._next_folder("full")
        rows.write.options(**(options or {})).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def append(self, rows: DataFrame, once_as: str | None = None) -> None:
        """Append rows. ``once_as`` is an idempotency key: appends that share it apply once, so retries are safe."""
        kind = "part" if once_as is None else f"part-{once_as}"
        attempts = (
            (name for name in self._started() if _parse_kind(name) == kind)
            if once_as
            else ()
        )
        if not any(map(self._is_finished, attempts)):
            rows.write.parquet(self._next_folder(kind))

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table, creating the table if needed."""
        if self.exists():
            existing_keys_df = disable_broadcast(self.read().select(*keys).distinct())
            rows = rows.join(existing_keys_df, list(keys), "left_anti").select(
                rows.columns
            )
        self.append(rows)

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame], parts_per_merge: int
    ) -> None:
        """Merge the latest ``parts_per_merge`` folders for as long as they share a compaction level.

        This keeps both the number of rewrites per row and the number of active folders logarithmic.
        """
        while (
            len(latest_folders := self.current_folders()[-parts_per_merge:])
            == parts_per_merge
        ):
            names = [folder.rpartition("/")[2] for folder in latest_folders]
            if _parse_compaction_level(names[0]) != _parse_compaction_level(names[-1]):
                break
            merged_folder = self._next_folder(
                f"merged-{_parse_compaction_level(names[0]) + 1}-{_parse_first_sequence_number(names[0])}"
            )
            merge_fn(self.spark.read.parquet(*latest_folders)).write.parquet(
                merged_folder
            )


class CsvExport(_Output):
    """A folder of CSV files with headers. Empty strings and NaN are written as null; all other values round-trip."""

    def replace(self, rows: DataFrame) -> None:
        nan_to_null_exprs = {
            name: f"nanvl({quote(name)}, NULL)"
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
        options = {**CSV_OPTIONS, "emptyValue": "", "maxRecordsPerFile": CSV_FILE_ROWS}
        extend(rows, nan_to_null_exprs).write.options(**options).csv(
            self._next_folder("full")
        )

    def read(self, schema: str) -> DataFrame:
        return read_csv(self.spark, self.current_folders()[0], schema)


class SavedState(_Output):
    """A fitted encoder or model, stored as JSON."""

    def save(self, fitted_state: Any) -> None:
        folder = self._next_folder("full")
        files.write_bytes(
            self.spark, f"{folder}/state.json", state.to_json(fitted_state).encode()
        )
        files.write_bytes(self.spark, f"{folder}/_SUCCESS", b"")

    def load(self) -> Any:
        return state.from_json(
            files.read_bytes(
                self.spark, f"{self.current_folders()[0]}/state.json"
            ).decode()
        )


@dataclass(frozen=True)
class Workspace:
    """A folder of named outputs."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        """Create an empty workspace in the session's shared folder."""
        return cls(spark, new_run_folder(spark, name))

    def __truediv__(self, name: str) -> "Workspace":
        return Workspace(self.spark, f"{self.path}/{name}")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def csv(self, name: str) -> CsvExport:
        return CsvExport(self.spark, f"{self.path}/{name}")

    def state(self, name: str) -> SavedState:
        return SavedState(self.spark, f"{self.path}/{name}")

    def replace_tables(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return them read back from storage.

        If building a table triggers Spark jobs, pass a callable so that those jobs also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            source = tables[name]
            return self.table(name).replace(
                source if isinstance(source, DataFrame) else source()
            )

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, (partial(write_table, name) for name in tables)
                ),
            )
        )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that doesn't match it."""
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def _parse_kind(folder_name: str) -> str:
    return folder_name.partition("-")[2]


def _parse_sequence_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _parse_compaction_level(folder_name: str) -> int:
    return (
        int(folder_name.split("-")[2])
        if _parse_kind(folder_name).startswith("merged")
        else 0
    )


def _parse_first_sequence_number(folder_name: str) -> int:
    """Return the sequence number of the oldest folder whose data this folder contains or supersedes."""
    if _parse_kind(folder_name) == "full":
        return 0
    return (
        int(folder_name.split("-")[3])
        if _parse_compaction_level(folder_name)
        else _parse_sequence_number(folder_name)
    )
