"""Check that streams restarted between micro-batches produce the same result as an uninterrupted run."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallywell.queries import streams_sql
from tallywell.questionnaire import REQUEST_TYPES, RESPONSE_TYPES
from tallywell.streaming import ingest, monitoring, runner
from tests.comparing import assert_same_rows, run_duckdb_query


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a generator function that writes a table file by file, yielding a new stream over the directory each time."""

    def generate_streams(table: pa.Table, column_types: dict, num_files: int = 2):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for i in range(num_files):
            pq.write_table(
                table.take(list(range(i, len(table), num_files))),
                input_dir / f"{i}.parquet",
            )
            yield runner.read_stream(spark, str(input_dir), column_types)

    return generate_streams


def test_upsert_table_uses_tiered_compaction_instead_of_full_rewrites(
    spark, out, monkeypatch
):
    monkeypatch.setattr(runner, "PARTS_PER_MERGE", 3)
    upsert_table = runner.UpsertTable(out.table("keyed"), ["id"], ["arrival"])
    for batch_id in [*range(13), 4]:
        upsert_table.upsert(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} AS arrival"
            ),
            batch_id,
        )
    expected = [(key, max(key - 1, 0)) for key in range(14)]
    assert (
        sorted(upsert_table.read().collect())
        == sorted(upsert_table.read_mostly_unique().collect())
        == expected
    )
    assert [
        len(pq.read_table(folder)) for folder in upsert_table.table.current_folders()
    ] == [10, 4, 2]
    assert (
        sum(
            len(pq.read_table(folder))
            for folder in Path(upsert_table.table.path).iterdir()
        )
        == 13 * 2 + 4 * 4 + 10
    )


def test_class_counts(arriving, awkward_tables, out):
    for stream in arriving(
        pq.read_table(f"{awkward_tables}/responses.parquet"), RESPONSE_TYPES
    ):
        monitoring.start_class_counts(stream, out).awaitTermination()
    assert_same_rows(
        monitoring.daily_classes(out).read(),
        run_duckdb_query(awkward_tables, streams_sql.DAILY_CLASSES),
    )
