from pathlib import Path

import numpy as np
import pytest
from tallywell.sources.outputs import MissingInputError
from tallywell.sources.state import from_json


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_replace_and_idempotent_append(spark, out):
    table = out.table("numbers")
    with pytest.raises(MissingInputError):
        table.read()
    table.append(spark.range(2), once_as="first")
    table.append(spark.range(2), once_as="first")
    table.append_new(spark.range(1, 4), ["id"])
    assert ids(table) == [0, 1, 2, 3]
    table.replace(table.read().filter("id > 1"))
    assert ids(table) == [2, 3]


def test_partial_write_is_ignored(spark, out):
    table = out.table("numbers")
    table.replace(spark.range(2))
    uncommitted_dir = Path(table.path) / "00000002-part-second"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_text("cut off")
    assert ids(table) == [0, 1]
    table.append(spark.range(5, 6), once_as="second")
    assert ids(table) == [0, 1, 5]


def test_csv_export_overwrites_and_validates_headers(spark, out):
    export = out.csv("export")
    export.replace(spark.range(9))
    export.replace(spark.range(2).selectExpr("id", "'007' AS code"))
    assert sorted(export.read("id bigint, code string").collect()) == [
        (0, "007"),
        (1, "007"),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        export.read("id bigint, name string").collect()


def test_from_json_rejects_external_classes():
    with pytest.raises(ValueError, match="isn't fitted state"):
        from_json('{"$class": "pathlib.Path"}')


def test_read_includes_all_concurrent_appends(spark, out):
    table = out.table("log")
    for name in ("one", "other"):
        spark.range(1).write.parquet(f"{table.path}/00000001-part-{name}")
    assert table.read().count() == 2


def test_csv_export_splits_large_partition_for_parallel_reads(spark, out):
    export = out.csv("export")
    export.replace(
        spark.range(120_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS note")
    )
    df = export.read("id bigint, note string").filter("note = 'two\\nlines'")
    partition_sizes = [
        row[1]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) <= 50_000
