import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallywell.session import create_local_session
from tallywell.sources.outputs import Workspace
from tests.awkward import write_edge_case_tables
from tests.comparing import get_query_plan


@pytest.fixture(scope="session")
def spark():
    # Test jobs are so short that the JVM's optimizing JIT compiler would cost more time than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    )
    session = create_local_session(
        memory="3g",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": jvm_options,
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_tables), data_dir)
    return str(data_dir)


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def written(out, monkeypatch) -> Workspace:
    """Redirect query side outputs to the test workspace and return it."""
    monkeypatch.setattr(Workspace, "fresh", lambda spark, name: out)
    return out


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured_plans.append(get_query_plan(writer._df))
        or original_parquet(writer, path),
    )
    return captured_plans
