"""SparkSession configuration, shared scratch storage and concurrent job submission."""

import gc
import io
import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallywell.sources.files import write_bytes

RUNTIME_OPTIONS = {
    # The JVM does not JIT-compile methods above this size, and our wide projections would exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Constraint propagation time grows steeply with the number of aliased columns.
    "spark.sql.constraintPropagation.enabled": "false",
    # An Arrow batch of 10,000 long strings would use hundreds of megabytes when transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # A JSON object with duplicate keys is still well formed; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM's built-in lowercasing is sufficient for keyword search; loading ICU takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}
# Tasks allocate and free many mid-sized arrays. These settings make Python workers reuse that
# memory instead of releasing it to the OS and incurring page faults on reallocation.
WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(64 * 2**20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
}
MAX_CONCURRENT_JOBS = 16

_PACKAGE_DIR = Path(__file__).resolve().parent
_configured_applications: set[str] = set()


def create_local_session(
    cores: int | str = "*", memory: str = "4g", **options: str
) -> SparkSession:
    """Create a configured local-mode session for development and tests."""
    conf = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **options,
    }
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tallywell")
        .config(map=conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Set any required options that are still unset and make this package importable on the executors."""
    sc = spark.sparkContext
    local_options = (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if _is_local(spark)
        else {}
    )
    for name, value in (RUNTIME_OPTIONS | local_options).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if sc.applicationId not in _configured_applications:
        sc.environment.update(WORKER_ENVIRONMENT | sc.environment)
        if _is_local(spark):
            search_path = [str(_PACKAGE_DIR.parent), sc.environment.get("PYTHONPATH")]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
        else:
            sc.addPyFile(publish_package(spark))
        _configured_applications.add(sc.applicationId)
    return spark


def publish_package(spark: SparkSession) -> str:
    """Write this package as a zip archive into the shared folder and return its path."""
    buffer = io.BytesIO()
    path = f"{new_run_folder(spark, 'package')}/tallywell-{uuid.uuid4().hex[:8]}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    write_bytes(spark, path, buffer.getvalue())
    return path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, use a temporary folder in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallywell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the shared folder."""
    return f"{get_shared_folder(spark)}/tallywell/{name}-{uuid.uuid4().hex[:12]}"


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger Spark's ContextCleaner to remove unreferenced shuffle files and, if configured, checkpoints.

    The cleaner only detects them after garbage collection, which a mostly idle driver may not run for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently to maximise cluster utilisation and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
