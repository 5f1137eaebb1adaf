import io
import zipfile
from types import SimpleNamespace

import pytest

from tallywell import session
from tallywell.sources.files import read_bytes


def test_published_package_includes_subpackages(spark):
    path = session.publish_package(spark)
    assert path.startswith(session.get_shared_folder(spark))
    names = zipfile.ZipFile(io.BytesIO(read_bytes(spark, path))).namelist()
    assert {"tallywell/__init__.py", "tallywell/learning/matrices.py"} <= set(names)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(spark, [spark.range(3).count, lambda: "quick"]) == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
