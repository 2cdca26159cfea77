"""Sending this package's code to executors that do not have it installed."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import cache

from pyspark.sql import SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_folder = tempfile.TemporaryDirectory(prefix="starhouse-code-")


@cache
def _archive() -> str:
    path = os.path.join(_folder.name, "starhouse.zip")
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, files in os.walk(_PACKAGE):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(_PACKAGE)))
    return path


def share_code(spark: SparkSession) -> None:
    """Let Python tasks of this session import the package; does nothing the second time."""
    if os.path.isdir(_PACKAGE) and not any(
            f.endswith("/starhouse.zip") for f in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(_archive())
