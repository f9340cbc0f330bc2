"""Shared utilities for operators that run NumPy inside Spark tasks."""

import io
import uuid
import zipfile
from importlib import resources
from weakref import WeakSet

import numpy as np
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tagatlas.files import StorageDirectory
from tagatlas.scratch import new_scratch_folder

_shipped: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package as a zip file so executors can import it without installing it."""
    if spark.sparkContext in _shipped:
        return
    buffer = io.BytesIO()
    pending = [("tagatlas", resources.files("tagatlas"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    scratch_dir, name = (
        StorageDirectory(spark, new_scratch_folder(spark, "code")),
        f"tagatlas-{uuid.uuid4().hex}.zip",
    )
    scratch_dir.create(name, buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.uri(name))
    _shipped.add(spark.sparkContext)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    offsets = np.repeat(starts + sizes - sizes.cumsum(), sizes)
    return offsets + np.arange(len(offsets))
