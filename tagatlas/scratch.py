"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss and gives the planner
accurate size statistics. Size estimates become unreliable after a few passes of an iterative job.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tagatlas.files import StorageDirectory
from tagatlas.session import is_local, settings_applied

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagatlas-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tagatlas-{sc.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to Parquet and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    name = f"step-{uuid.uuid4().hex}"
    if (scoped_names := _scoped_paths.get()) is not None:
        scoped_names.append(name)
    path = f"{_application_folder(spark)}/{name}"
    frame.write.parquet(path)
    materialized = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized] = name
    return materialized


def release(*frames: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed; ignore other DataFrames."""
    for frame in frames:
        if name := _materialized_paths.pop(frame, None):
            StorageDirectory(
                frame.sparkSession, _application_folder(frame.sparkSession)
            ).remove(name)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named aggregate metrics in the same pass.

    Metrics are collected in the write tasks. Spark counts only one attempt per task, so they stay
    exact when tasks are retried.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit so long-running jobs don't leak storage."""
    scoped_names: list[str] = []
    token = _scoped_paths.set(scoped_names)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        if scoped_names:
            folder = StorageDirectory(spark, _application_folder(spark))
            for name in scoped_names:
                folder.remove(name)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query instead of waiting for garbage collection."""
    with settings_applied(spark, {_SHUFFLE_CLEANUP_SETTING: True}):
        yield


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the block; lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
