"""Helpers for checkpointing to shared storage and running concurrent Spark jobs.

Intermediate results are written to ``spark.checkpoint.dir``, never to executor-local
disk, so an executor failure loses only its running tasks.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_temporary_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "passing_checkpoints", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared storage directory and ensure Spark checkpoints to it.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir() or ""
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fieldgrade-")
    shared_dir = shared_dir.rstrip("/")
    if f"{urlparse(shared_dir).path}/" not in f"{checkpoint_dir}/":
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (paths := _temporary_checkpoints.get()) is not None:
        paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple[int, ...]]:
    """Run :func:`checkpoint` and collect integer aggregates in the same pass."""
    observation_name = f"measures_{uuid.uuid4().hex}"
    observed_df = df.observe(observation_name, *aggregates)
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    if metrics.isEmpty():
        # Spark optimized away the empty plan along with its observation, so aggregate directly.
        return checkpointed_df, tuple(checkpointed_df.agg(*aggregates).first())
    return checkpointed_df, tuple(map(metrics.get().get, range(len(aggregates))))


@contextmanager
def passing_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints created in this context, regardless of session."""
    token = _temporary_checkpoints.set(paths := [])
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for path in paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the glob ``path`` has a match. Supports any Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave executors idle.

    Waits for all actions to finish before raising the first failure.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
