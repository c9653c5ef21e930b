"""Spark performance tuning. None of these settings affects results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

_RUNTIME_SETTINGS = {
    # The JVM does not JIT-compile methods above 8000 bytes. A scorecard fused into one method
    # exceeds that limit and runs about seven times slower than in separate methods.
    _METHOD_LIMIT: "8000",
    # Outputs are many small files whose rows are expensive to process. At the default 4 MB open
    # cost, Spark packs partitions by file count rather than size, giving one task all large files.
    "spark.sql.files.openCostInBytes": "128k",
    # With hundreds of derived columns, constraint propagation takes longer than the query itself,
    # and it does not benefit null-safe joins.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Answers are over ten times larger in memory than in Parquet, and each task sorts its entire
# input before a partitioned write. At the default of 128 MB, that sort spills to disk.
_JOB_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# List cohort partitions with one task per core instead of Spark's default of one per directory.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16

# Generated code for a scan of this many columns still fits within the JVM's method size limit.
_WIDE_SCAN_SETTINGS = {"spark.sql.codegen.maxFields": "300"}
_LARGEST_METHOD = "65535"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site per expression takes seconds for the widest reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches reuse the same generated classes, and need more than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Clean up unreferenced checkpoints so that they do not accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_holders: Counter[tuple[SparkSession, str]] = Counter()
_ref_count_lock = threading.Lock()


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference-counted and unset only when the last concurrent job using them exits.
    """
    with _ref_count_lock:
        acquired_keys = {key for key in settings if _holders[spark, key]}
        acquired_keys.update(_set_missing_configs(spark, settings))
        _holders.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _ref_count_lock:
            for key in acquired_keys:
                _holders[spark, key] -= 1
                if not _holders[spark, key]:
                    del _holders[spark, key]
                    spark.conf.unset(key)


def tuned_session(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the runtime and job defaults to any session."""
    return defaulting(spark, {**_runtime_settings(spark), **_JOB_SETTINGS})


@contextmanager
def filtering_early(spark: SparkSession) -> Iterator[None]:
    """Enable whole-stage codegen for a wide scan with a selective filter and little computation.

    Above 100 columns, Spark otherwise copies every column of every row before filtering.
    """
    with tuned_session(spark), defaulting(spark, _WIDE_SCAN_SETTINGS):
        tuned_limit = _RUNTIME_SETTINGS[_METHOD_LIMIT]
        with _ref_count_lock:
            if limit_raised := spark.conf.get(_METHOD_LIMIT) == tuned_limit:
                spark.conf.set(_METHOD_LIMIT, _LARGEST_METHOD)
        try:
            yield
        finally:
            if limit_raised:
                spark.conf.set(_METHOD_LIMIT, tuned_limit)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a tuned session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("fieldgrade")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_missing_configs(spark, _runtime_settings(spark))
    return spark


def _runtime_settings(spark: SparkSession) -> dict[str, str]:
    listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return {**_RUNTIME_SETTINGS, _LISTING_TASKS: str(listing_tasks)}


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
