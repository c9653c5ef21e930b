"""Temporary tables in shared storage that survive executor loss and are scoped to one operator."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from fieldgrade.cluster import new_shared_path
from fieldgrade.session import defaulting

LOW_FOOTPRINT_CONF = {
    # Once a table is written, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold several copies of a batch, untracked by Spark's memory manager.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class ScratchDir:
    """A temporary directory under ``spark.checkpoint.dir``, deleted when the ``with`` block exits.

    Any result needed after the block must be checkpointed inside it. Joining materialized tables
    also gives Spark accurate size statistics, so it can broadcast a small side or split a skewed
    partition, which it cannot do when a join input comes directly from an aggregate.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_shared_path(spark, "scratch")
        self._tables = 0
        self._settings = ExitStack()

    def __enter__(self) -> ScratchDir:
        self._settings.enter_context(defaulting(self._spark, LOW_FOOTPRINT_CONF))
        return self

    def __exit__(self, *_: object) -> None:
        self._settings.close()
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
