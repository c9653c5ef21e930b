"""Salting for skewed keys that have too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fieldgrade.cluster import checkpoint_with_metrics
from fieldgrade.functions.numbers import null_as_zero
from fieldgrade.functions.text import quoted

SALT_COLUMN = "_salt"
ROW_COUNT_COLUMN = "_rows"

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 64 * 2**20
MAX_TASKS = 500_000
MIN_ROWS_PER_SALT = 2_000

_BYTES_PER_FIELD = 8
_BYTES_PER_STRING = 24


class KeySalter:
    """Split skewed keys into salt buckets based on their row counts.

    A bucket holds half the average rows per task, so at most ``2 * MAX_TASKS`` keys need more
    than one. Only those keys are broadcast, as a hash and a count each (at most 16 MB).
    ``fanout`` is the average number of rows that a task produces per input row.
    ``counts`` avoids a scan of ``df``. It must contain the key columns and ``ROW_COUNT_COLUMN``,
    which is summed per key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        fanout: float = 1,
        counts: DataFrame | None = None,
    ) -> None:
        self._key = xxhash64(*keys)
        if counts is None:
            key_counts_df = df.groupBy(self._key.alias("_key")).count()
        else:
            key_counts_df = counts.groupBy(self._key.alias("_key")).agg(
                F.sum(ROW_COUNT_COLUMN).alias("count")
            )
        metrics = count("*"), null_as_zero(F.sum("count")), null_as_zero(F.max("count"))
        key_counts_df, (num_keys, total_rows, max_key_rows) = checkpoint_with_metrics(
            key_counts_df, *metrics
        )

        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            max(parallelism, math.ceil(total_rows / _rows_per_task(df, fanout))),
            MAX_TASKS,
        )
        rows_per_salt = max(math.ceil(total_rows / (2 * num_tasks)), MIN_ROWS_PER_SALT)
        self.tasks = max(min(num_tasks, num_keys + total_rows // rows_per_salt), 1)

        salt_counts_df = key_counts_df.select(
            "_key", ceil(col("count") / rows_per_salt).alias("_parts")
        )
        self._oversized = (
            broadcast(salt_counts_df.where("_parts > 1"))
            if max_key_rows > rows_per_salt
            else None
        )

    def salted(self, df: DataFrame) -> DataFrame:
        """Add the salt column, derived from a row hash so that task retries are deterministic."""
        hashable_columns = [
            quoted(name) for name, sql_type in df.dtypes if "map<" not in sql_type
        ]
        id_columns = ["row_id"] if "row_id" in df.columns else hashable_columns
        salt = when(col("_parts") > 1, pmod(xxhash64(*id_columns), "_parts")).otherwise(
            0
        )
        return self._with_parts(df).withColumn(SALT_COLUMN, salt).drop("_parts")

    def copied(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        salts = explode(sequence(lit(0), coalesce("_parts", lit(1)) - 1))
        return self._with_parts(lookup_df).withColumn(SALT_COLUMN, salts).drop("_parts")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key, spreading each skewed key across consecutive partitions."""
        partition_id = (pmod(self._key, lit(self.tasks)) + col(SALT_COLUMN)).cast("int")
        return (
            self.salted(df).repartitionById(self.tasks, partition_id).drop(SALT_COLUMN)
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        if self._oversized is None:
            return df.withColumn("_parts", lit(1).cast("bigint"))
        return df.join(self._oversized, self._key == col("_key"), "left").drop("_key")


def repartition_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting skewed keys to keep the partitions balanced."""
    return KeySalter(df, keys).spread(df)


def repartition_small_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a table with few rows per key.

    Unlike :func:`repartition_with_salt`, this does not count the rows first. Creating a file has
    a fixed overhead regardless of its size, so the keys are distributed across all cores.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def _rows_per_task(df: DataFrame, fanout: float) -> int:
    """Estimate from the schema how many rows a task can sort without spilling."""
    row_bytes = sum(
        _BYTES_PER_STRING if t == "string" else _BYTES_PER_FIELD for _, t in df.dtypes
    )
    max_rows = int(BYTES_PER_TASK / (row_bytes * max(fanout, 1)))
    return min(max(max_rows, 2 * MIN_ROWS_PER_SALT), ROWS_PER_TASK)
