"""Null-safe joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from fieldgrade.cluster import checkpoint, checkpoint_with_metrics
from fieldgrade.functions.branching import all_of
from fieldgrade.functions.numbers import sum_columns, null_as_zero
from fieldgrade.operators.skew import SALT_COLUMN, KeySalter

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32
_SIEVE_WORDS = 2**19
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table with a small, bounded number of rows per key, for joining to large tables.

    The table is checkpointed and its size estimated. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, so the large side is not shuffled.
    Spark needs the explicit hint because it only learns the size of an aggregate after it has
    started shuffling both sides. Above the threshold, a shuffle join is used and skewed keys
    are salted.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        total_bytes = null_as_zero(F.sum(_estimate_row_bytes(lookup_df)))
        self.figures, (self.size_in_bytes,) = checkpoint_with_metrics(
            lookup_df, total_bytes
        )
        self.keys = list(keys)

    @property
    def is_empty(self) -> bool:
        return self.size_in_bytes == 0

    def where(self, condition: Column) -> Lookup:
        """Return the lookup filtered by ``condition``, with its size re-estimated."""
        return (
            self if self.is_empty else Lookup(self.figures.where(condition), self.keys)
        )

    def is_broadcast(self, spark: SparkSession) -> bool:
        """Return whether the lookup table fits within the session's broadcast threshold."""
        return self.size_in_bytes <= _broadcast_threshold(spark)

    def onto(
        self, df: DataFrame, how: str = "left", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df`` with the same semantics as :func:`join_on`.

        ``counts`` optionally provides precomputed row counts per key for :class:`KeySalter`.
        """
        if self.is_broadcast(df.sparkSession):
            return join_on(df, broadcast(self.figures), self.keys, how)
        salter = KeySalter(df, self.keys, counts=counts)
        salted_dfs = salter.salted(df), salter.copied(self.figures).hint("merge")
        return join_on(*salted_dfs, [*self.keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` using a :class:`Lookup`."""
    return Lookup(lookup_df, keys).onto(df, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add aggregates over ``keys`` to a finer-grained aggregate, which is computed only once."""
    df = checkpoint(df)
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    Rows with the same key always end up on the same side. The keys are broadcast as a bitmap of
    at most 4 MB that acts as a Bloom filter: false positives increase with the number of keys,
    but there are no false negatives.
    """
    bit_index = pmod(xxhash64(*keys), lit(64 * _SIEVE_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    keys_df = keys_df.select(
        *(col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    words_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    bitmap_df = broadcast(checkpoint(words_df))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast(
        "bigint"
    )
    variable_bytes = [
        null_as_zero(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, (StringType, StructType, ArrayType, MapType))
    ]
    return sum_columns([fixed_bytes, *variable_bytes])


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]
