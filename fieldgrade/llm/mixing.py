"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated for a few epochs. A document's virtual
finish time is its queue's cumulative word count (inclusive) divided by the source's target.
Sorting by finish time keeps the sources in their target proportions throughout the mix, which
is truncated at the word budget.

Only ids and sizes are sorted, using range partitioning, so a source of any size is distributed
across all tasks. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    least,
    lit,
    sequence,
    signum,
    size,
    sort_array,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.expressions import word_count
from fieldgrade.llm.scratch import ScratchDir
from fieldgrade.operators.joins import Lookup, join_lookup, join_on


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which offsets, each document appears in the mix.

    ``weights`` maps each ``source`` to a ``weight``. The ``budget`` (default: the total word
    count of ``docs``) is allocated by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources. Documents are never
    split and the budget is never exceeded.

    Adds ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words selected,
    including repeats) and ``offsets`` (the word offset of each occurrence in the mix).

    Null is treated as a regular source. Sources with no positive weight or no words are excluded.
    Null or empty text has size 0. Duplicate rows are selected together and share an offset. Ties
    in finish time are broken deterministically by a hash of the row and ``seed``. For null ids,
    long texts, column name conflicts and empty tables, see :mod:`fieldgrade.llm.documents`.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    documents = Documents(docs, source=col("source").cast("string"))
    keys = [*ROW_KEY, "source"]
    with ScratchDir(docs.sparkSession) as scratch:
        row_sizes = documents.texts.select(*keys, word_count("text").alias("size"))
        doc_sizes = scratch.table(
            row_sizes.groupBy(*keys, "size").agg(F.sum("size").alias("words"))
        )
        if budget is None:
            budget = doc_sizes.agg(F.sum("words")).first()[0] or 0
        targets = Lookup(
            _targets(doc_sizes, weights, budget, max_epochs, scratch), ["source"]
        )

        shuffled = doc_sizes.withColumn("draw", xxhash64(lit(seed), *ROW_KEY))
        queued = targets.onto(
            _with_running_totals(
                shuffled, ["draw", *ROW_KEY], ["words"], scratch, ["source"]
            )
        )
        cumulative_words = (
            col("epoch") * col("source_size") + col("words_before") + col("words")
        )
        candidates = (
            queued.where(col("target") > 0)
            .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
            .select(
                *keys,
                "draw",
                "epoch",
                "words",
                (cumulative_words / col("target")).alias("finish"),
            )
        )
        order_cols = ["finish", "draw", *keys, "epoch"]
        selected = (
            _with_running_totals(
                scratch.table(candidates), order_cols, ["words"], scratch
            )
            .where(col("words_before") + col("words") <= budget)
            .groupBy(*keys)
            .agg(sort_array(collect_list("words_before")).alias("offsets"))
        )
        allocations = checkpoint(targets.onto(join_on(doc_sizes, selected, keys)))

    offsets = coalesce("offsets", array().cast("array<bigint>"))
    return documents.result(
        join_on(documents.rows, allocations, keys),
        "size",
        "source_size",
        "target",
        taken=col("size") * size(offsets),
        offsets=offsets,
    )


def expand_mix(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` to one row per occurrence, sorted by ``offset``."""
    return (
        mixed.withColumn("offset", explode("offsets")).drop("offsets").orderBy("offset")
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = sources.withColumns({"unnamed": isnull("source"), "one": lit(1)})
    weight = lit([float(w) for w in cycle])[
        (col("one_before") % len(cycle)).cast("int")
    ]
    with ScratchDir(docs.sparkSession) as scratch:
        ranked = _with_running_totals(sources, ["unnamed", "source"], ["one"], scratch)
        return checkpoint(ranked.select("source", weight.alias("weight")))


def _targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: int,
    max_epochs: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` using water-filling.

    Sources saturate in order of capacity divided by weight. For each source, assume all earlier
    ones are saturated and divide the remaining budget by the remaining weight. The water level
    is the maximum of these ratios.
    """
    sizes = doc_sizes.select("source", "words", lit(0.0).alias("weight"))
    source_weights = weights.select(
        col("source").cast("string"), col("weight").cast("double")
    )
    sources = (
        sizes.unionByName(
            source_weights.where(col("weight") > 0).withColumn("words", lit(0))
        )
        .groupBy("source")
        .agg(F.sum("words").alias("source_size"), F.sum("weight").alias("weight"))
        .withColumn("capacity", col("source_size") * max_epochs * signum("weight"))
        .withColumn("full_at", try_divide("capacity", "weight"))
    )
    totals = _with_running_totals(
        sources, ["full_at", "source"], ["capacity", "weight"], scratch
    )
    remaining_weight = col("weight_overall") - col("weight_before")
    level = totals.agg(
        F.max(try_divide(budget - col("capacity_before"), remaining_weight))
    ).first()[0]
    target = least("capacity", col("weight") * (level or 0.0))
    return totals.select("source", "source_size", target.alias("target"))


def _with_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    scratch: ScratchDir,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_before`` (exclusive running total) and ``<col>_overall`` (group total).

    Rows are range-partitioned and materialized to fix the partition boundaries. Each window then
    covers either one partition's rows or one subtotal per partition, never an entire group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    materialized = scratch.table(partitioned)
    keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = materialized.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    partition_offsets = subtotals.select(
        *keys,
        *(
            (F.sum(c).over(group_window.orderBy("_range")) - col(c)).alias(f"_{c}")
            for c in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in sum_cols),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{c}_before": col(f"_{c}") + F.sum(c).over(running_window) - col(c)
        for c in sum_cols
    }
    result = join_lookup(materialized, partition_offsets, keys).withColumns(
        running_totals
    )
    return result.drop("_range", *(f"_{name}" for name in sum_cols))
