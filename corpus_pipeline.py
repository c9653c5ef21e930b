"""Pipeline from raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last project to the ``documents`` schema, so extra columns cannot cause name
collisions. The first stage drops null, empty and very short texts, and the second drops duplicate
rows. Nulls in other columns, very long texts and empty tables pass through every stage. See each
operator for its tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from fieldgrade.cluster import new_shared_path
from fieldgrade.llm.decontamination import find_contamination
from fieldgrade.llm.jaccard_join import cluster_by_jaccard
from fieldgrade.llm.mixing import expand_mix
from fieldgrade.llm.quality_rules import apply_quality_rules
from fieldgrade.llm.queries import (
    read_table,
    build_standard_mix,
    round_trip_token_files,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop short, repetitive and boilerplate-heavy documents."""
    valid_docs = apply_quality_rules(docs).where("kept")
    return valid_docs.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    representatives = cluster_by_jaccard(docs).where("is_representative")
    # Only linked rows can be duplicates, so the rest can skip this aggregation.
    linked_groups = representatives.where(col("n_links") > 0).groupBy("doc_id", "text")
    deduplicated = linked_groups.agg(F.min(struct(*COLUMNS[2:])).alias("rest")).select(
        "*", "rest.*"
    )
    return (
        representatives.where(col("n_links") == 0)
        .select(COLUMNS)
        .unionByName(deduplicated.select(COLUMNS))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    flagged_docs = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_docs.where(~col("contaminated")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard data mix, emitting each document zero to three times."""
    return expand_mix(build_standard_mix(docs)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new ``tokens-*`` directory in shared storage, and list their rows."""
    return round_trip_token_files(docs)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir)
    output_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
