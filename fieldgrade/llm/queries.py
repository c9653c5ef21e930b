"""Corpus operators with standard settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text). Vocabularies are read
from the directory set in ``TOKENIZER_DIR``. Every query returns one row per document.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    when,
)

from fieldgrade.cluster import checkpoint, new_shared_path
from fieldgrade.llm.decontamination import find_contamination
from fieldgrade.llm.jaccard_join import cluster_by_jaccard
from fieldgrade.llm.language_model import score_with_ngrams
from fieldgrade.llm.mixing import assign_cyclic_weights, mix_sources
from fieldgrade.llm.ordinal_quality import fit_quality_model, grade_documents
from fieldgrade.llm.quality_rules import STATISTIC_COLUMNS, apply_quality_rules
from fieldgrade.llm.scratch import LOW_FOOTPRINT_CONF
from fieldgrade.llm.sentence_dedup import remove_repeated_sentences
from fieldgrade.llm.suffix_dedup import remove_repeated_bytes
from fieldgrade.llm.token_counts import UnigramModel, count_tokens
from fieldgrade.llm.token_files import Vocabulary, read_token_files, write_token_files
from fieldgrade.session import defaulting

EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC, JUNK, CLEAN = 0, 1, 2
FOLDS, HELD_OUT_FOLD = 7, 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC, then read back each document's location, length and checksum."""
    return round_trip_token_files(read_table(spark, data_dir))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and tokens, using a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(_vocabulary_path("piece_bpe_32k.model"))
    counts = count_tokens(read_table(spark, data_dir), model)
    return counts.select("doc_id", "n_words", "n_tokens", "log_probability")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and filter result."""
    return apply_quality_rules(read_table(spark, data_dir)).select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_removed",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    clustered = cluster_by_jaccard(read_table(spark, data_dir))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is at least 50% likely to be clean."""
    docs = read_table(spark, data_dir)
    model = fit_quality_model(
        docs, labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    predictions = grade_documents(docs, model, min_grade=CLEAN)
    return predictions.select("doc_id", "expected_grade", "tail_probability", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination and return each document's best-matching item."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = get("matches", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return removal counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_sentence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence windows; return removal counts and the remaining text."""
    return remove_repeated_sentences(read_table(spark, data_dir)).select(
        "doc_id",
        "n_sentences_removed",
        "n_chars_removed",
        size("spans").cast("bigint").alias("n_spans"),
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    mixed = build_standard_mix(read_table(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offsets"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of the corpus's seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return score_with_ngrams(docs, ~col("held_out")).select(
        "doc_id", "held_out", *metric_cols
    )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert labels to ordinal grades (toxic < junk < clean). Missing labels are not imputed."""
    non_toxic_grade = when(col("quality") == 1, CLEAN).when(col("quality") == 0, JUNK)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2, 3, for at most three epochs."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def round_trip_token_files(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files (by default to a new shared directory), then read and checksum the ids."""
    spark = docs.sparkSession
    path = path or new_shared_path(spark, "tokens")
    vocabulary = Vocabulary.from_file(
        _vocabulary_path("word_bpe_49k.json"), EOS_TOKEN_ID, by_word=True
    )
    write_token_files(docs, path, vocabulary)

    @arrow_udf("bigint")
    def compute_checksums(ids: pa.Array) -> pa.Array:
        checksums = (zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids)
        return pa.array(checksums, pa.int64())

    with defaulting(spark, LOW_FOOTPRINT_CONF):
        digests = read_token_files(spark, path).withColumn(
            "ids_crc32", compute_checksums("ids")
        )
        return checkpoint(digests.drop("ids"))


def _vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
