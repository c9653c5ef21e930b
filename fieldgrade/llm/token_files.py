"""ORC storage for token ids, supporting stripe-level reads for training and lookups by document.

A dataset is a directory with two tables:

``tokens``
    One row per document: ``doc_id``, ``shard``, ``offset`` (its token offset within the shard),
    ``n_tokens`` and ``ids``. Each shard is one file, and files and rows are sorted by ``doc_id``.
    ORC run-length encodes the integers, in stripes that separate tasks can read. The row index
    and a Bloom filter on ``doc_id`` let a lookup skip all but a thousand rows.
``shards``
    One row per file: its ``doc_id`` range, document and token counts, and ``start``, its global
    token offset. This table is written last, so a dataset without it is incomplete.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, spark_partition_id
from tokenizers import Tokenizer

from fieldgrade.llm.arrays import lengths_to_offsets, to_list_array, slice_batches
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.scratch import LOW_FOOTPRINT_CONF
from fieldgrade.llm.words import WordCache, Words
from fieldgrade.session import defaulting

SHARD_BYTES = 64 * 2**20
STRIPE_BYTES = 16 * 2**20
ROWS_PER_INDEX_ENTRY = 1000

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """A JSON tokenizer definition for the ``tokenizers`` library, and its end-of-document id.

    ``by_word`` declares that the tokenizer lowercases, drops whitespace and splits letters from
    punctuation. Each distinct word is then encoded only once, which produces the same ids several
    times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shard_bytes: int = SHARD_BYTES,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text in full, append the end-of-document id, and write a dataset to ``path``.

    Each shard holds about ``shard_bytes`` of text, or less if cores would otherwise be idle.

    Null and empty texts are encoded as just the end-of-document id. Duplicate rows are preserved,
    rows with the same id are ordered by text hash, and null ids sort last. Other columns are not
    written. An empty table produces an empty dataset. An existing dataset is never overwritten.
    """
    spark = docs.sparkSession
    texts = Documents(docs, doc_id=col("doc_id").cast("bigint")).texts
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(n_shards, *ROW_KEY).sortWithinPartitions(
        *ROW_KEY
    )
    sharded = sorted_texts.select("doc_id", spark_partition_id().alias("shard"), "text")
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = sharded.mapInArrow(
        lambda batches: _encode_shard(batches, vocabulary), _TOKENS_SCHEMA
    )
    with defaulting(spark, LOW_FOOTPRINT_CONF):
        encoded.write.options(**orc_options).orc(f"{path}/tokens")

    shard_stats = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", shard_offset).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` is pushed down to the files' statistics, indexes and Bloom filters.
    """
    shard_offsets = spark.read.orc(f"{path}/shards").select("shard", "start")
    global_offset = (col("start") + col("offset")).alias("start")
    return (
        _read_tokens(spark, path)
        .join(shard_offsets, "shard")
        .select("doc_id", global_offset, "n_tokens", "ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder, batch_offset = Encoder(vocabulary), 0
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        batch_offset += offsets[-1]


class Encoder:
    """A per-task wrapper around a vocabulary's tokenizer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core, so tokenizer threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [token_to_id[token] for token in token_to_id if token.endswith(suffix)]
            ] = True
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending the end-of-document id to each text."""
        if self._vocabulary.by_word:
            spaced_texts = pc.replace_substring_regex(
                texts, "([a-zà-öø-ÿ])([.,;:!?])", r"\1 \2"
            )
            distinct_words, word_indices = (words := Words(spaced_texts)).encoded()
            id_lists = self._word_ids(distinct_words).take(word_indices)
            offsets = words.bounds
        else:
            id_lists = self._encode_each(texts.to_pylist())
            offsets = np.arange(len(texts) + 1)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())[offsets]
        ids = np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], self._vocabulary.end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        ).cast(_TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching alphabetic ones if end-of-word tokens mark their boundaries."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        strings = words.to_numpy(zero_copy_only=False)
        alpha_words = strings[is_alpha]
        starts = range(0, len(alpha_words), _WORDS_PER_CALL)
        chunks = [
            " ".join(alpha_words[start : start + _WORDS_PER_CALL]) for start in starts
        ]
        ids = self._encode_each(chunks).flatten().to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._encode_each(strings.tolist())
        non_alpha_ids = self._encode_each(strings[~is_alpha].tolist())
        encoded = pa.concat_arrays(
            [non_alpha_ids, to_list_array(ids, np.append(0, word_ends))]
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))
