"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses the seed-and-extend approach from sequence alignment:

1. Select each item's rarest word n-grams as *seeds*. Rarity is based on the corpus frequency of
   the individual words, not of the n-gram, so an item that leaked a million times is still found.
2. Join the document n-grams with the seeds. A fixed-size Bloom filter drops nearly all n-grams
   before the shuffle; the benchmark itself can be any size.
3. Align the passage around each hit with its item using word-level Smith-Waterman.

Words are lowercased, stripped of ASCII punctuation and compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    percent_rank,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.arrays import to_list_array, slice_batches
from fieldgrade.llm.documents import ROW_KEY, Documents, as_doc_id
from fieldgrade.llm.scratch import ScratchDir
from fieldgrade.llm.words import Words

MATCH, MISMATCH, GAP = 2, -1, -1

_BITMAP_WORD_BITS = 20
_HITS_SCHEMA = "_id bigint, _print bigint, seed bigint, at bigint"
_ALIGNMENT_COLUMNS = ("_id", "_print", "item_id", "score", "item_words", "start", "end")


@dataclass(frozen=True)
class ContaminationConfig:
    """Seed selection settings and match thresholds.

    Seeds are ``seed_words`` words long. Each item uses the rarer half of its n-grams, plus any
    other n-gram expected to occur by chance less than once per ``rare_in`` words.

    An alignment is a match if it reaches ``min_similarity`` of the item's maximum score. To rule
    out chance matches, it must also score as much as ``min_words`` matching words, or the whole
    item if that is shorter. A score equivalent to ``sure_words`` matching words is a match
    regardless of item length.
    """

    seed_words: int = 3
    rare_in: float = 1e9
    min_similarity: float = 0.4
    min_words: int = 7
    sure_words: int = 13

    def passing_score(self, item_length: int) -> float:
        required_words = min(
            max(self.min_similarity * item_length, self.min_words), self.sure_words
        )
        return MATCH * min(required_words, item_length)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check the full text of each document against ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated`` and ``matches``. Each match has a ``similarity`` from 0 to 1, the
    ``item_id``, the alignment ``score``, and ``start`` and ``end`` word offsets. Matches are sorted
    by descending similarity, then by item id. If an item occurs more than once, its
    highest-scoring occurrence is reported, or the earliest on a tie.

    Items that are null or shorter than a seed are skipped, and duplicate items count once. Null
    or empty documents are never flagged, and an empty benchmark flags nothing. See
    :mod:`fieldgrade.llm.documents` for the handling of null ids, duplicate rows, long texts,
    column name collisions and empty tables.
    """
    documents = Documents(docs)
    width = config.seed_words
    with ScratchDir(docs.sparkSession) as scratch:
        items = scratch.table(_prepare_benchmark_items(benchmark, width))
        seeds = scratch.table(
            _select_rare_seeds(items, documents.texts, config, scratch)
        )
        seed_filter = _BloomFilter(seeds.select("seed"))
        hits = documents.texts.mapInArrow(
            lambda batches: _find_seed_hits(batches, seed_filter, width), _HITS_SCHEMA
        )
        candidates = scratch.table(
            hits.join(seeds, "seed")
            .groupBy(*ROW_KEY, "item")
            .agg(sort_array(collect_set(col("at") - col("item_at"))).alias("starts"))
            .join(items, "item")
            .groupBy(*ROW_KEY)
            .agg(collect_list(struct("item_id", "words", "starts")).alias("items"))
        )
        alignments = documents.texts.join(candidates, ROW_KEY).mapInArrow(
            lambda batches: _align_candidates(batches, config),
            ", ".join(f"{name} bigint" for name in _ALIGNMENT_COLUMNS),
        )
        similarity = col("score") / (MATCH * col("item_words"))
        item_id = as_doc_id(col("item_id")).alias("item_id")
        match = struct(similarity.alias("similarity"), item_id, "score", "start", "end")
        sortable_matches = collect_set(
            struct(-similarity, "item_id", match.alias("match"))
        )
        doc_matches = checkpoint(
            alignments.groupBy(*ROW_KEY).agg(
                sort_array(sortable_matches)["match"].alias("found")
            )
        )

    return documents.result(
        documents.rows.join(doc_matches, ROW_KEY, "left"),
        contaminated=col("found").isNotNull(),
        matches=coalesce("found", array()),
    )


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and its start and end offsets in ``passage``."""
    score, item_end, end = _best_alignment_cell(item, passage)
    length = _best_alignment_cell(item[:item_end][::-1], passage[:end][::-1])[2]
    return score, end - length, end


def _best_alignment_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the best cell in the Smith-Waterman matrix.

    The matrix is filled row by row; gaps within a row reduce to a cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        col_idx = row.argmax()
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, int(col_idx)
    return best


class _BloomFilter:
    """An 8 MB Bloom filter with one bit per hash: a few false positives, no false negatives."""

    def __init__(self, hashes: DataFrame) -> None:
        hash_col = col(hashes.columns[0])
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(hash_col, 64).cast("int")
        )
        slots = hashes.groupBy(shiftrightunsigned(hash_col, 64 - _BITMAP_WORD_BITS))
        self._slots, self._bits = (
            c.to_numpy() for c in slots.agg(bit_or(bit_mask)).toArrow().columns
        )
        self._table = None

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.zeros(2**_BITMAP_WORD_BITS, np.uint64)
            self._table[self._slots] = self._bits.view(np.uint64)
        return self._table[hashes >> (64 - _BITMAP_WORD_BITS)] >> (hashes & 63) & 1 > 0


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct items of at least ``width`` words, with hashed ``words`` and ``grams``."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.bare(batch["text"])
            ngrams, offsets = words.shingles(width)
            yield pa.record_batch(
                {
                    "item_id": batch["_id"],
                    "words": to_list_array(words.hashes().view(np.int64), words.bounds),
                    "grams": to_list_array(ngrams.view(np.int64), offsets),
                }
            )

    texts = Documents(benchmark.select(col("item_id").alias("doc_id"), "text")).texts
    items = texts.mapInArrow(
        hash_items, "item_id bigint, words array<bigint>, grams array<bigint>"
    )
    searchable = items.where(size("words") >= width).distinct()
    return searchable.withColumn("item", xxhash64("item_id", "words"))


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, config: ContaminationConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each ``item``'s ``seed`` n-grams and their first offset in it (``item_at``)."""
    words = items.select("item", posexplode("words").alias("at", "word"))
    word_filter = _BloomFilter(words.select("word"))
    counts = texts.select("text").mapInArrow(
        lambda batches: _count_words(batches, word_filter), "word bigint, uses bigint"
    )
    counts = scratch.table(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    total_words = counts.agg(F.sum("uses")).first()[0] or 0

    surprisal = log((total_words + 1) / (coalesce("uses", lit(0)) + 1))
    ngram_starts = sequence(col("at") - config.seed_words + 1, col("at"))
    ngram_surprisals = (
        words.join(counts, "word", "left")
        .select(
            "item", explode(ngram_starts).alias("item_at"), surprisal.alias("surprise")
        )
        .groupBy("item", "item_at")
        .agg(F.sum(col("surprise").cast("decimal(9, 6)")).alias("surprise"))
    )
    ngrams = scratch.table(
        items.select("item", posexplode("grams").alias("item_at", "seed"))
        .join(ngram_surprisals, ["item", "item_at"])
        .groupBy("item", "seed", "surprise")
        .agg(F.min("item_at").alias("item_at"))
    )
    # N-grams shared by many items, such as instruction boilerplate, do little to identify an item.
    item_counts = scratch.table(ngrams.groupBy("seed").agg(count("*").alias("items")))
    rarity_window = Window.partitionBy("item").orderBy(
        "items", desc("surprise"), "item_at"
    )
    is_rare = (col("items") == 1) & (exp("surprise") >= config.rare_in)
    return (
        ngrams.join(item_counts, "seed")
        .withColumn("chosen", (percent_rank().over(rarity_window) <= 0.5) | is_rare)
        .where("chosen")
        .select("seed", "item", "item_at")
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], word_filter: _BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Count the words that pass ``word_filter``, grouping all other words under hash 0."""
    for batch in slice_batches(batches):
        hashes = Words.bare(batch["text"]).hashes()
        words, counts = np.unique(
            hashes * word_filter.holds(hashes), return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "uses": counts})


def _find_seed_hits(
    batches: Iterator[pa.RecordBatch], seed_filter: _BloomFilter, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ngrams, offsets = Words.bare(batch["text"]).shingles(width)
        hit_idx = np.flatnonzero(seed_filter.holds(ngrams))
        row_idx = np.searchsorted(offsets, hit_idx, side="right") - 1
        keys = {name: batch[name].take(row_idx) for name in ROW_KEY}
        seeds = ngrams[hit_idx].view(np.int64)
        yield pa.record_batch({**keys, "seed": seeds, "at": hit_idx - offsets[row_idx]})


def _align_candidates(
    batches: Iterator[pa.RecordBatch], config: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, alignments = Words.bare(batch["text"]), []
        texts = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
        for row, text in zip(batch.drop_columns("text").to_pylist(), texts):
            for item in row["items"]:
                item_length = len(item["words"])
                score, start, end = _find_best_alignment(
                    np.array(item["words"]), text, item["starts"]
                )
                if score >= config.passing_score(item_length):
                    key = row["_id"], row["_print"], item["item_id"]
                    alignments.append((*key, score, item_length, start, end))
        columns = np.array(alignments, np.int64).reshape(-1, len(_ALIGNMENT_COLUMNS)).T
        yield pa.record_batch(list(columns), names=_ALIGNMENT_COLUMNS)


def _find_best_alignment(
    item: np.ndarray, text: np.ndarray, starts: list[int]
) -> tuple[int, int, int]:
    """Return the best alignment near the candidate ``starts``, with a margin of one item length."""
    best, item_length = (0, 0, 0), len(item)
    for nearby_starts in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * item_length) + 1
    ):
        offset = max(nearby_starts[0] - item_length, 0)
        score, start, end = local_alignment(
            item, text[offset : nearby_starts[-1] + 2 * item_length]
        )
        if score > best[0]:
            best = score, offset + start, offset + end
    return best
