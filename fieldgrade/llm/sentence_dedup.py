"""Sentence-level deduplication of passages across a corpus.

Each sliding window of sentences is hashed, and the hashes are joined across the corpus. The first
occurrence of a window is kept and all later ones are removed. Each hash is pre-aggregated to its
count and first document before the shuffle, so even very frequent passages are safe to process.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.expressions import (
    covered_length,
    complement_spans,
    let,
    merge_spans,
    empty_spans,
    span,
    word_count,
    split_words,
)
from fieldgrade.llm.scratch import ScratchDir

# A sentence ends at terminal punctuation followed by whitespace, at CJK terminal punctuation, or
# at a newline. It includes trailing whitespace, so concatenating the sentences restores the text.
SENTENCE_PATTERN = r"""(?s)(?=.)\s*+.*?(?:[.!?]["')\]]?\s+|[。！？\n]\s*|\z)"""


def remove_repeated_sentences(
    docs: DataFrame, width: int = 3, min_words: int = 20
) -> DataFrame:
    """Remove duplicate sentence windows, keeping the first occurrence of each.

    A window is ``width`` consecutive sentences, or fewer if they already reach ``min_words``
    words. Windows are compared by a 64-bit hash of their lowercased words. Duplicate spans of
    fewer than ``min_words`` words are kept, since short common phrases recur by chance.

    Replaces ``text`` with the remaining text. Adds ``spans`` (the removed ranges, as zero-based
    sentence indices), ``n_sentences_removed`` and ``n_chars_removed``.

    The first occurrence is the earliest one in the lowest ``doc_id``. All rows with that id keep
    it, including duplicate rows. Null or empty text stays empty. For null ids, long texts, column
    name conflicts and empty tables, see :mod:`fieldgrade.llm.documents`.
    """
    if width < 1:
        raise ValueError("width must be positive")
    documents = Documents(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        windows = let(
            _summarize_sentences(col("text")),
            lambda sentences: _sentence_windows(sentences, width, min_words),
        )
        windows = scratch.table(documents.texts.select(*ROW_KEY, inline(windows)))
        counts = windows.groupBy("run").agg(
            count("*").alias("uses"), F.min("_id").alias("owner")
        )
        duplicates = scratch.table(counts.where(col("uses") > 1).drop("uses"))
        duplicate_spans = checkpoint(_duplicate_spans(windows.join(duplicates, "run")))

    unchanged = struct(empty_spans().alias("spans"), col("text").alias("rest"))
    deduplicated = let(
        _split_sentences(col("text")),
        lambda sentences: _remove_spans(sentences, col("covered"), min_words),
    )
    result = when(col("covered").isNull(), unchanged).otherwise(deduplicated)
    return documents.result(
        documents.rows.join(duplicate_spans, ROW_KEY, "left").select(
            "*", inline(array(result))
        ),
        "spans",
        n_sentences_removed=covered_length("spans"),
        n_chars_removed=(F.length("text") - F.length("rest")).cast("bigint"),
        text=col("rest"),
    )


def _split_sentences(text: Column) -> Column:
    return regexp_extract_all(text, lit(SENTENCE_PATTERN), 0)


def _summarize_sentences(text: Column) -> Column:
    """Return each sentence's ``hash`` and word count (``words``)."""
    return transform(
        transform(
            _split_sentences(lower(text)), lambda sentence: split_words(sentence)
        ),
        lambda words: struct(xxhash64(words).alias("hash"), size(words).alias("words")),
    )


def _sentence_windows(sentences: Column, width: int, min_words: int) -> Column:
    """Return the hash, ``start`` and ``length`` of each sentence window.

    A window shorter than ``width`` is included only if it reaches ``min_words`` and would fall
    below that without either its first or its last sentence.
    """

    def build_windows(length: int) -> Column:
        def build_window_at(_: Column, start: Column) -> Column:
            members = [sentences[start + offset] for offset in range(length)]
            window = struct(
                xxhash64(*(member["hash"] for member in members)).alias("run"),
                start.alias("start"),
                lit(length).alias("length"),
            )
            n_words = sum(member["words"] for member in members)
            n_words_after_trim = n_words - least(
                members[0]["words"], members[-1]["words"]
            )
            is_minimal = (n_words >= min_words) & (n_words_after_trim < min_words)
            return window if length == width else when(is_minimal, window)

        n_windows = greatest(size(sentences) - length + 1, lit(0))
        return transform(F.slice(sentences, 1, n_windows), build_window_at)

    candidates = concat(*(build_windows(length) for length in range(1, width + 1)))
    return F.filter(candidates, lambda window: window.isNotNull())


def _duplicate_spans(duplicates: DataFrame) -> DataFrame:
    """Return each document's duplicate sentence spans, excluding first occurrences."""
    # Repartition to avoid skew: Spark would otherwise reuse the join's partitioning and
    # aggregate all occurrences of a window in one task.
    occurrences = (
        duplicates.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "run", "owner", "length")
        .agg(sort_array(collect_set("start")).alias("starts"))
    )
    n_to_keep = (col("_id") == col("owner")).cast("int")
    duplicate_starts = F.slice("starts", 1 + n_to_keep, size("starts"))
    indices = flatten(
        transform(
            duplicate_starts, lambda start: sequence(start, start + col("length") - 1)
        )
    )
    distinct_indices = array_distinct(flatten(collect_list(indices)))
    spans = merge_spans(transform(distinct_indices, lambda i: span(i, i + 1)))
    return (
        occurrences.where(size("starts") > n_to_keep)
        .groupBy(*ROW_KEY)
        .agg(spans.alias("covered"))
    )


def _remove_spans(sentences: Column, duplicate_spans: Column, min_words: int) -> Column:
    def get_span_text(sentence_span: Column) -> Column:
        indices = sequence(sentence_span["start"], sentence_span["end"] - 1)
        return array_join(transform(indices, lambda i: sentences[i]), "")

    def drop_spans(spans: Column) -> Column:
        remaining_text = array_join(
            transform(complement_spans(spans, size(sentences)), get_span_text), ""
        )
        return struct(spans.alias("spans"), remaining_text.alias("rest"))

    return let(
        F.filter(duplicate_spans, lambda s: word_count(get_span_text(s)) >= min_words),
        drop_spans,
    )
