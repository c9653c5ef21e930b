"""Rule-based cleaning: remove per-host boilerplate lines and reject low-content documents.

Menus, footers and notices are detected by their high document frequency within a host.
Only line hashes are shuffled to count them. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.expressions import (
    WORD_PATTERN,
    normalize_text,
    let,
    total,
    word_count,
    split_words,
)
from fieldgrade.llm.scratch import ScratchDir

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate detection.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams of ``repeat_window`` words.

    A line is boilerplate if it appears in more than ``line_share`` of its host's documents. That
    threshold is at least ``line_floor`` documents, to avoid false positives on small hosts, and
    at most ``line_ceiling``, so that templates on large hosts are still detected.

    A document is marked ``depleted`` if boilerplate removal leaves fewer than ``min_words_left``
    words, or less than ``min_percent_left`` of the original words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    line_share: float = 0.01
    line_floor: int = 10
    line_ceiling: int = 1000
    min_words_left: int = 10
    min_percent_left: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag which documents to keep.

    Adds the ``STATISTIC_COLUMNS`` of the original text, ``base_failed``, ``n_lines_removed``,
    ``n_words_removed``, ``depleted`` and ``kept`` (neither failed nor depleted).

    Lines are compared after lowercasing, collapsing whitespace and replacing numbers with 0.
    Exact copies and duplicate rows count as one document, so a widely copied text is not mistaken
    for boilerplate. A count equal to its threshold passes. Rows with a null host are grouped as
    one host. Blank lines are preserved. Null or empty text has no words and fails. For null ids,
    long texts, column name conflicts and empty tables, see :mod:`fieldgrade.llm.documents`.
    """
    documents = Documents(docs, host=xxhash64(col(host_col).cast("string")))
    with ScratchDir(docs.sparkSession) as scratch:
        lines = scratch.table(_hash_lines(documents.texts))
        boilerplate = scratch.table(_find_boilerplate(lines, rules, scratch))
        removals = checkpoint(
            lines.join(boilerplate, ["host", "line"])
            .groupBy(*ROW_KEY, "host")
            .agg(collect_set(struct("number", "words")).alias("removed"))
        )

    # Use a generator so the statistics are computed once even if a later filter references them.
    with_stats = documents.rows.select(
        "*", inline(array(_text_statistics(col("text"), rules)))
    )
    rows = with_stats.join(removals, [*ROW_KEY, "host"], "left")

    n_words = col("n_words")
    removed = col("removed")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    failed = (n_words < rules.min_words) | is_repetitive
    n_words_removed = total(removed["words"])
    n_words_left = n_words - n_words_removed
    is_too_short = (n_words_left < rules.min_words_left) | (
        100 * n_words_left < rules.min_percent_left * n_words
    )
    depleted = removed.isNotNull() & is_too_short
    return documents.result(
        rows,
        *STATISTIC_COLUMNS,
        base_failed=failed,
        n_lines_removed=coalesce(array_size(removed), lit(0)).cast("bigint"),
        n_words_removed=n_words_removed,
        depleted=depleted,
        kept=~(failed | depleted),
        text=_remove_lines(col("text"), removed["number"]),
    )


def _text_statistics(text: Column, rules: QualityRules) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        stats = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(
                _word_ngrams(words, rules.repeat_window),
                lambda ngrams: _count_repeated_ngram_words(ngrams, rules.repeat_window),
            ),
        )
        return struct(
            *(
                stat.cast("bigint").alias(name)
                for name, stat in zip(STATISTIC_COLUMNS, stats)
            )
        )

    return let(split_words(text), compute_stats)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _word_ngrams(words: Column, n: int) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
    return transform(
        first_words,
        lambda first, i: concat_ws(" ", first, *(words[i + k] for k in range(1, n))),
    )


def _count_repeated_ngram_words(ngrams: Column, n: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_ngrams, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(n))
            )
        )

    indexed = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)


def _hash_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *ROW_KEY, "host", posexplode(split("text", "\n")).alias("number", "raw")
    )
    line_hash = xxhash64(regexp_replace(normalize_text(col("raw")), "[0-9]+", "0"))
    return lines.where(col("raw").rlike(WORD_PATTERN)).select(
        *ROW_KEY,
        "host",
        "number",
        line_hash.alias("line"),
        word_count("raw").alias("words"),
    )


def _find_boilerplate(
    lines: DataFrame, rules: QualityRules, scratch: ScratchDir
) -> DataFrame:
    """Return the lines whose document frequency exceeds their host's threshold.

    A distinct count also partitions by the counted column, which avoids skew from hot keys.
    """
    doc_count = count_distinct("_print")
    counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    frequent = scratch.table(counts.where(col("documents") > rules.line_floor))
    threshold = least(doc_count * rules.line_share, lit(rules.line_ceiling))
    host_thresholds = scratch.table(lines.groupBy("host").agg(threshold.alias("limit")))
    boilerplate = frequent.join(host_thresholds, "host").where(
        col("documents") > col("limit")
    )
    return boilerplate.select("host", "line")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
