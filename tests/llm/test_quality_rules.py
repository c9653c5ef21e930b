import random
from collections import Counter

from pyspark.sql.functions import lit

from fieldgrade.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
)
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    edge_case_rows,
    collect_results,
    random_text,
    table,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "<é>\t", "\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(0, 300, 3)]
    rows = [*edge_case_rows(), *make_documents([*texts, "x " * 8, "x " * 9])]
    results = collect_results(
        apply_quality_rules(table(spark, rows)), *STATISTIC_COLUMNS, "base_failed"
    )
    assert results == sort_rows(
        (doc_id, *reference_statistics(text)) for doc_id, text, _ in rows
    )


def test_removes_boilerplate_only_from_hosts_where_frequent(spark, without_broadcasts):
    def make_page(n):
        return (
            f"{random_text(n, 30)}\n\n  Page {n}  OF our\tshop \n{random_text(-n, 5)}"
        )

    ids_by_host = {"shop": range(1, 5), None: range(5, 9), "at the limit": range(9, 12)}
    rows = [(n, make_page(n), host) for host, ids in ids_by_host.items() for n in ids]
    cleaned = apply_quality_rules(
        table(spark, [*rows, rows[0]]), QualityRules(line_floor=3)
    )
    expected = [
        (
            (n, make_page(n), 0, 0, True)
            if n >= 9
            else (n, f"{random_text(n, 30)}\n\n{random_text(-n, 5)}", 1, 5, True)
        )
        for n, _, _ in [*rows, rows[0]]
    ]
    results = collect_results(
        cleaned, "text", "n_lines_removed", "n_words_removed", "kept"
    )
    assert results == sort_rows(expected)


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    footer = random_text("footer", 40)
    texts = [
        f"{random_text(n, length)}\n{footer}"
        for n, length in enumerate([5, 17, 18, 60])
    ]
    docs = table(spark, make_documents([*texts, *[random_text("popular", 25)] * 20]))
    cleaned = apply_quality_rules(
        docs.withColumn("KEPT", lit(0)), QualityRules(line_floor=3)
    )
    rejected = [
        row for row in collect_results(cleaned, "kept", "depleted") if not row[1]
    ]
    assert rejected == [(0, False, True), (1, False, True)]


def test_boilerplate_threshold_is_capped_fraction_of_host_documents(spark):
    texts = [
        f"{random_text(n, 25)}\n{'rare' if n < 6 else 'common'} line" for n in range(40)
    ]
    docs = table(spark, make_documents(texts))
    for ceiling, expected_count in [(1000, 34), (5, 40)]:
        rules = QualityRules(line_share=0.25, line_floor=2, line_ceiling=ceiling)
        assert (
            apply_quality_rules(docs, rules).where("n_lines_removed > 0").count()
            == expected_count
        )


def test_empty_table_returns_no_rows(spark):
    assert apply_quality_rules(table(spark, [])).collect() == []
