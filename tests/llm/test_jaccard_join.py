import random
from itertools import combinations

import pytest

from fieldgrade.llm import jaccard_join
from fieldgrade.llm.jaccard_join import _with_prefixes, cluster_by_jaccard
from tests.llm.corpora import (
    mutate_text,
    sort_rows,
    split_lowercase_words,
    make_documents,
    edge_case_rows,
    collect_results,
    random_text,
    table,
)


def brute_force(rows, width, percent):
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_lowercase_words(text) for _, text, _ in rows)
    ]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[n][0] for n in component if rows[n][0] is not None]
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingles[n]), min(member_ids[n], default=None), degrees[n])
        for n, row in enumerate(rows)
    )


def run_jaccard_join(spark, rows, **kwargs):
    result = cluster_by_jaccard(table(spark, rows), **kwargs)
    return collect_results(result, "n_shingles", "component_id", "n_links")


def test_duplicates_chains_and_templates_match_brute_force(spark, without_broadcasts):
    base = random_text("base", 120)
    template = random_text("template", 80)
    chain_words = random_text("chain", 400).split()
    texts = [
        *(mutate_text(base, n, n % 4) for n in range(60)),
        *(f"{template} {random_text(n, n)}" for n in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            "a b c d e f g",
            "A B c d e f g h",
            "Two words",
            "two  WORDS",
            "two words more",
        ),
        *("É b", "é b"),
    ]
    random.Random(0).shuffle(texts)
    rows = [*make_documents(texts), *edge_case_rows()]
    assert run_jaccard_join(
        spark, rows, shard_bytes=30_000, block_sets=8
    ) == brute_force(rows, 5, 75)


@pytest.mark.parametrize(("width", "percent"), [(1, 60), (2, 30)])
def test_dense_overlaps_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    words = [f"w{n}" for n in range(40 // width**2)]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(250)
    ]
    rows = make_documents(texts)
    results = run_jaccard_join(
        spark, rows, width=width, percent=percent, shard_bytes=4000, block_sets=16
    )
    assert results == brute_force(rows, width, percent)


def test_large_near_duplicate_cluster_skips_block_comparisons(spark, monkeypatch):
    pair_counts = []
    original_block_pairs = jaccard_join._block_pairs

    def block_pairs_spy(*args):
        pair_counts.append((pairs := original_block_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_block_pairs", block_pairs_spy)
    base = random_text("crowd", 150)
    rows = make_documents(
        [*(mutate_text(base, n, 1) for n in range(400)), mutate_text(base, "stray", 4)]
    )
    assert run_jaccard_join(spark, rows, block_sets=8) == brute_force(rows, 5, 75)
    assert pair_counts[0] <= 2


def test_prefix_extension_stops_at_high_frequency_tokens(spark):
    sets = spark.createDataFrame(
        [(1, 8, 1), (2, 8, 1)], "node long, size long, copies long"
    )
    uniform_rows = [(1, token, 50, 1) for token in range(8)]
    skewed_rows = [(2, token, 50 if token < 3 else 50_000, 1) for token in range(8)]
    tokens = spark.createDataFrame(
        uniform_rows + skewed_rows, "node long, token long, others long, weight long"
    )
    tokens = tokens.selectExpr("*", "0 AS core")
    prefixes = {
        r.node: (r.prefix, r.level) for r in _with_prefixes(tokens, sets, 75).collect()
    }
    assert prefixes == {1: (6, 4), 2: (3, 1)}


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_tables_without_shingles(spark, texts):
    assert run_jaccard_join(spark, make_documents(texts)) == brute_force(
        make_documents(texts), 5, 75
    )
