import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from fieldgrade.llm.mixing import assign_cyclic_weights, expand_mix, mix_sources
from fieldgrade.session import defaulting
from tests.llm.corpora import (
    edge_case_rows,
    collect_results,
    random_text,
    table,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_targets(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {s for s in uncapped if budget_per_weight * weights[s] > 3 * sizes[s]}
        if not capped:
            return targets | {s: budget_per_weight * weights[s] for s in uncapped}
        targets |= {s: 3 * sizes[s] for s in capped}
        uncapped -= capped


def test_mix_matches_sequential_fair_queue(spark, without_broadcasts):
    rng = random.Random(2)
    weights = {"Zed": 1, "hot": 2, "small": 3, "tiny": 1, "été": 2, None: 3}
    sources = rng.choices(list(weights), [20, 60, 6, 1, 8, 12], k=600)
    rows = [
        (n, random_text(n, rng.randint(1, 30)), source)
        for n, source in enumerate(sources)
    ]
    docs, sizes = table(spark, rows), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_targets(sizes, weights, sizes.total())

    sort_key = xxhash64(lit(0), "doc_id", xxhash64("text"))
    shuffled = docs.orderBy(sort_key).collect()
    cumulative_sizes = Counter()
    queue = []
    for rank, row in [*enumerate(shuffled)] * 3:
        size = len(split_words(row.text))
        cumulative_sizes[row.source] += size
        queue.append(
            (cumulative_sizes[row.source] / targets[row.source], rank, row.doc_id, size)
        )
    expected_offsets = {n: [] for n in range(len(rows))}
    next_offset = 0
    for _, _, doc_id, size in sorted(queue):
        if next_offset + size > sizes.total():
            break
        expected_offsets[doc_id].append(next_offset)
        next_offset += size

    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    sampled_sizes = Counter()
    for row in mixed.collect():
        assert row.offsets == expected_offsets[
            row.doc_id
        ] and row.taken == row.size * len(row.offsets)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=60)
    expanded_offsets = [row.offset for row in expand_mix(mixed).collect()]
    assert expanded_offsets == sorted(sum(expected_offsets.values(), []))


def test_edge_case_rows_with_budget_exceeding_epoch_limit(spark):
    rows = [*edge_case_rows(), (1, None, "silent"), (2, "left out", "unweighted")]
    weights = [
        ("web", 1.0),
        ("books", 0.0),
        (None, 5.0),
        ("silent", 1.0),
        ("absent", 9.0),
    ]
    mixed = mix_sources(
        table(spark, rows), spark.createDataFrame(weights, WEIGHTS_SCHEMA), 10**6, 2
    )
    results = collect_results(mixed, "source", "text", "size", "taken")
    assert len(results) == len(rows)
    for _, source, text, size, sampled_size in results:
        assert size == len(split_words(text))
        assert sampled_size == (2 * size if source in ("web", None) else 0)


def test_empty_table_returns_empty_mix(spark):
    docs = table(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2))).collect() == []
