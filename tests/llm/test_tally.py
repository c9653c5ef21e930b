import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldgrade.llm import tally
from fieldgrade.llm.jaccard_join import cluster_by_jaccard
from fieldgrade.llm.language_model import score_with_ngrams
from fieldgrade.llm.scratch import ScratchDir
from fieldgrade.llm.tally import Shards, decode_totals
from tests.llm.corpora import (
    mutate_text,
    make_documents,
    collect_results,
    random_text,
    table,
)


@pytest.mark.parametrize("fan_out", [100, 6, 3])
def test_totals_are_exact_and_each_key_has_one_owner(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tally, "MAX_FAN_OUT", fan_out)
    rng = random.Random(4)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    keys_per_doc = [[keys[2]] * 9 + rng.choices(keys, k=30) for _ in range(80)]
    rows = [
        (n, n, " ".join(map(str, doc_keys)))
        for n, doc_keys in enumerate([*keys_per_doc, []])
    ]
    texts_df = spark.createDataFrame(rows, "_id bigint, _print bigint, text string")

    def count_keys(shard):
        shard_keys = [
            int(word) for text in shard["text"].to_pylist() for word in text.split()
        ]
        distinct_keys, counts = np.unique(
            np.array(shard_keys, np.uint64), return_counts=True
        )
        return distinct_keys, counts[:, None]

    def build_totals_table(shard, replies):
        assert len(replies) <= fan_out
        distinct_keys = count_keys(shard)[0]
        totals, is_owned = decode_totals(replies, len(distinct_keys))
        return pa.table(
            {
                "key": distinct_keys.view(np.int64),
                "uses": totals[:, 0],
                "owned": is_owned,
            }
        )

    with ScratchDir(spark) as scratch:
        shards = Shards(texts_df, scratch, shard_bytes=3000)
        replies_df = scratch.table(shards.tally(count_keys))
        actual = shards.apply(
            build_totals_table, replies_df, "key bigint, uses bigint, owned boolean"
        ).collect()
        reply_totals = replies_df.selectExpr("sum(sent)", "sum(owned)").first()

    expected = Counter(key for doc_keys in keys_per_doc for key in doc_keys)
    assert {(row.key % 2**64, row.uses) for row in actual} == set(expected.items())
    assert sorted(row.key % 2**64 for row in actual if row.owned) == sorted(expected)
    assert tuple(reply_totals) == (expected.total(), len(expected))


def test_fan_out_limit_does_not_change_clusters_or_scores(spark, monkeypatch):
    texts = [mutate_text(random_text(n % 9, 80), n, n % 4) for n in range(36)]
    docs_df = table(spark, make_documents([*texts, None, ""]))

    def compute_results():
        clusters_df = cluster_by_jaccard(docs_df, shard_bytes=2000)
        scores_df = score_with_ngrams(
            docs_df, docs_df["doc_id"] % 5 > 0, order=2, shard_bytes=2000
        )
        return collect_results(clusters_df, "component_id", "n_links"), collect_results(
            scores_df, "base_score", "score"
        )

    expected = compute_results()
    monkeypatch.setattr(tally, "MAX_FAN_OUT", 4)
    assert compute_results() == expected
