import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldgrade.llm.suffix_arrays import permuted_lcp, suffix_array
from fieldgrade.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    mutate_text,
    sort_rows,
    make_documents,
    edge_case_rows,
    collect_results,
    random_text,
    table,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 255), max_size=60), st.integers(1, 12)
)
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    data = bytes([*symbols * repeats, *symbols[::2], 0])
    text = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )

    predecessors, lcp_lengths = permuted_lcp(text, suffix_order)
    for prev_start, start in zip(suffix_order, suffix_order[1:]):
        common_prefix = os.path.commonprefix([data[prev_start:], data[start:]])
        assert (predecessors[start], lcp_lengths[start]) == (
            prev_start,
            len(common_prefix),
        )


def brute_force(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    window_counts = Counter(
        d[i : i + window] for _, d in encoded_docs for i in range(len(d) - window + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes


def assert_matches_brute_force(spark, rows, window, shard_bytes):
    result_df = remove_repeated_bytes(table(spark, rows), window, shard_bytes)
    actual = collect_results(result_df, "n_bytes", "n_removed", "spans", "kept_bytes")
    assert actual == sort_rows(brute_force(rows, window))


def test_cross_shard_duplicates_and_frequent_anchors_match_brute_force(
    spark, without_broadcasts
):
    passage = random_text("passage", 40)
    article = random_text("article", 300)
    digits = "".join(random.Random(0).choices("0123456789", k=700))
    texts = [
        *(f"{random_text(n, 30)} {passage} {random_text(-n, n)}" for n in range(60)),
        *(mutate_text(article, n, n) for n in range(4)),
        *(
            f"a{digits[:199]}b",
            f"c{digits[:199]}d",
            f"e{digits[200:400]}f",
            digits[200:400],
        ),
        *(digits[400:550], digits[550:], digits[400:]),
        *(
            "q" * 200,
            "r" * 201,
            "st" * 101,
            f"{random_text('self', 30)} | {random_text('self', 30)}",
        ),
    ]
    assert_matches_brute_force(
        spark, [*make_documents(texts), *edge_case_rows()], 200, 4000
    )


@pytest.mark.parametrize("window", [8, 30])
def test_small_alphabet_matches_brute_force(spark, window):
    rng = random.Random(window)
    pieces = ["a", "b", "é", "c"] if window == 8 else ["aaaa", "abab", "éa"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(90))) for _ in range(60)]
    assert_matches_brute_force(spark, make_documents(texts), window, 3000)


@pytest.mark.parametrize(
    "texts", [[], [random_text(1, 100)]], ids=["no rows", "no repeats"]
)
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert_matches_brute_force(spark, make_documents(texts), 200, 4000)
