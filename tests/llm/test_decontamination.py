import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldgrade.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_contamination,
    local_alignment,
)
from tests.llm.corpora import (
    mutate_text,
    make_documents,
    edge_case_rows,
    collect_results,
    random_text,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"

sequences = st.lists(st.integers(0, 3), max_size=25)


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(max_examples=300, deadline=None, database=None)
@given(sequences, sequences)
def test_local_alignment_matches_smith_waterman(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark, without_broadcasts):
    question = random_text("question", 40)
    essay = random_text("essay", 200)
    short_item = random_text("short", 4)
    words = question.split()
    contaminated_texts = [
        f"{random_text(1, 500)} {question} {random_text(2, 50)}",
        question.upper().replace(" ", ",\n"),
        mutate_text(question, "reworded", 9),
        " ".join([*words[:10], random_text(3, 6), *words[10:22], *words[27:]]),
        " ".join(essay.split()[50:70]),
        f"{short_item} {random_text(4, 30_000)} {mutate_text(question, 5, 2)}",
        *[question] * 50,
    ]
    clean_texts = [
        " ".join(words[:6]),
        " ".join(reversed(words)),
        mutate_text(short_item, 6, 1),
        "two words",
    ]
    items = [
        (1, question),
        (1, question),
        (2, essay),
        (None, short_item),
        (4, None),
        (5, "two words"),
    ]
    docs = table(
        spark, [*make_documents(contaminated_texts + clean_texts), *edge_case_rows()]
    )
    results = collect_results(
        find_contamination(docs, spark.createDataFrame(items, ITEMS_SCHEMA)),
        "contaminated",
        "matches",
    )

    assert len(results) == docs.count()
    assert all(
        flag == bool(matches) == (doc_id in range(len(contaminated_texts)))
        for doc_id, flag, matches in results
    )
    matches_by_id = {doc_id: matches for doc_id, _, matches in results}
    assert matches_by_id[0] == [
        {"similarity": 1.0, "item_id": 1, "score": 80, "start": 500, "end": 540}
    ]
    assert [match["item_id"] for match in matches_by_id[4] + matches_by_id[5]] == [
        2,
        None,
        1,
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d")]), (["a b c d", None], [])]
)
def test_empty_tables(spark, texts, items):
    result = find_contamination(
        table(spark, make_documents(texts)), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert collect_results(result, "contaminated") == [
        (n, False) for n in range(len(texts))
    ]
