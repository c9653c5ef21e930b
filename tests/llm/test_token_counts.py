from itertools import product

import pyarrow as pa
import pytest

from fieldgrade.llm import token_counts
from fieldgrade.llm.token_counts import (
    WORD_START,
    ForwardTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    edge_case_rows,
    collect_results,
    table,
    vocabulary_file,
    split_words,
)

TOY_MODEL = UnigramModel(
    {"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -4.5, "▁ab": -3.0, "bab": -3.25}
)


def segmentations(text, model):
    """Yield the score and piece lengths (last piece first) of every segmentation of ``text``."""
    if not text:
        yield 0.0, []
    for split_index in range(len(text)):
        piece = text[split_index:]
        if piece in model.scores or len(piece) == 1:
            for score, lengths in segmentations(text[:split_index], model):
                yield score + model.scores.get(piece, model.unknown_score), [
                    len(piece),
                    *lengths,
                ]


def viterbi(word, model, unknown_score):
    text, best = WORD_START + word, [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
        ]
        candidates += [
            (best[start][0] + model.scores[text[start:end]], best[start][1] + 1)
            for start in range(end - 1, max(end - 20, -1), -1)
            if text[start:end] in model.scores
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@pytest.mark.parametrize("room", [10, 100_000])
def test_trie_terminals_store_best_segmentation(monkeypatch, room):
    monkeypatch.setattr(token_counts, "_TRIE_NODES", room)
    trie = ForwardTrie(TOY_MODEL)
    for length in range(1, 7):
        words = ["".join(letters) for letters in product("abx", repeat=length)]
        for word, actual in zip(words, trie.terminals(pa.array(words)).to_pylist()):
            candidates = segmentations(WORD_START + word, TOY_MODEL)
            score, lengths = min(
                candidates, key=lambda candidate: (-candidate[0], candidate[1])
            )
            assert actual == {"count": len(lengths), "score": score}


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(TOY_MODEL)
    trie.terminals(pa.array(["abab", "abba", "ab"]))
    assert len(trie) == len("▁abab") + len("ba")


def test_counts_match_reference_viterbi_on_edge_case_rows(spark):
    model = UnigramModel.from_sentencepiece(vocabulary_file("piece_bpe_32k.model"))
    rows = [
        *edge_case_rows(),
        *make_documents(["The quick brown fox", "the theme thereof"]),
    ]
    unknown_score, expected = model.unknown_score, []
    for doc_id, text, _ in rows:
        word_results = [
            viterbi(word, model, unknown_score) for word in split_words(text)
        ]
        score = pytest.approx(sum(score for score, _ in word_results))
        expected.append(
            (doc_id, len(word_results), sum(count for _, count in word_results), score)
        )
    counts_df = count_tokens(table(spark, rows), model)
    actual = collect_results(counts_df, "n_words", "n_tokens", "log_probability")
    assert actual == sort_rows(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table_returns_no_counts(spark):
    assert count_tokens(table(spark, []), TOY_MODEL).collect() == []
