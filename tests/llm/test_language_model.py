import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from fieldgrade.llm.language_model import score_with_ngrams
from tests.llm.corpora import (
    split_lowercase_words,
    make_documents,
    edge_case_rows,
    collect_results,
    table,
)

START, END = object(), object()


class ReferenceModel:
    """Reference n-gram model that implements interpolated absolute discounting directly."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for length in range(order):
                    self.after[history[len(history) - length :]][token] += 1
        self.uses = {history: counts.total() for history, counts in self.after.items()}

    def events(self, text):
        tokens = [*[START] * (self.order - 1), *split_lowercase_words(text), END]
        for i in range(self.order - 1, len(tokens)):
            yield tuple(tokens[i - self.order + 1 : i]), tokens[i]

    def probability(self, history, token):
        counts = self.after.get(history, {})
        total = self.uses.get(history, 0)
        if not history:
            return (counts.get(token, 0) + 1) / (total + len(counts) + 1)
        lower_order_prob = self.probability(history[1:], token)
        if not total:
            return lower_order_prob
        return (
            max(counts[token] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        ) / total

    def figures(self, text):
        ngrams = list(self.events(text))
        return (
            len(ngrams),
            sum(token in self.after[()] for _, token in ngrams),
            self.uses.get((), 0),
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_matches_reference(spark, rows, is_training_id, training_filter, **kwargs):
    scored = score_with_ngrams(table(spark, rows), training_filter, **kwargs)
    model = ReferenceModel(
        [text for doc_id, text, _ in rows if is_training_id(doc_id)],
        kwargs.get("order", 3),
    )
    results = collect_results(
        scored, "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert len(results) == len(rows)
    for _, text, *metrics in results:
        assert metrics == pytest.approx(model.figures(text), rel=1e-9)
    return results


@pytest.mark.parametrize("order", [2, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    phrases = ["The cat sat", "on the mat", "a DOG", "the dog ran off", "and"]
    texts = [
        " ".join(
            [*rng.choices(phrases, k=rng.randrange(70)), f"rare{n}", "and"][: n % 90]
        )
        for n in range(150)
    ]
    rows = [*make_documents(texts), *edge_case_rows()]
    training_filter = col("doc_id") % 3 != 0
    results = assert_matches_reference(
        spark,
        rows,
        lambda i: i and i % 3,
        training_filter,
        order=order,
        shard_bytes=60_000,
    )
    held_out = [row for row in results if row[0] in range(0, 150, 3)]
    assert sum(row[-1] for row in held_out) > 0.7 * sum(row[-2] for row in held_out)


@pytest.mark.parametrize(
    "texts", [[], ["some words", None]], ids=["no rows", "no training"]
)
def test_empty_training_set(spark, texts):
    assert_matches_reference(spark, make_documents(texts), lambda _: False, lit(False))
