import math

import numpy as np
import pytest

from fieldgrade.llm.ordinal_quality import (
    _loss_and_gradient,
    fit_quality_model,
    grade_documents,
)
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    collect_results,
    random_text,
    table,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def rated_text(doc_id):
    """Generate synthetic text with keywords that identify its grade (1, 3 or 5)."""
    return f"{random_text(doc_id, 40)} {['dreadful awful', 'middling', 'splendid superb'][doc_id % 3]}"


def test_loss_and_gradient_match_cumulative_link_likelihood():
    rng = np.random.default_rng(0)
    features = rng.random((30, 5))
    labels = np.arange(30) % 4
    params = rng.normal(size=8)
    design_matrix = *np.nonzero(features), features.ravel()
    loss, gradient = _loss_and_gradient(params, 5, design_matrix, labels, 0.1)

    thresholds = np.array(
        [-np.inf, *np.cumsum([params[5], *np.exp(params[6:])]), np.inf]
    )
    cumulative_probs = 1 / (1 + np.exp((features @ params[:5])[:, None] - thresholds))
    likelihood = np.diff(cumulative_probs)[np.arange(30), labels]
    assert loss == pytest.approx(-np.log(likelihood).sum() + 0.05 * params @ params)
    perturbed_losses = [
        _loss_and_gradient(params + 1e-6 * unit, 5, design_matrix, labels, 0.1)[0]
        for unit in np.eye(8)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def test_predicts_grades_for_held_out_documents(spark):
    docs = table(
        spark, [*make_documents([rated_text(n) for n in range(300)]), *edge_case_rows()]
    )
    ratings = [(n, 1 + 2 * (n % 3)) for n in range(200)]
    ratings += [ratings[0], (None, 5), (9001, None), (77777, 1)]
    model = fit_quality_model(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA), max_examples=150
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    graded = collect_results(
        grade_documents(docs, model, 3), "expected_grade", "tail_probability", "kept"
    )
    assert len(graded) == docs.count()
    for doc_id, predicted_grade, tail_probability, is_kept in graded:
        assert 1 <= predicted_grade <= 5 and math.isfinite(tail_probability)
        if doc_id in range(200, 300):
            assert predicted_grade == pytest.approx(1 + 2 * (doc_id % 3), abs=0.5)
            assert is_kept == (doc_id % 3 > 0)


def test_training_sample_is_independent_of_partitioning(spark):
    docs = table(spark, make_documents([rated_text(n) for n in range(90)]))
    ratings = spark.createDataFrame([(n, n % 3) for n in range(90)], RATINGS_SCHEMA)
    model_a, model_b = (
        fit_quality_model(docs.repartition(n), ratings, max_bytes=20_000)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights) and model_a.weights.any()


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 2)], (2.0, 0.0, False))]
)
def test_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = table(spark, make_documents(["text"]))
    model = fit_quality_model(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    graded = grade_documents(docs, model, 3)
    assert collect_results(graded, "expected_grade", "tail_probability", "kept") == [
        (0, *expected)
    ]
    assert grade_documents(table(spark, []), model, 3).collect() == []
