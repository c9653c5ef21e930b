"""Quality classifier for graded ratings, using cumulative-link ordinal regression.

A linear model over hashed text features gives each document a latent score ``q``. Ordered
thresholds map it to a distribution over grades: ``P(grade > k) = sigmoid(q - threshold_k)``.
See McCullagh, "Regression Models for Ordinal Data" (1980).

The model is fitted on a bounded sample of the rated documents. It has a fixed size, and scoring
a corpus takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    octet_length,
    xxhash64,
)

from fieldgrade.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    parent_row_indices,
    row_sums,
    mix64,
    slice_batches,
)
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.scratch import LOW_FOOTPRINT_CONF
from fieldgrade.llm.words import Words, hash_words
from fieldgrade.session import defaulting

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 32 * 2**20

_STEM, _ENDING = 5, 2
_REPEATED_WORD_FEATURE = 0
_PRIOR_DOCUMENTS = 3
_MIN_STANDARD_ERRORS = 2
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 0.02


@dataclass(frozen=True)
class OrdinalModel:
    """Feature ``weights`` and the ascending ``thresholds`` that separate the sorted ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    penalty: float = 1e-3,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> OrdinalModel:
    """Fit a model on the documents with a numeric ``grade`` in ``ratings`` (higher is better).

    Rows are sampled by hash, up to ``max_examples`` untruncated texts and ``max_bytes`` in total.
    Only this sample is collected to the driver. Ratings with a null id or grade are ignored, and
    a document with conflicting grades yields one example per grade. If the sample has a single
    grade, the model always predicts it; if the sample is empty, the model predicts null.
    """
    examples = _sample_training_examples(
        Documents(docs).texts, ratings, max_examples, max_bytes
    )
    schema = "draw bigint, grade double, features array<int>, values array<float>"
    with defaulting(docs.sparkSession, LOW_FOOTPRINT_CONF):
        sample = (
            examples.mapInArrow(_featurize_batches, schema).toArrow().sort_by("draw")
        )
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), weights)

    rows = parent_row_indices(
        lengths_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
    )
    features, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    scales = _prior_scales(
        features, values**2, (labels - labels.mean())[rows] / labels.std()
    )
    selected = np.flatnonzero(scales)
    mask = scales[features] > 0
    cols = np.searchsorted(selected, features[mask])
    design_matrix = rows[mask], cols, values[mask] * scales[selected][cols]

    initial_params = np.zeros(len(selected) + len(grades) - 1)
    params = _minimize_lbfgs(
        lambda x: _loss_and_gradient(x, len(selected), design_matrix, labels, penalty),
        initial_params,
    )
    weights[selected] = params[: len(selected)] * scales[selected]
    return OrdinalModel(
        grades, _to_ordered_thresholds(params[len(selected) :]), weights
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

    A document is kept if its tail probability is at least ``min_probability``. Null or empty text
    has no features and a latent score of 0. A model fitted on no data keeps every document. Rows
    are scored independently, regardless of id or length. For column name conflicts and empty
    tables, see :mod:`fieldgrade.llm.documents`.
    """

    @arrow_udf("double")
    def latent_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            features, values, offsets = extract_text_features(texts)
            yield pa.array(row_sums(model.weights[features] * values, offsets))

    grades = model.grades.tolist()
    exceedance_probs = [
        1 / (1 + exp(threshold - col("latent")))
        for threshold in model.thresholds.tolist()
    ]
    tail_probs = [lit(1.0), *exceedance_probs, lit(0.0)]
    expected = sum(
        step * prob for step, prob in zip(np.diff([0, *grades]).tolist(), tail_probs)
    )
    tail_prob = tail_probs[sum(grade < min_grade for grade in grades)]
    if not grades:
        expected = tail_prob = lit(None).cast("double")

    documents = Documents(docs)
    return documents.result(
        documents.rows.withColumn("latent", latent_score("text")),
        expected_grade=expected,
        tail_probability=tail_prob,
        kept=coalesce(tail_prob >= min_probability, lit(True)),
    )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed text features in CSR form: feature indices, values and row offsets.

    Each lowercased word yields features for the full word, its prefix and its suffix, plus a
    repeated-word feature if it equals the previous word. A feature's value is the square root
    of its term frequency (its count divided by the text's word count).
    """
    words = Words(pc.utf8_lower(texts))
    (vocabulary, codes), substring = words.encoded(), pc.utf8_slice_codeunits
    word_forms = (
        vocabulary,
        substring(vocabulary, 0, _STEM),
        substring(vocabulary, -_ENDING),
    )
    rows = parent_row_indices(words.bounds).astype(np.int64) << FEATURE_BITS
    entries = [
        rows[~run_start_mask(rows + codes) & ~run_start_mask(rows)]
        + _REPEATED_WORD_FEATURE
    ]
    for salt, form in enumerate(word_forms):
        features = mix64(hash_words(form) + np.uint64(salt)) >> (64 - FEATURE_BITS)
        entries.append(rows + features.astype(np.int64)[codes])

    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    rows, features = np.divmod(entries, 2**FEATURE_BITS)
    values = np.sqrt(counts / np.diff(words.bounds)[rows])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return features.astype(np.int32), values.astype(np.float32), offsets


def _sample_training_examples(
    texts: DataFrame, ratings: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    grade = col("grade").cast("double")
    valid_ratings = ratings.select(
        col("doc_id").cast("bigint").alias("_id"), grade
    ).dropna()
    sampled = (
        texts.select(*ROW_KEY, octet_length("text").alias("bytes"))
        .where(col("bytes") <= max_bytes)
        .join(valid_ratings, "_id")
        .distinct()
        .withColumn("draw", xxhash64(*ROW_KEY, "grade"))
        .orderBy("draw")
        .limit(max_examples)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .where(col("bytes") <= max_bytes)
    )
    return (
        texts.join(broadcast(sampled), ROW_KEY)
        .select("draw", "grade", "text")
        .distinct()
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, values, offsets = extract_text_features(batch["text"])
        list_cols = {
            "features": to_list_array(features, offsets),
            "values": to_list_array(values, offsets),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "grade": batch["grade"], **list_cols}
        )


def _prior_scales(
    features: np.ndarray, freqs: np.ndarray, z_scores: np.ndarray
) -> np.ndarray:
    """Estimate each weight's prior scale from how far its documents' grades are from the mean.

    Without this scaling, the many rare words that overfit single examples would outweigh the few
    informative ones. Features whose deviation is not statistically significant get zero weight.
    """
    freq_sums, squared_sums, weighted_sums = (
        np.bincount(features, w, 2**FEATURE_BITS)
        for w in (freqs, freqs**2, freqs * z_scores)
    )
    n_effective = freq_sums**2 / np.where(freq_sums > 0, squared_sums, 1)
    smoothed_mean = (
        weighted_sums
        / np.where(freq_sums > 0, freq_sums, 1)
        * n_effective
        / (n_effective + _PRIOR_DOCUMENTS)
    )
    is_significant = (
        np.abs(smoothed_mean) * np.sqrt(n_effective + _PRIOR_DOCUMENTS)
        >= _MIN_STANDARD_ERRORS
    )
    return np.where(is_significant, smoothed_mean**2, 0.0)


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build thresholds from the first threshold and the log gaps, guaranteeing ascending order."""
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _loss_and_gradient(
    params: np.ndarray,
    n_weights: int,
    design_matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized negative log-likelihood and its gradient."""
    (rows, cols, values), weights, threshold_params = (
        design_matrix,
        params[:n_weights],
        params[n_weights:],
    )
    latent = np.bincount(rows, weights[cols] * values, len(labels))
    thresholds = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(threshold_params), [np.inf]]
    )
    lower = thresholds[labels] - latent
    upper = thresholds[labels + 1] - latent
    width = np.diff(thresholds)[labels]

    # Factor sigmoid(upper) - sigmoid(lower) into three terms, each computed without overflow.
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    loss = (
        np.sum(upper_loss + lower_loss - np.log(-np.expm1(-width)))
        + penalty * (params @ params) / 2
    )
    width_term = np.exp(-width) / -np.expm1(-width)
    grad_upper = np.expm1(-upper_loss) - width_term
    grad_lower = width_term - np.expm1(-lower_loss)

    grad_weights = np.bincount(
        cols, -(grad_upper + grad_lower)[rows] * values, n_weights
    )
    grad_thresholds = (
        np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
    )
    grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
        1.0, np.exp(threshold_params[1:])
    )
    return loss, np.append(grad_weights, grad_threshold_params) + penalty * params


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss plateaus over recent iterations."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    recent_losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while recent_losses[0] - loss > _TOLERANCE * loss:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        direction = direction / max(np.abs(direction).max(), 1.0)
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
        recent_losses.append(loss)
    return params
