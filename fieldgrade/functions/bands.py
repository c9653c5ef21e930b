"""Score banding, conditionality checks (gates) and score capping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from fieldgrade.functions.branching import any_of, case_when


def band(
    score: Column, thresholds: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Return the score's band label. Each threshold is an inclusive upper bound."""
    *lower_labels, top_label = labels
    cases = [
        (score <= bound, label)
        for bound, label in zip(thresholds, lower_labels, strict=True)
    ]
    return case_when([*cases, (score.isNotNull(), top_label)])


def band_thirds(score: Column, labels: Sequence[str], maximum: float = 100.0) -> Column:
    """Bucket the score into thirds of ``maximum``. Boundary values fall in the outer bands."""
    low, middle, high = labels
    return (
        when(score <= maximum / 3, low)
        .when(score >= maximum * 2 / 3, high)
        .when(score.isNotNull(), middle)
    )


def gate_status(total: Column, answer: Column, cap: float, reason: str) -> Column:
    """Return the report's status message for one conditionality check.

    Returns null if the total exceeds ``cap`` and the answer is neither yes nor no.
    """
    failure_message = (
        f"FAILS conditionality check - cannot score above {cap:g} because {reason}"
    )
    return (
        when(total <= cap, "Conditionality check not required")
        .when(answer == 1, "Passes conditionality check")
        .when(answer == 0, failure_message)
    )


def cap_score(total: Column, gate_answers: Iterable[Column], cap: float) -> Column:
    """Limit the total to ``cap`` if any gate fails. Only an explicit no (0) is a failure."""
    any_failed = any_of(answer == 0 for answer in gate_answers)
    return when(any_failed & (total > cap), cap).otherwise(total)
