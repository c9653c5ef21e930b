"""Codebook defining which variables are labelled and the label for each answer code."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Variable kinds. Only lookup variables take their labels from the codebook.
YES_NO = "yesno"
YES_NO_UNKNOWN = "yesno99"
LOOKUP = "lookup"


@dataclass(frozen=True, eq=False)
class Codebook:
    """Value labels for one form. The code None means "not answered".

    ``conflicts`` lists the (variable, code) pairs with more than one distinct label.
    They are excluded from ``labels`` so that labelling cannot duplicate interview rows.
    """

    kinds: Mapping[str, str]
    labels: Mapping[str, Mapping[float | None, str]]
    conflicts: tuple[tuple[str, float | None], ...] = ()

    def variables(self, df: DataFrame, *kinds: str) -> list[str]:
        """Return the sorted names of numeric columns in ``df`` whose kind is in ``kinds``."""
        numeric_cols = {
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        }
        return sorted(name for name in numeric_cols if self.kinds.get(name) in kinds)
