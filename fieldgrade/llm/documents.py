"""Input handling and edge-case behavior shared by all corpus operators.

* Each input row produces one output row, so an empty table produces an empty result.
* Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Long texts are
  never truncated.
* The row key is the id plus a hash of the text. Rows with the same key get the same result,
  while rows that share only an id are processed independently. Null ids sort last.
* Other columns pass through unchanged, including nulls. An input column with the same name as
  an output column is overwritten.

Operators read their input more than once, so it must be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, nullif, xxhash64

ROW_KEY = ["_id", "_print"]

_NULL_ID = 2**63 - 1


class Documents:
    """Wraps a DataFrame, aliasing its columns so they cannot collide with an operator's columns.

    ``texts`` has the ``ROW_KEY`` columns, ``text`` and the named ``inputs``. ``rows`` also has the
    aliased input columns, whose original names :meth:`result` restores.
    """

    def __init__(self, docs: DataFrame, **inputs: Column) -> None:
        text = coalesce(col("text").cast("string"), lit(""))
        working_cols = {
            "_id": coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID)),
            "_print": xxhash64(text),
            "text": make_valid_utf8(text),
            **inputs,
        }
        self._aside = {
            f"_input{index}": name for index, name in enumerate(docs.columns)
        }
        self.rows = docs.select("*", *working_cols.values()).toDF(
            *self._aside, *working_cols
        )
        self.texts = self.rows.select(*working_cols)

    def result(self, df: DataFrame, *names: str, **columns: Column) -> DataFrame:
        """Select the original input columns from ``df``, followed by ``names`` and ``columns``."""
        output_cols = {**{name: col(name) for name in names}, **columns}
        passthrough = {
            alias: name
            for alias, name in self._aside.items()
            if name.lower() not in output_cols
        }
        return df.select(*passthrough, *output_cols.values()).toDF(
            *passthrough.values(), *output_cols
        )


def as_doc_id(internal_id: Column) -> Column:
    """Convert an internal ``_id`` back to a ``doc_id``, restoring nulls."""
    return nullif(internal_id, lit(_NULL_ID))
