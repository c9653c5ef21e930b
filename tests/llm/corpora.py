"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "_id",
    "_print",
    "_input0",
    "shard",
    "host",
    "words",
    "removed",
    "first",
    "a.b",
    "c d",
]

_SYLLABLES = "ba de fi go hu ké lo mu na ö pi ra su ti vo za".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def random_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words, with few repeats."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=4)) for _ in range(num_words))


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def make_documents(texts: list[str | None], source: str | None = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and ids."""
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\n\x0b\x0c\r ", "web"),
        (9004, "Ünï CODE 漢字。😀 x\u0000y İ", None),
        (9005, random_text("long", 30_000), "books"),
        (9006, "z" * 3_000, "books"),
        (9007, random_text("twice", 60), "web"),
        (9007, random_text("twice", 60), "web"),
        (9007, random_text("same id", 60), "web"),
        (None, random_text("no id", 60), "web"),
        (None, None, None),
        (-5, "one", "web"),
    ]


def table(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_results(result: DataFrame, *columns: str) -> list[tuple]:
    """Check that the extra columns are preserved, then return sorted ``(doc_id, *columns)`` rows."""
    rows = [row.asDict(recursive=True) for row in result.collect()]
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in ("doc_id", *columns)) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
