"""Read small, manually maintained job configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

MAX_SETTINGS_ROWS = 100_000


def read_settings_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a settings table as CSV with a header if the path ends in ``.csv``, else as Parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, multiLine=True, escape='"')
    return spark.read.parquet(path)


def collect_settings(df: DataFrame, description: str) -> list[Row]:
    """Collect a settings table to the driver so that expressions can be built from it.

    Raises ``ValueError`` above ``MAX_SETTINGS_ROWS`` rather than truncating or collecting it all.
    """
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"{description} has more than {MAX_SETTINGS_ROWS} rows")
    return rows
