"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables of a :class:`~fieldgrade.plans.portfolio.Portfolio`. Unless noted
otherwise, a query covers both forms, excludes refusals, and counts every submitted row. Queries
that publish output write to a new directory in shared storage and return the data read back.

``sql/`` contains equivalent DuckDB queries, which the tests use as an independent check.
"""

from datetime import datetime, timezone

# Default run timestamp, fixed so that query results do not depend on the current date.
RUN_TIMESTAMP = datetime(2025, 1, 14, 18, 30, tzinfo=timezone.utc)
