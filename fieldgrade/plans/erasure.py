"""Erase deleted interviews from batch job outputs.

Only partitions that contain an erased row are rewritten. Their retained rows are first backed up
to ``<root>/state/erasure``, and the backup is cleared afterwards. If an erasure is interrupted,
rerunning it before any other job writes restores the partitions that were being replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, md5, struct, when
from pyspark.sql.types import StructType

from fieldgrade.cluster import checkpoint, path_exists, run_concurrently
from fieldgrade.forms import Form
from fieldgrade.operators.joins import Lookup, join_on, split_by_candidate_keys
from fieldgrade.operators.reshape import union_all
from fieldgrade.operators.review import review_columns
from fieldgrade.session import defaulting, tuned_session
from fieldgrade.sources.outputs import (
    COHORT_PARTITION_COLUMN,
    RUN_DATE_COLUMN,
    OutputZones,
    PartitionScope,
    PartitionedTable,
)

_RESULT_TABLES = ("final_scores", "full_report")

_FILE = "_erasure_file"
_KEY = "_erasure_key"
_ERASED = "_erasure_hit"

# Let a join on (file, key) reuse the existing partitioning by file without another shuffle.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True, eq=False)
class _ErasureScan:
    """Scan result for one header: its ``rows``, ``files`` and ``hits`` on the ``erased`` keys."""

    rows: DataFrame
    erased: Lookup
    files: DataFrame
    hits: DataFrame


def erase_interviews(root: str, form: Form, deletions: DataFrame) -> DataFrame:
    """Delete all versions of the interviews that match ``deletions`` on form and submission key.

    Rows are deleted from the form's raw snapshots, review tables and results for every run date.
    All other rows are unchanged, including their cohort aggregates. Returns ``rows_erased`` for
    each cohort and run date that had rows deleted from its raw snapshot.
    """
    spark = deletions.sparkSession
    outputs = OutputZones.of_form(root, form)
    schema = f"{form.cohort_schema}, {RUN_DATE_COLUMN} date, submission_key string, row_id bigint"
    raw_table = outputs.history("raw", "submissions")
    review_tables = [
        outputs.history("validate", name)
        for name in review_columns(form.respondent_key)
    ]
    result_tables = [outputs.history("processed", name) for name in _RESULT_TABLES]
    result_tables += [outputs.latest(name) for name in _RESULT_TABLES]

    with tuned_session(spark), defaulting(spark, _COPARTITION_SETTINGS):
        for table in (raw_table, *review_tables, *result_tables):
            _restore_partitions(spark, table, _recovery_table(table, root), schema)
        keys = (
            deletions.where(col("form") == form.name)
            .select("submission_key")
            .distinct()
        )
        erased_interviews = Lookup(keys, ["submission_key"])
        snapshot_scans = _scan_for_erased_rows(raw_table, erased_interviews, schema)
        empty_df = spark.createDataFrame([], f"{schema}, copies bigint").limit(0)
        erased_versions = union_all([empty_df, *(scan.hits for scan in snapshot_scans)])

        def erase_rows(table: PartitionedTable, erased_lookup: Lookup) -> None:
            _erase_from_table(
                table,
                _recovery_table(table, root),
                _scan_for_erased_rows(table, erased_lookup, schema),
            )

        def erase_reviews_and_snapshots() -> None:
            # Erase snapshots last: review tables have no submission key, only snapshot row IDs.
            row_keys = erased_versions.select(RUN_DATE_COLUMN, "row_id").distinct()
            row_lookup = Lookup(row_keys, row_keys.columns)
            run_concurrently(
                spark,
                [partial(erase_rows, table, row_lookup) for table in review_tables],
            )
            _erase_from_table(
                raw_table, _recovery_table(raw_table, root), snapshot_scans
            )

        result_jobs = [
            partial(erase_rows, table, erased_interviews) for table in result_tables
        ]
        run_concurrently(spark, [erase_reviews_and_snapshots, *result_jobs])
    return erased_versions.groupBy(*form.cohort, RUN_DATE_COLUMN).agg(
        F.sum("copies").alias("rows_erased")
    )


def _recovery_table(table: PartitionedTable, root: str) -> PartitionedTable:
    return PartitionedTable(
        f"{root}/state/erasure{table.path.removeprefix(root)}", ("rescued",)
    )


def _scan_for_erased_rows(
    table: PartitionedTable, erased_lookup: Lookup, schema: str
) -> list[_ErasureScan]:
    """Find a table's files and the rows to erase in a single scan of its identifier columns."""
    spark = erased_lookup.figures.sparkSession
    location_columns = [_FILE, *table.partitions, *table.keys]
    if not path_exists(spark, table.path):
        return []
    flagged_keys = erased_lookup.figures.withColumn(_ERASED, lit(True))
    # If too large to broadcast, let Spark split skewed keys; counting them would reread every file.
    flagged_keys = flagged_keys.hint(
        "broadcast" if erased_lookup.is_broadcast(spark) else "merge"
    )

    def scan_rows(rows: DataFrame) -> _ErasureScan:
        flagged_rows = join_on(
            _with_file_and_key(rows, erased_lookup), flagged_keys, erased_lookup.keys
        )
        id_columns = [name for name in (_KEY, "row_id") if name in flagged_rows.columns]
        erased_id_columns = [
            when(col(_ERASED), col(name)).alias(name) for name in id_columns
        ]
        grouped = flagged_rows.groupBy(*location_columns, _ERASED, *erased_id_columns)
        counts = checkpoint(grouped.agg(count("*").alias("copies")))
        return _ErasureScan(
            rows,
            erased_lookup,
            counts.select(*location_columns).distinct(),
            counts.where(_ERASED),
        )

    return [
        scan_rows(rows) for rows in table.by_header(spark, StructType.fromDDL(schema))
    ]


def _erase_from_table(
    table: PartitionedTable, recovery_table: PartitionedTable, scans: list[_ErasureScan]
) -> None:
    partition_columns = [*table.partitions, *table.keys]
    for scan in scans:
        affected_partitions = Lookup(
            scan.hits.select(*partition_columns).distinct(), partition_columns
        )
        if not affected_partitions.is_empty:
            spark = scan.rows.sparkSession
            scope = PartitionScope(affected_partitions.figures, table.keys)
            shuffle_by_file = not (
                affected_partitions.is_broadcast(spark)
                and scan.erased.is_broadcast(spark)
            )
            if shuffle_by_file:
                retained_rows = _retained_rows_by_file(scan, affected_partitions)
            else:
                retained_rows = scan.erased.onto(
                    table.narrowed(scan.rows, scope), "left_anti"
                )
            backup = recovery_table.stored(
                retained_rows.withColumn("rescued", lit("rows"))
            )
            table.replace(backup.drop("rescued"), scope, shuffle_by_file)
            recovery_table.replace(backup.limit(0))


def _with_file_and_key(rows: DataFrame, erased_lookup: Lookup) -> DataFrame:
    return rows.withColumns(
        {_FILE: md5("_metadata.file_path"), _KEY: struct(*erased_lookup.keys)}
    )


def _retained_rows_by_file(
    scan: _ErasureScan, affected_partitions: Lookup
) -> DataFrame:
    """Return the rows to retain in ``affected_partitions``, repartitioned by source file.

    Both joins reuse one shuffle by file, which also spreads the files evenly across write tasks.
    A large cohort spans many files, so no single task receives all of it.
    """
    rows = _with_file_and_key(scan.rows, scan.erased)
    num_partitions = max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    affected_files = checkpoint(
        affected_partitions.onto(scan.files, "left_semi").select(_FILE)
    )
    candidate_rows, _ = split_by_candidate_keys(rows, affected_files, [_FILE])
    erased_keys = scan.hits.select(_FILE, _KEY, _ERASED).distinct()
    # Avoid semi and anti joins: Spark would push them below the repartition, adding a shuffle.
    return (
        candidate_rows.repartition(num_partitions, _FILE)
        .join(
            affected_files.repartition(num_partitions, _FILE).hint("shuffle_hash"),
            _FILE,
        )
        .join(
            erased_keys.repartition(num_partitions, _FILE).hint("shuffle_hash"),
            [_FILE, _KEY],
            "left",
        )
        .where(isnull(_ERASED))
        .drop(_FILE, _KEY, _ERASED, COHORT_PARTITION_COLUMN)
    )


def _restore_partitions(
    spark: SparkSession,
    table: PartitionedTable,
    recovery_table: PartitionedTable,
    schema: str,
) -> None:
    """Restore partitions that an interrupted erasure deleted but did not rewrite."""
    if path_exists(spark, f"{recovery_table.path}/*/part-*"):
        backup = spark.read.parquet(recovery_table.path)
        partition_columns = [*table.partitions, *table.keys]
        existing_partitions = (
            table.read(spark, schema).select(*partition_columns).distinct()
        )
        missing_rows = checkpoint(
            join_on(
                backup.drop("rescued"),
                existing_partitions,
                partition_columns,
                "left_anti",
            )
        )
        table.replace(
            missing_rows,
            PartitionScope(
                missing_rows.select(*partition_columns).distinct(), table.keys
            ),
        )
        recovery_table.replace(backup.limit(0))
