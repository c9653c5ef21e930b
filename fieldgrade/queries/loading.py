"""Ingestion queries for exports, edits and codebooks. These queries include refusals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    lit,
    map_values,
    size,
    when,
)

from fieldgrade import schemas
from fieldgrade.cluster import new_shared_path, run_concurrently
from fieldgrade.forms import FORMS
from fieldgrade.operators import exports
from fieldgrade.operators.edits import EDITABLE_FIELDS
from fieldgrade.operators.reshape import union_forms, union_all
from fieldgrade.plans import ingest
from fieldgrade.plans.corrections import merge_edits
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.sources.landing import unpack_archive


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header against its form, listing all missing and unknown columns."""
    return exports.check_headers(Portfolio(spark, data_dir).table("export_files"))


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived exports, load them into typed tables, and return the main columns."""
    root = new_shared_path(spark, "export-ingest")
    unpack_archive(Portfolio(spark, data_dir).table("export_files"), f"{root}/landing")
    tables = ingest.ingest_exports(spark, f"{root}/landing", root)

    shed_sizes = array_compact(
        concat(array(*schemas.SHED_SIZE_COLUMNS), map_values("more_shed_sizes"))
    )
    shed_size_sum = when(
        size(shed_sizes) > 0, aggregate(shed_sizes, lit(0.0), lambda acc, x: acc + x)
    )
    records = union_all(
        table.withColumnRenamed(form.respondent_key, "respondent_key")
        for form, table in tables.items()
    )
    return records.select(
        "file_id",
        "record_no",
        "form",
        "submission_key",
        "respondent_key",
        "project",
        "phase_pl",
        "consent",
        "enumerator",
        "starttime",
        "duration",
        "location_latitude",
        "pts_bk",
        "pp_goals",
        "ofp_current_fin",
        "ofp_valuenearestyear",
        shed_size_sum.alias("shed_size_sum"),
        "open_notes",
    )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected files, malformed records and invalid numbers for field teams to fix."""
    parsed = exports.parse_exports(Portfolio(spark, data_dir).table("export_files"))
    return ingest.quarantine(parsed, new_shared_path(spark, "export-quarantine"))


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports and return the current submissions with merge outcome and lineage."""
    portfolio = Portfolio(spark, data_dir)
    root = new_shared_path(spark, "export-upsert")
    stores = {form: ingest.submission_store(spark, root, form) for form in FORMS}
    run_concurrently(
        spark,
        (partial(stores[form].load, portfolio.submissions(form)) for form in FORMS),
    )
    ingest.merge_exports(exports.parse_exports(portfolio.table("export_files")), root)

    lineage_columns = ("submission_key", "outcome", "version_at", "file_id")
    answer_columns = (
        "project",
        "phase_pl",
        "consent",
        "pts_bk",
        "ofp_valuenearestyear",
    )
    return union_forms(
        lambda form: stores[form].read().select(*lineage_columns, *answer_columns)
    )


def edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and deletions, and return the current submissions' editable fields."""
    portfolio = Portfolio(spark, data_dir)
    tables = merge_edits(
        portfolio,
        portfolio.table("submission_edits"),
        new_shared_path(spark, "edits-merge"),
    )
    output_columns = ("submission_key", "row_id", *EDITABLE_FIELDS, "valid_edits")
    return union_forms(lambda form: tables[form].select(*output_columns))


def codebook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both label sheets into one data dictionary, with variable kinds and rejected codes."""
    portfolio = Portfolio(spark, data_dir)
    label_sheets = {form: portfolio.label_sheet(form) for form in FORMS}
    return ingest.store_codebooks(label_sheets, new_shared_path(spark, "codebook"))
