"""The table of current submissions, into which export records are upserted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from fieldgrade.cluster import checkpoint, path_exists
from fieldgrade.forms import Form
from fieldgrade.operators.exports import newest_records
from fieldgrade.operators.joins import join_lookup
from fieldgrade.operators.versions import get_latest_versions, get_latest_records
from fieldgrade.sources.outputs import PartitionedTable

_KEY_COLUMNS = ["submission_key"]
_HISTORY_COLUMNS = (
    "outcome string, version_at timestamp_ntz, file_id bigint, record_no int, "
    "more_shed_sizes map<string, double>, unknown_columns map<string, string>"
)


@dataclass(frozen=True)
class SubmissionStore:
    """A merge-on-read table of a form's interviews: a ``loaded`` snapshot plus ``merged`` upserts.

    A merge appends only new or strictly newer records, so write volume scales with the exports
    rather than the table. Merges are idempotent: rerunning a complete or interrupted merge adds
    no duplicates. ``outcome`` records how a row was added: "kept" from the initial load,
    "inserted" or "updated". Concurrent merges are not supported.
    """

    spark: SparkSession
    path: str
    form: Form

    def load(self, submissions: DataFrame) -> None:
        """Initialise the table with each interview's latest version, unless a merge has started."""
        if path_exists(self.spark, f"{self.path}/merged"):
            return
        audit_columns = {"outcome": lit("kept"), "version_at": col("received_at")}
        snapshot_df = get_latest_versions(submissions).withColumns(audit_columns)
        PartitionedTable(f"{self.path}/loaded", ("outcome",)).replace(snapshot_df)

    def merge(self, records: DataFrame) -> None:
        """Upsert typed export records, inserting new interviews and updating revised ones."""
        incoming_df = checkpoint(newest_records(records))
        versions_df = self._part("loaded").unionByName(self._part("merged"))
        matched_df = join_lookup(
            versions_df, incoming_df.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_semi"
        )
        latest_stored_df = matched_df.groupBy(*_KEY_COLUMNS).agg(
            F.max("version_at").alias("stored_at")
        )

        is_new = col("stored_at").isNull()
        upserts_df = join_lookup(incoming_df, latest_stored_df, _KEY_COLUMNS).where(
            is_new | (col("landed_at") > col("stored_at"))
        )
        audit_columns = {
            "outcome": when(is_new, "inserted").otherwise("updated"),
            "version_at": col("landed_at"),
            "received_at": col("landed_at"),
            "row_id": xxhash64("file_id", "record_no"),
        }
        output_df = upserts_df.withColumns(audit_columns).drop(
            "form", "landed_at", "stored_at"
        )
        output_df.write.mode("append").parquet(f"{self.path}/merged")

    def read(self) -> DataFrame:
        """Return the latest record for each interview, including refusals."""
        merged_df = self._part("merged")
        unchanged_df = join_lookup(
            self._part("loaded"),
            merged_df.select(*_KEY_COLUMNS).distinct(),
            _KEY_COLUMNS,
            "left_anti",
        )
        return unchanged_df.unionByName(
            get_latest_records(merged_df, _KEY_COLUMNS, ["version_at"])
        )

    def _part(self, name: str) -> DataFrame:
        schema = f"{self.form.schema}, {_HISTORY_COLUMNS}"
        return PartitionedTable(f"{self.path}/{name}").read(self.spark, schema)
