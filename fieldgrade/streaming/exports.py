"""Streaming ingestion of CSV exports, loading each file exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from fieldgrade.cluster import checkpoint, run_concurrently
from fieldgrade.forms import FORMS
from fieldgrade.operators import exports
from fieldgrade.operators.joins import join_lookup
from fieldgrade.sources.landing import empty_files, landed_chunks, stream_landed
from fieldgrade.sources.outputs import PartitionedTable, overwrite_partitions
from fieldgrade.streaming.changelog import each_batch

_LEDGER_SCHEMA = (
    "file_id bigint, form string, status string, records_loaded bigint, submissions bigint, "
    "records_set_aside bigint, bad_cells bigint, batch bigint"
)


class ExportLoader:
    """Loads exports into per-form typed tables, a quarantine and a ledger under ``<root>/loaded``.

    The ledger is also used to skip files that are already loaded. Retries are idempotent: each
    batch overwrites its own partition of every table and deduplicates only against earlier batches.
    """

    def __init__(self, root: str) -> None:
        self.folder = f"{root}/loaded"
        self.state_folder = f"{root}/state/export_loader"

    def job(self, files: DataFrame) -> DataStreamWriter:
        """Build the streaming job for a stream with one row per file delivery."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.load_batch(
                exports.parse_exports(self._unseen(batch_df, batch_id)), batch_id
            )

        return each_batch(files, self.state_folder, process_batch)

    def folder_job(self, spark: SparkSession, landing_dir: str) -> DataStreamWriter:
        """Build the streaming job that ingests files from a landing directory."""

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            chunks = checkpoint(landed_chunks(lines, empty_files(spark, landing_dir)))
            self.load_batch(
                exports.parse_chunks(self._unseen(chunks, batch_id)), batch_id
            )

        return each_batch(
            stream_landed(spark, landing_dir), self.state_folder, process_batch
        )

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Read the ledger: one row per file, with the ``batch`` that ingested it."""
        return PartitionedTable(f"{self.folder}/ledger").read(spark, _LEDGER_SCHEMA)

    def load_batch(self, parsed: DataFrame, batch_id: int) -> None:
        spark, parsed = parsed.sparkSession, checkpoint(parsed)
        tables = {
            **{
                f"{form.name}_records": exports.typed_records(parsed, form)
                for form in FORMS
            },
            "quarantine": exports.problems(parsed),
            "ledger": exports.load_ledger(parsed),
        }

        def write_table(name: str) -> None:
            df = tables[name].withColumn("batch", lit(batch_id))
            overwrite_partitions(df, f"{self.folder}/{name}", ["batch"])

        run_concurrently(spark, (partial(write_table, name) for name in tables))

    def _unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        loaded_ids = (
            self.ledger(df.sparkSession)
            .where(col("batch") < batch_id)
            .select("file_id")
        )
        duplicate_ids = loaded_ids.intersect(df.select("file_id").distinct())
        return join_lookup(df, duplicate_ids, ["file_id"], "left_anti")
