"""Output tables, partitioned by cohort so that each cohort can be overwritten independently.

::

    <root>/raw/<table>/run_date=<day>/cohort_folder=<name>/        Parquet; includes refusals
    <root>/validate/<table>/run_date=<day>/cohort_folder=<name>/   CSV; includes refusals
    <root>/processed/<table>/run_date=<day>/cohort_folder=<name>/  CSV; each day's last run
    <root>/realtime/<table>/cohort_folder=<name>/                  CSV; the latest run

Paths start with the zone so that access to the two zones with refusals can be restricted by prefix.

Nothing is deleted before a write. Dynamic partition overwrite stages the new files and replaces
only the partitions written; stale partitions are cleared afterwards. A failed write therefore
preserves the previous results and is always safe to retry.

Schemas may differ across cohorts and run dates. Each file name includes a hash of its header, so
that files can be grouped by header without opening them all.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from fieldgrade.cluster import path_exists
from fieldgrade.forms import Form
from fieldgrade.functions.text import quoted
from fieldgrade.operators.joins import join_lookup
from fieldgrade.operators.reshape import union_all
from fieldgrade.operators.skew import repartition_with_salt
from fieldgrade.session import tuned_session
from fieldgrade.sources.settings import collect_settings

COHORT_PARTITION_COLUMN = "cohort_folder"
RUN_DATE_COLUMN = "run_date"

# Double embedded quotes and preserve line breaks and surrounding whitespace so text round-trips.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"csv": _CSV_DIALECT, "parquet": {}}
# Null is written as an empty field and an empty string as "". Spark distinguishes them on read only
# if nullValue is something else; U+FFFF is a reserved noncharacter that should not occur in text.
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": "\uffff",
        "enforceSchema": "false",
    },
    "parquet": {},
}

# Readers skip files whose names start with an underscore.
_EMPTY_MARKER_OPTIONS = {"mapreduce.output.basename": "_NO_ROWS"}
_MAX_SLUG_LENGTH = 80
_HEADER_HASH_PATTERN = r"\Apart-h[0-9a-f]+-"
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339
# Above this many cohorts, listing the whole table is faster than globbing their partitions.
_MAX_EXPLICIT_PARTITIONS = 32


def column_names(schema: StructType | str) -> list[str]:
    """Return the column names of a schema, given as a ``StructType`` or a DDL string."""
    return _to_struct_type(schema).names


def cohort_partition_value(keys: Sequence[str]) -> Column:
    """Build a cohort's partition value: a slug of its key values plus a hash of the exact values.

    The hash distinguishes cohorts that differ only in case, whitespace, accents or nulls, on any
    file system. The original values are still stored in the data files.
    """
    slug = regexp_replace(concat_ws(" ", *keys), "[^A-Za-z0-9]+", "-")
    key_hash = xxhash64(*keys, *(isnull(key) for key in keys))
    return concat_ws("_", substring(slug, 1, _MAX_SLUG_LENGTH), F.hex(key_hash))


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``df``, overwriting only the partitions for which it has rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**options).partitionBy(*partition_columns).format(file_format).save(
        path
    )


@dataclass(frozen=True, eq=False)
class PartitionScope:
    """A subset of partitions, identified by partition columns and cohort ``keys`` in ``rows``."""

    rows: DataFrame
    keys: tuple[str, ...] = ()

    @cached_property
    def pattern(self) -> str | None:
        """A glob matching the cohort partitions, or ``None`` if there are none or too many."""
        if not self.keys:
            return None
        cohort_rows = self.rows.select(cohort_partition_value(self.keys)).take(
            _MAX_EXPLICIT_PARTITIONS + 1
        )
        names = ",".join(sorted({name for (name,) in cohort_rows}))
        return (
            f"{COHORT_PARTITION_COLUMN}={{{names}}}"
            if 0 < len(cohort_rows) <= _MAX_EXPLICIT_PARTITIONS
            else None
        )


@dataclass(frozen=True)
class PartitionedTable:
    """An output table, partitioned by the ``partitions`` columns and then by cohort ``keys``."""

    path: str
    partitions: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    file_format: str = "parquet"

    def replace(
        self,
        df: DataFrame,
        scope: PartitionScope | None = None,
        clustered: bool = False,
    ) -> str:
        """Overwrite the partitions in ``scope`` (all partitions by default) with ``df``.

        A partition left with no rows contains only a marker file. Rows are repartitioned so that
        small cohorts get one file and large ones many; set ``clustered`` to skip the shuffle if
        they are already distributed that way. Returns the name prefix of the new files.
        """
        reject_reserved_columns(df, COHORT_PARTITION_COLUMN)
        spark = df.sparkSession
        target_existed = path_exists(df.sparkSession, self._location(scope))
        prefix = f"{self._header_hash(df.schema)}{uuid.uuid4().hex[:12]}"
        options = {
            **_WRITE_OPTIONS[self.file_format],
            "mapreduce.output.basename": prefix,
        }
        with tuned_session(spark):
            if self.keys and not clustered:
                df = repartition_with_salt(df, [*self.partitions, *self.keys])
            output_df = _format_plain_decimals(df) if self.file_format == "csv" else df
            self._write(self._filed(output_df), self.file_format, options)
            if target_existed:
                self._clear_outdated(spark, prefix, scope)
        return prefix

    def stored(
        self,
        df: DataFrame,
        scope: PartitionScope | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Write ``df`` with :meth:`replace`, then read back only the newly written files."""
        spark = df.sparkSession
        prefix = self.replace(df, scope, clustered)
        written_df = self._load(
            spark, self._reader(spark, prefix).schema(df.schema), scope
        )
        return written_df.selectExpr(*map(quoted, df.columns))

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the columns of ``schema`` by name; columns missing from a file are null."""
        schema = _to_struct_type(schema)
        if self.file_format == "csv":
            empty_df = spark.read.schema(schema).parquet().limit(0)
            df = union_all([empty_df, *self.by_header(spark, schema=schema)])
        else:
            df = self._load(spark, self._reader(spark).schema(schema), None)
        return df.selectExpr(*map(quoted, schema.names))

    def by_header(self, spark: SparkSession, schema: StructType) -> Iterator[DataFrame]:
        """Yield one DataFrame per distinct file header, including the partition columns.

        CSV columns not in ``schema`` are read as strings. Reading fails if a file's header
        does not match that of its group.
        """
        column_types = {field.name: field.dataType for field in schema}
        prefix = coalesce(regexp_substr("name", lit(_HEADER_HASH_PATTERN)), "name")
        headers_df = self._files(spark, None).groupBy(prefix).agg(F.min("path"))
        with tuned_session(spark):
            headers = collect_settings(headers_df, "the list of headers")
        for prefix, sample_path in headers:
            file_schema = schema
            if prefix != self._header_hash(schema):
                file_schema = self._reader(spark).load(sample_path).schema
            if self.file_format == "csv":
                fields = [
                    StructField(name, column_types.get(name, StringType()))
                    for name in file_schema.names
                ]
                file_schema = StructType(fields)
            yield self._load(
                spark, self._reader(spark, prefix).schema(file_schema), None
            )

    def narrowed(self, df: DataFrame, scope: PartitionScope) -> DataFrame:
        """Filter a DataFrame from :meth:`by_header` to the partitions in ``scope``."""
        partitions_df = self._filed(scope.rows).select(*self._folders)
        return join_lookup(df, partitions_df, self._folders, "left_semi").drop(
            COHORT_PARTITION_COLUMN
        )

    @property
    def _folders(self) -> list[str]:
        return (
            [*self.partitions, COHORT_PARTITION_COLUMN]
            if self.keys
            else list(self.partitions)
        )

    def _header_hash(self, schema: StructType) -> str:
        fields = [field for field in schema if field.name not in self.partitions]
        header = [
            f.name if self.file_format == "csv" else f.simpleString() for f in fields
        ]
        return f"part-h{hashlib.sha256(repr(header).encode()).hexdigest()[:16]}-"

    def _write(
        self, df: DataFrame, file_format: str, options: Mapping[str, str]
    ) -> None:
        overwrite_partitions(df, self.path, self._folders, file_format, **options)

    def _clear_outdated(
        self, spark: SparkSession, prefix: str, scope: PartitionScope | None
    ) -> None:
        if set(self._folders) <= set((files_df := self._files(spark, scope)).columns):
            stale_df = files_df.where(~col("name").startswith(prefix))
            if scope is not None and (self.partitions or not scope.pattern):
                stale_df = stale_df.join(
                    self._filed(scope.rows), self._folders, "left_semi"
                )
            self._write(
                stale_df.select(*self._folders, lit("")), "text", _EMPTY_MARKER_OPTIONS
            )

    def _filed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(COHORT_PARTITION_COLUMN, cohort_partition_value(self.keys))
            if self.keys
            else df
        )

    def _location(self, scope: PartitionScope | None) -> str:
        if scope is None or scope.pattern is None:
            return self.path
        return "/".join(
            [self.path, *(f"{name}=*" for name in self.partitions), scope.pattern]
        )

    def _reader(self, spark: SparkSession, prefix: str = "") -> DataFrameReader:
        reader = spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        return reader.option("pathGlobFilter", f"{prefix}*")

    def _load(
        self, spark: SparkSession, reader: DataFrameReader, scope: PartitionScope | None
    ) -> DataFrame:
        if not path_exists(spark, self._location(scope)):
            return reader.load([])
        with tuned_session(spark):
            return reader.option("basePath", self.path).load(self._location(scope))

    def _files(self, spark: SparkSession, scope: PartitionScope | None) -> DataFrame:
        """List each data file's ``path``, ``name`` and partition values without opening it."""
        files_df = self._load(spark, spark.read.format("binaryFile"), scope)
        return files_df.withColumn("name", substring_index("path", "/", -1))


@dataclass(frozen=True)
class OutputZones:
    """The zones under one output root, with cohorts identified by ``keys``."""

    root: str
    keys: tuple[str, ...]
    table_prefix: str = ""

    @classmethod
    def of_form(cls, root: str, form: Form) -> OutputZones:
        """Return a form's output zones, with table names prefixed so forms can share a root."""
        return cls(root, form.cohort, f"{form.job}_")

    def latest(self, name: str) -> PartitionedTable:
        """Return the table of latest results, whose ``run_date`` column is the publication date."""
        return PartitionedTable(
            f"{self.root}/realtime/{self.table_prefix}{name}", (), self.keys, "csv"
        )

    def history(self, zone: str, name: str) -> PartitionedTable:
        """Return a table spanning all run dates in ``raw``, ``validate`` or ``processed``."""
        path = f"{self.root}/{zone}/{self.table_prefix}{name}"
        return PartitionedTable(
            path, (RUN_DATE_COLUMN,), self.keys, _zone_file_format(zone)
        )

    def day(self, zone: str, name: str, run_date: date) -> PartitionedTable:
        """Return one date partition of :meth:`history`, to overwrite without listing the others."""
        path = (
            f"{self.history(zone, name).path}/{RUN_DATE_COLUMN}={run_date.isoformat()}"
        )
        return PartitionedTable(path, (), self.keys, _zone_file_format(zone))

    def prepare(
        self,
        name: str,
        df: DataFrame,
        run_date: date,
        scope: PartitionScope | None = None,
        clustered: bool = False,
    ) -> Publication:
        """Prepare ``df`` for publishing; see :meth:`PartitionedTable.replace` for the options."""
        reject_reserved_columns(df, RUN_DATE_COLUMN)
        return Publication(self, name, df, run_date, scope, clustered)


@dataclass(frozen=True, eq=False)
class Publication:
    """A result to publish to the ``processed`` and ``realtime`` zones.

    It is computed once for the dated partition, then copied from there to the latest table.
    """

    outputs: OutputZones
    name: str
    rows: DataFrame
    run_date: date
    scope: PartitionScope | None
    clustered: bool

    def publish(self) -> Publication:
        """Write the result to both the dated partition and the latest table."""
        run_date_col = lit(self.run_date.isoformat()).cast("date")
        latest_df = self.write_dated().withColumn(RUN_DATE_COLUMN, run_date_col)
        self.outputs.latest(self.name).replace(latest_df, self.scope, clustered=True)
        return self

    def write_dated(self) -> DataFrame:
        """Write only the dated partition and return the written rows."""
        table = self.outputs.day("processed", self.name, self.run_date)
        return table.stored(
            _format_plain_decimals(self.rows), self.scope, self.clustered
        )

    def read_latest(self) -> DataFrame:
        """Read the current contents of the latest table, across all cohorts."""
        return self._read(self.outputs.latest(self.name))

    def read_history(self) -> DataFrame:
        """Read the current contents of the history table, across all cohorts and run dates."""
        return self._read(self.outputs.history("processed", self.name))

    def _read(self, table: PartitionedTable) -> DataFrame:
        return table.read(
            self.rows.sparkSession,
            f"{self.rows.schema.toDDL()}, {RUN_DATE_COLUMN} date",
        )


def reject_reserved_columns(df: DataFrame, *reserved: str) -> None:
    """Raise if a column uses a reserved partition column name, as its values would be lost."""
    if conflicts := [name for name in df.columns if name.lower() in reserved]:
        raise ValueError(
            f"the output folders use these names; rename: {', '.join(conflicts)}"
        )


def _format_plain_decimals(df: DataFrame) -> DataFrame:
    """Format floating-point columns without scientific notation, e.g. "12345678.0"."""

    def format_column(name: str, sql_type: str) -> str:
        if sql_type not in ("float", "double"):
            return name
        has_exponent = f"{name} != 0 AND (abs({name}) < 1E-3 OR abs({name}) >= 1E7)"
        formatted = f"format_number({name}, '{_PLAIN_DECIMAL_FORMAT}')"
        is_finite = f"abs({name}) < DOUBLE('Infinity')"
        return (
            f"IF({has_exponent} AND {is_finite}, {formatted}, STRING({name})) AS {name}"
        )

    if not {"float", "double"} & {sql_type for _, sql_type in df.dtypes}:
        return df
    return df.selectExpr(
        *(format_column(quoted(name), sql_type) for name, sql_type in df.dtypes)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _zone_file_format(zone: str) -> str:
    return "parquet" if zone == "raw" else "csv"
