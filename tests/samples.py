"""Synthetic interviews, exports and edits for tests."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldgrade.codebook import LOOKUP, YES_NO, YES_NO_UNKNOWN, Codebook
from fieldgrade.forms import Form
from fieldgrade.presets import SCORECARDS

START = datetime(2023, 1, 1)
RUN_AT = datetime(2025, 1, 14, 18, 30)

CODEBOOK = Codebook(
    kinds={
        "pts_bk": YES_NO,
        "ofp_acct": YES_NO_UNKNOWN,
        "ee_group": YES_NO_UNKNOWN,
        **dict.fromkeys(["pts_bk_how", "pts_inventory", "pts_ledger_update"], LOOKUP),
        **dict.fromkeys(
            ["ofp_borrowed_lender", "land_ag_um", "ofp_current_fin", "absent"], LOOKUP
        ),
    },
    labels={
        "pts_bk_how": {2.0: "Software", 10000.0: "Not asked"},
        "pts_inventory": {2.0: "Weekly", None: "No stock"},
        "pts_ledger_update": {1.0: "Daily"},
        "ofp_borrowed_lender": {},
        "land_ag_um": {4.0: "acres"},
        "ofp_current_fin": {2.0: "Bank"},
        "absent": {1.0: "Never asked"},
    },
)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def make_interview(form: Form, row_id: int, **overrides) -> dict:
    """Build an interview that scores 100, received ``row_id`` hours after ``START``, then apply ``overrides``."""
    answers = {
        name: int(not name.endswith("_none")) for name in SCORECARDS[form.name].columns
    }
    return {
        **answers,
        **dict.fromkeys([form.heads, *form.loyal_counts], 100),
        "row_id": row_id,
        "received_at": START + timedelta(hours=row_id),
        "submission_key": f"s{row_id}",
        form.respondent_key: f"r{row_id}",
        "project": "North",
        "client_pl": "Client",
        "phase_pl": "Baseline",
        "consent": 1,
        "pts_bk_how": 2,
        "pts_inventory": 2,
        "ofp_current_fin": "2",
        "ofp_profit_nearestyear": 500.0,
        **overrides,
    }


def submissions(spark: SparkSession, form: Form, *row_overrides: dict) -> DataFrame:
    """Create a DataFrame with one :func:`make_interview` row per dict of overrides.

    ``row_id`` defaults to the row's zero-based index.
    """
    rows = [
        make_interview(form, **{"row_id": index, **overrides})
        for index, overrides in enumerate(row_overrides)
    ]
    return table(spark, form.schema, rows)


def make_export_csv(form: Form, rows, header=None, line_end: str = "\n") -> str:
    """Serialize rows as a CSV export. Each row is a dict, or a list of cells written as is."""
    header = header or list(form.exported)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    header_aliases = {"submission_key": "KEY", "location_latitude": "location-Latitude"}
    writer.writerow(header_aliases.get(name, name) for name in header)
    writer.writerows(
        [r.get(name) for name in header] if isinstance(r, dict) else r for r in rows
    )
    return buffer.getvalue()


def make_edit(
    edit_id: int, form: Form, key: str, field: str | None = None, value=None
) -> tuple:
    """Build an edit dated ``edit_id`` days after ``START``. Omit ``field`` for a deletion."""
    operation = "set" if field else "delete"
    return (
        edit_id,
        form.name,
        key,
        START + timedelta(days=edit_id),
        operation,
        field,
        value,
    )


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect rows, or their ``value_col`` values, into a dict, asserting ``key_col`` is unique."""
    rows = df.collect()
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def list_data_files(directory: str) -> set[str]:
    """List the data files under a directory recursively. File names change with each write."""
    return {str(path) for path in Path(directory).rglob("part-*")}


def read_output_tables(root: str) -> dict[str, list[dict]]:
    """Read every table in the four output zones directly from its files, as a consumer would."""
    tables: dict[str, list[dict]] = {}
    for path in sorted(list_data_files(root)):
        zone, name, *partition_dirs, _ = Path(path).relative_to(root).parts
        if zone == "raw":
            rows = pq.ParquetFile(path).read().to_pylist()
        elif zone in ("validate", "processed", "realtime"):
            with open(path, newline="") as file:
                rows = list(csv.DictReader(file))
        else:
            continue
        tables.setdefault(f"{zone}/{name}", []).extend(
            {**row, "in": partition_dirs} for row in rows
        )
    return {
        n: sorted(rows, key=lambda r: (r["in"], r["row_id"]))
        for n, rows in tables.items()
    }
