"""Small edge-case variants of the sample tables. All data quality issues are synthetic."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import data_folder

PROJECTS = [
    None,
    "",
    "Coopérative, A/B: 100%",
    "coopérative, a/b: 100% ",
    "Velmora Grain Network",
]
NOTES = ["", " padded ", 'two\r\nlines, "quoted" \\', "N/A"]
_NON_NULL_COLUMNS = {"row_id", "received_at", "submission_key"}


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)

    def write_table(name: str, scale: str, transform) -> None:
        table = pq.read_table(f"{data_folder(scale)}/{name}.parquet")
        rows = transform(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )

    def inject_edge_cases(rows: list[dict]) -> list[dict]:
        for row in rows:
            row["project"] = _edge_case_project(row["project"], PROJECTS)
            if rng.random() < 0.2:
                row["open_notes"] = rng.choice(NOTES)
            for copied_cols in (
                ["submission_key"],
                ["enumerator", "starttime"],
                ["received_at"],
            ):
                if rng.random() < 0.2:
                    source_row = rng.choice(rows[:4])
                    row.update({name: source_row[name] for name in copied_cols})
            row.update(
                {
                    name: None
                    for name in row
                    if name not in _NON_NULL_COLUMNS and rng.random() < 0.005
                }
            )
        near_duplicates = [
            {
                **row,
                "row_id": -index,
                "submission_key": f"twin-{index}",
                key: f"twin-{index}",
            }
            for index, row in enumerate(rows[10:30])
            for key in {"mfid_key", "rtid_key"} & set(row)
        ]
        return rows + near_duplicates

    def remap_and_duplicate_ticks(ticks: list[dict]) -> list[dict]:
        ticks = [
            {**t, "project": _edge_case_project(t["project"], PROJECTS[1:])}
            for t in ticks
        ]
        return ticks + ticks[:5]

    for form in ("farmer", "retailer"):
        write_table(f"{form}_submissions", "sf0.001", inject_edge_cases)
        write_table(f"{form}_codebook", "sf0.001", lambda rows: rows + rows[:20])
    write_table("scorecard_rules", "sf0.001", lambda rows: rows[::-1])
    write_table("refresh_ticks", "sf0.001", remap_and_duplicate_ticks)
    write_table("submission_edits", "sf0.001", lambda rows: rows + rows[:10])
    write_table(
        "export_files", "sf0.01", lambda rows: rows + rows[:3] + _make_revision_files()
    )


def _make_revision_files() -> list[dict]:
    files = pq.read_table(f"{data_folder('sf0.001')}/export_files.parquet").to_pylist()
    return [{**file, "file_id": -file["file_id"]} for file in files]


def _edge_case_project(project: str | None, choices: list) -> str | None:
    return (
        project
        if project in choices
        else choices[zlib.crc32(project.encode()) % len(choices)]
    )
