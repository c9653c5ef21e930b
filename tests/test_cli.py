import csv
from pathlib import Path

import pytest

from fieldgrade.cli import main
from fieldgrade.forms import RETAILER
from tests.samples import make_export_csv, list_data_files, make_interview, submissions


@pytest.fixture
def landing(spark, tmp_path):
    partition_dir = tmp_path / "landing" / "form=retailer"
    partition_dir.mkdir(parents=True)
    rows = [
        make_interview(RETAILER, 1, pts_bk=0),
        make_interview(RETAILER, 2, consent=0),
    ]
    (partition_dir / "wide.csv").write_text(make_export_csv(RETAILER, rows))
    return str(partition_dir.parent)


def read_published_rows(directory, *columns):
    rows = []
    for path in list_data_files(directory):
        with open(path, newline="") as file:
            rows += [
                tuple(row[name] for name in columns) for row in csv.DictReader(file)
            ]
    return rows


def test_assess_writes_all_tables_from_csv_export_and_codebook(landing, tmp_path, root):
    codebook_path = tmp_path / "labels.csv"
    codebook_path.write_text(
        "name,choice_list,value,label\npts_bk_how,books,2,Software\n"
    )
    input_args = [
        "--submissions",
        landing,
        "--format",
        "csv",
        "--codebook",
        str(codebook_path),
    ]
    main(
        [
            "assess",
            "--job",
            "retailer",
            *input_args,
            "--at",
            "2025-01-14T18:30",
            "--output",
            root,
        ]
    )

    report = read_published_rows(
        f"{root}/realtime/retailer_full_report", "run_date", "pts_bk_how_label"
    )
    assert report == [("2025-01-15", "Software")]
    review_tables = ("consent", "open_notes", "duration", "respondent_review")
    result_tables = ("final_scores", "full_report")
    tables_by_zone = {
        "raw": ["submissions"],
        "validate": review_tables,
        "processed": result_tables,
        "realtime": result_tables,
    }
    written_tables = {
        Path(path).relative_to(root).parts[:2] for path in list_data_files(root)
    }
    assert written_tables == {
        (zone, f"retailer_{name}")
        for zone in tables_by_zone
        for name in tables_by_zone[zone]
    }


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest-exports", "typed/retailer_records"),
        ("follow-exports", "loaded/retailer_records"),
    ],
)
def test_exports_are_loaded_from_landing_directory(
    spark, landing, root, command, table
):
    main([command, "--landing", landing, "--output", root])
    assert spark.read.parquet(f"{root}/{table}").count() == 2


def test_merged_exports_can_be_scored(landing, root):
    main(["merge-exports", "--landing", landing, "--output", root])
    input_args = [
        "--submissions",
        f"{root}/current/retailer_submissions",
        "--format",
        "store",
    ]
    main(
        [
            "score",
            "--job",
            "retailer",
            *input_args,
            "--cohort",
            "North",
            "Baseline",
            "--output",
            root,
        ]
    )
    assert read_published_rows(
        f"{root}/realtime", "submission_key", "total_sc_final"
    ) == [("s1", "66.0")]


def test_follow_scores_publishes_scores_for_inbox_submissions(
    spark, awkward_tables, tmp_path, root
):
    submissions(spark, RETAILER, {"ee_reg": 0}).write.parquet(f"{tmp_path}/inbox")
    input_args = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--rules",
        f"{awkward_tables}/scorecard_rules.parquet",
    ]
    main(["follow-scores", "--job", "retailer", *input_args, "--output", root])
    assert read_published_rows(f"{root}/realtime", "total_sc", "total_sc_final") == [
        ("98.0", "66.0")
    ]


def test_query_result_is_written_as_parquet(spark, awkward_tables, root):
    main(["query", "export_header_check", "--data", awkward_tables, "--output", root])
    assert "accepted" in spark.read.parquet(root).columns
