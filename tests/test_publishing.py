import csv
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit, raise_error, spark_partition_id

from fieldgrade.forms import FARMER, FORMS
from fieldgrade.operators import edits as editing
from fieldgrade.operators.edits import EDIT_SCHEMA
from fieldgrade.operators.skew import ROW_COUNT_COLUMN, KeySalter
from fieldgrade.plans.corrections import ScoreBoard, merge_edits
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.presets import FARMER_SCORECARD, SCORECARDS
from fieldgrade.sources.outputs import OutputZones, PartitionScope, PartitionedTable
from tests.samples import (
    RUN_AT,
    collect_by_key,
    make_edit,
    list_data_files,
    submissions,
    table,
)

TWO_PROJECTS = ({}, {"project": "South"}, {"project": "South", "consent": 0})


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_values_and_partition_keys_round_trip_exactly(spark, root, file_format):
    rng = random.Random(9)
    keys = [None, "", " ", "a", "A", "a/b: 100%", "é", "è", "..", "x" * 400, "x" * 401]
    tokens = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "🌾", "N/A"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(400)),
    ]
    rows = [
        (text, n, keys[n % len(keys)], rng.random() * 10.0 ** (n % 30 - 9))
        for n, text in enumerate(texts)
    ]
    df = table(spark, "text string, row_id bigint, key string, amount double", rows)

    stored_df = PartitionedTable(root, keys=("key",), file_format=file_format).stored(
        df.repartition(3)
    )
    assert stored_df.sort("row_id").collect() == rows
    assert len(list_data_files(root)) == len(keys)


@pytest.mark.parametrize("key", ["a", "moved"])
def test_failed_write_preserves_existing_data(spark, root, key):
    output_table = PartitionedTable(root, keys=("key",))
    valid_df = table(spark, "key string, x bigint", [("a", 1)])
    output_table.replace(valid_df)
    failing_df = spark.range(1).select(
        lit(key).alias("key"), raise_error("lost").cast("bigint").alias("x")
    )
    with pytest.raises(PySparkException, match="lost"):
        output_table.replace(failing_df)
    assert output_table.read(spark, valid_df.schema).collect() == [("a", 1)]


def test_csv_numbers_are_written_without_scientific_notation(spark, root):
    expected_text = {
        12345678.0: "12345678.0",
        -1.5e-7: "-0.00000015",
        2.5: "2.5",
        1e21: f"1{'0' * 21}.0",
    }
    PartitionedTable(root, keys=("key",), file_format="csv").replace(
        table(
            spark,
            "key string, x double",
            [("a", number) for number in (*expected_text, None)],
        )
    )
    (path,) = list_data_files(root)
    with open(path, newline="") as file:
        assert {row["x"] for row in csv.DictReader(file)} == {
            *expected_text.values(),
            "",
        }


def test_partitions_with_different_schemas_are_read_by_column_name(spark, root):
    outputs = OutputZones(root, ("key",))
    run_dates = [date(2025, 1, day) for day in (1, 2)]
    batches = [
        (
            run_dates[0],
            table(spark, "key string, x double, y string", [("a", 1.0, "one")]),
        ),
        (
            run_dates[1],
            table(
                spark, "y string, new int, key string, x double", [("two", 7, "b", 2.0)]
            ),
        ),
    ]
    for day, df in batches:
        publication = outputs.prepare(
            "result", df, day, PartitionScope(df.select("key"), ("key",))
        )
        publication.publish()
    expected = [
        ("one", None, "a", 1.0, run_dates[0]),
        ("two", 7, "b", 2.0, run_dates[1]),
    ]
    assert sorted(publication.read_latest().collect()) == expected
    assert sorted(publication.read_history().collect()) == expected


def test_read_fails_on_mismatched_csv_header(spark, root):
    output_table = PartitionedTable(root, keys=("key",), file_format="csv")
    schema = "key string, x int, y int"
    output_table.replace(table(spark, schema, [("a", 1, 2)]))
    (path,) = list_data_files(root)
    Path(f"{path}.edited.csv").write_text("key,y,x\na,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        output_table.read(spark, schema).collect()


def test_replace_with_large_scope_deletes_only_in_scope_partitions(spark, root):
    output_table = PartitionedTable(root, keys=("id",))
    df = spark.range(50)
    output_table.replace(df)
    output_table.replace(
        df.where("id < 5"), PartitionScope(df.where("id < 45"), ("id",))
    )
    assert set(collect_by_key(output_table.read(spark, df.schema), "id")) == {
        *range(5),
        *range(45, 50),
    }


def test_partition_listing_avoids_one_task_per_directory(untuned, root, stage_sizes):
    assert (
        PartitionedTable(root, keys=("id",), file_format="csv")
        .stored(untuned.range(100))
        .count()
        == 100
    )
    assert max(stage_sizes()) < 50


def test_republish_avoids_one_task_per_small_file(untuned, root, stage_sizes):
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    for num_cohorts in (60, 55):
        OutputZones(root, ("id",)).prepare(
            "result", untuned.range(num_cohorts), RUN_AT.date()
        ).publish()
    assert len(list_data_files(root)) == 2 * 55 and max(stage_sizes()) < 50


def test_salting_is_identical_with_precomputed_counts(spark):
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "IF(id < 90, id % 9, NULL) AS project"
    )
    counts_df = df.groupBy("project", col("row_id") % 7).agg(
        count("*").alias(ROW_COUNT_COLUMN)
    )
    salters = KeySalter(df, ["project"]), KeySalter(df, ["project"], counts=counts_df)
    expected, actual = (
        collect_by_key(
            salter.spread(df).withColumn("task", spark_partition_id()), "row_id", "task"
        )
        for salter in salters
    )
    assert (
        actual == expected and len({actual[row_id] for row_id in range(90, 20_000)}) > 1
    )


@pytest.fixture
def portfolio(spark, tmp_path):
    for form in FORMS:
        df = submissions(spark, form, {}, {"project": "South"}, {"project": "West"})
        df.write.parquet(f"{tmp_path}/{form.name}_submissions.parquet")
    portfolio = Portfolio(spark, str(tmp_path))
    portfolio.scorecards = SCORECARDS
    return portfolio


def test_edits_are_applied_or_rejected_with_a_reason(spark, portfolio, root):
    edits = [
        make_edit(2, FARMER, "s0", "pts_bk", "0.0"),
        make_edit(1, FARMER, "s0", "pts_bk", "99"),
        make_edit(3, FARMER, "s0", "pts_bk", "yes"),
        make_edit(4, FARMER, "s0", "project", None),
        make_edit(5, FARMER, "s0", "open_notes", "text"),
        make_edit(6, FARMER, "s1"),
        make_edit(7, FARMER, "s1", "consent", "1"),
        make_edit(8, FARMER, "nobody", "consent", "1"),
    ]
    tables = merge_edits(portfolio, table(spark, EDIT_SCHEMA, edits * 2), root)
    corrected_df = tables[FARMER].select(
        "submission_key", "project", "pts_bk", "valid_edits"
    )
    assert sorted(corrected_df.collect()) == [("s0", None, 0, 3), ("s2", "West", 1, 0)]
    rejection_reasons = collect_by_key(
        spark.read.parquet(f"{root}/quarantine/edits"), "edit_id", "reason"
    )
    assert rejection_reasons == {
        3: "bad_value",
        5: "unknown_field",
        8: "unknown_submission",
    }


def test_interviews_without_revisions_or_edits_are_not_shuffled(
    spark, portfolio, root, monkeypatch
):
    joined_keys = []
    original_corrected = editing.corrected

    def spy_corrected(current, net_edits):
        joined_keys.extend(current.select(*editing.INTERVIEW_KEYS).collect())
        return original_corrected(current, net_edits)

    monkeypatch.setattr(editing, "corrected", spy_corrected)
    revision_df = submissions(spark, FARMER, {"row_id": 9, "submission_key": "s1"})
    revision_df.write.mode("append").parquet(
        f"{portfolio.folder}/farmer_submissions.parquet"
    )
    edits_df = table(spark, EDIT_SCHEMA, [make_edit(1, FARMER, "s0", "pts_bk", "0")])
    tables = merge_edits(portfolio, edits_df, root)
    assert collect_by_key(tables[FARMER], "row_id", "valid_edits") == {0: 1, 9: 0, 2: 0}
    assert sorted(joined_keys) == [("farmer", "s0"), ("farmer", "s1")]


def test_edits_republish_only_affected_cohorts(spark, portfolio, root):
    scoreboard = ScoreBoard(portfolio, root)
    run_date = RUN_AT.date()
    publication = scoreboard.publish_all(run_date)
    unaffected_files = {
        path for path in list_data_files(root) if "retailer" in path or "West" in path
    }

    def get_respondent_counts():
        return collect_by_key(
            publication.read_latest().where("form = 'farmer'"), "project", "respondents"
        )

    first_edits_df = table(
        spark, EDIT_SCHEMA, [make_edit(1, FARMER, "s0", "project", "South")]
    )
    scoreboard.republish_edited(first_edits_df, run_date)
    assert get_respondent_counts() == {"South": 2, "West": 1}

    second_edits_df = table(
        spark, EDIT_SCHEMA, [make_edit(2, FARMER, "s0", "project", "East")]
    )
    affected_df = scoreboard.republish_edited(
        second_edits_df, run_date, earlier_edits=first_edits_df
    )
    assert set(collect_by_key(affected_df, "project")) == {"South", "East"}
    assert get_respondent_counts() == {"East": 1, "South": 1, "West": 1}
    assert unaffected_files < list_data_files(root)
