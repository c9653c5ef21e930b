"""Check physical plan properties that results on small datasets would not reveal."""

import re
from unittest.mock import Mock

import pytest

from fieldgrade.cli import QUERIES
from fieldgrade.cluster import CHECKPOINT_DIR_KEY, new_shared_path, get_shared_dir
from fieldgrade.forms import FARMER
from fieldgrade.operators.cleaning import select_cohort
from fieldgrade.operators.joins import join_lookup
from fieldgrade.plans.assessment import final_scores, full_report
from fieldgrade.plans.erasure import erase_interviews
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.presets import FARMER_SCORECARD
from fieldgrade.session import tuned_session
from fieldgrade.sources.outputs import PartitionedTable
from fieldgrade.sources.settings import MAX_SETTINGS_ROWS, collect_settings
from tests.samples import CODEBOOK, RUN_AT, submissions


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def find_answer_shuffles(plan):
    return re.findall(r"^\(\d+\) Exchange\nInput .*open_notes.*", plan, re.MULTILINE)


def test_cohort_scoring_uses_pushdown_and_pruning_without_shuffle(
    spark, awkward_tables, plan_of
):
    cohort_df = select_cohort(
        Portfolio(spark, awkward_tables).submissions(FARMER), {"project": "North"}
    )
    plan = plan_of(final_scores(cohort_df, FARMER, FARMER_SCORECARD))
    assert re.search(r"PushedFilters: .*\(project,North\)", plan)
    assert "open_notes" not in plan
    assert set(operators(plan)) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_full_report_uses_one_broadcast_join_and_few_projections(
    spark, awkward_tables, plan_of
):
    df = Portfolio(spark, awkward_tables).submissions(FARMER)
    plan_nodes = operators(
        plan_of(full_report(df, FARMER, FARMER_SCORECARD, CODEBOOK, RUN_AT.date()))
    )
    assert "Exchange" not in plan_nodes
    assert plan_nodes.count("BroadcastHashJoin") == 1
    assert plan_nodes.count("Project") <= 6


def test_top_n_applies_partial_limit_before_every_shuffle(
    spark, awkward_tables, plan_of
):
    plan = plan_of(QUERIES["top_performers"](spark, awkward_tables))
    partial_limits = re.findall(r"row_number\(\), \d+, Partial", plan)
    assert len(partial_limits) == operators(plan).count("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "numbered_metadata",
        "sales_per_head_benchmarks",
        "cohort_score_benchmarks",
        "band_transitions",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_tables))
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_lookup_join_strategy_depends_on_measured_size(spark, plan_of):
    df = spark.range(10)
    for text_length, expected_join in [
        (10, "BroadcastHashJoin"),
        (2_000_000, "SortMergeJoin"),
    ]:
        lookup_df = df.selectExpr("id", f"repeat(string(id), {text_length}) AS text")
        assert expected_join in operators(plan_of(join_lookup(df, lookup_df, ["id"])))


def test_oversized_settings_table_is_rejected(spark):
    with pytest.raises(ValueError, match="more than"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1), "the sheet")


def test_existing_session_config_is_respected(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "1234")
    assert new_shared_path(session, "job").startswith(f"{tmp_path}/job-")
    with tuned_session(session):
        assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "1234"


def test_tuned_session_splits_large_files_into_small_partitions(spark, tmp_path):
    with open(tmp_path / "large.txt", "wb") as file:
        file.truncate(256 * 2**20)
    with tuned_session(spark):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() >= 16


def test_checkpoint_dir_is_required_outside_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(session)

    session.sparkContext.master = "local[8]"
    shared_dir = get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
