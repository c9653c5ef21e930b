from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldgrade.cli import QUERIES
from fieldgrade.queries import sql
from tests.comparing import assert_same_table, data_folder, run_sql


@pytest.fixture(scope="module")
def results(request, spark, awkward_tables):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]

    def run_query(name):
        return QUERIES[name](spark, awkward_tables).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_its_sql(results, awkward_tables, name):
    expected = run_sql(sql.load_statement(name), awkward_tables)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "respondent_scores",
        "cohort_score_benchmarks",
        "financial_trends",
        "sales_per_head_benchmarks",
    ],
)
def test_rounding_ties_match_sql_on_larger_dataset(spark, name):
    data_dir = data_folder("sf0.01")
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(sql.load_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", ["qc_duration", "edits_merge"])
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_tables, without_broadcasts, name
):
    expected = run_sql(sql.load_statement(name), awkward_tables)
    assert_same_table(QUERIES[name](spark, awkward_tables), expected)
