import os

import duckdb
import pytest
from pyspark.sql.functions import avg, col, pmod, xxhash64

from fieldgrade.llm import queries, sql
from fieldgrade.llm.ordinal_quality import fit_quality_model, grade_documents


def data_dir_for_scale(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.near_duplicate_groups]
)
def test_queries_match_reference_sql(spark, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dir_for_scale('sf0.01')}/documents.parquet'"
    )
    expected = connection.sql(sql.get_query_sql(query.__name__))
    result_df = query(spark, data_dir_for_scale("sf0.01"))
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_quality_classifier_is_accurate_on_holdout_documents(spark):
    docs_df = queries.read_table(spark, data_dir_for_scale("sf0.1"))
    ratings_df = queries.labels_to_ratings(
        queries.read_table(spark, data_dir_for_scale("sf0.1"), "labels")
    )
    is_holdout = pmod(xxhash64("doc_id"), 4) == 0
    model = fit_quality_model(docs_df, ratings_df.where(~is_holdout))
    graded_df = grade_documents(
        docs_df.join(ratings_df.where(is_holdout), "doc_id"), model, queries.CLEAN
    )
    keep_rates = dict(
        graded_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[queries.CLEAN] > 0.97
        and max(keep_rates[queries.JUNK], keep_rates[queries.TOXIC]) < 0.05
    )
