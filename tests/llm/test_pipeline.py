from collections import Counter

import corpus_pipeline
from tests.llm.corpora import mutate_text, edge_case_rows, random_text, table

BENCHMARK_ITEM = random_text("item", 30)


def run(spark, data_dir, rows):
    """Run the pipeline and return the output of each stage."""
    docs = table(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(0) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    corpus_pipeline.run(spark, str(data_dir))
    assert not list(data_dir.glob("scratch-*"))
    (output_dir,) = data_dir.glob("corpus-*")
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, shared):
    sources = ["web"] * 5 + ["news", None]
    rows = [
        (n, f"{random_text(n, 150)}\nSubscribe today", sources[n % 7])
        for n in range(35)
    ]
    rows += [
        (100, random_text(0, 150), "news"),
        (101, mutate_text(random_text(1, 150), 1, 2), "web"),
        (102, f"{random_text(102, 50)} {mutate_text(BENCHMARK_ITEM, 2, 3)}", "web"),
        (103, "buy now " * 40, "web"),
        *(row for row in edge_case_rows() if row[2] != "books"),
    ]
    *stages, tokens = run(spark, shared, rows)
    assert all(stage.columns == corpus_pipeline.COLUMNS for stage in stages)
    cleaned, deduplicated, decontaminated, mixed = (
        Counter(r.doc_id for r in s.collect()) for s in stages
    )

    assert cleaned == Counter([*range(35), 100, 101, 102, 9007, 9007, 9007, None])
    first_doc = stages[0].where("doc_id = 0").first()
    assert (first_doc.text, first_doc.n_chars) == (
        random_text(0, 150),
        len(random_text(0, 150)),
    )
    assert cleaned - deduplicated == Counter([100, 101, 9007])
    assert deduplicated - decontaminated == Counter([102])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    assert Counter(row.doc_id for row in tokens.collect()) == mixed


def test_each_stage_accepts_empty_table(spark, shared):
    assert [stage.count() for stage in run(spark, shared, [])] == [0] * 5
