import glob
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fieldgrade.llm.token_files import (
    Encoder,
    Vocabulary,
    read_token_files,
    write_token_files,
)
from fieldgrade.session import defaulting
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    edge_case_rows,
    random_text,
    table,
    vocabulary_file,
)

WORD_LEVEL_VOCABULARY = Vocabulary.from_file(
    vocabulary_file("word_bpe_49k.json"), 1, by_word=True
)
BYTE_LEVEL_VOCABULARY = Vocabulary.from_file(
    vocabulary_file("byte_bpe_50k.json"), 50256
)

_EDGE_CASE_STRINGS = [
    *"aZéßİΣ漢😀'sdt.,!;-7 \n\t\x0b\x00\x1c ́̌",
    "J",
    "'ll",
    "<|endoftext|>",
]


def encode_whole_text(tokenizer, vocabulary, text):
    return [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@pytest.fixture(scope="module")
def encoders():
    return Encoder(WORD_LEVEL_VOCABULARY), Tokenizer.from_str(
        WORD_LEVEL_VOCABULARY.definition
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encode_whole_text(tokenizer, WORD_LEVEL_VOCABULARY, text) for text in texts
    ]


@pytest.mark.parametrize(
    "vocabulary",
    [WORD_LEVEL_VOCABULARY, BYTE_LEVEL_VOCABULARY],
    ids=["by word", "byte level"],
)
def test_token_files_round_trip_in_doc_id_order(spark, root, vocabulary):
    rows = [
        *edge_case_rows(),
        *reversed(make_documents([random_text(n, n) for n in range(80)])),
    ]
    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(table(spark, rows), root, vocabulary)
    stored_rows = read_token_files(spark, root).orderBy("start").collect()

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        (doc_id, encode_whole_text(tokenizer, vocabulary, text))
        for doc_id, text, _ in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ][:-1]
    assert all(row.n_tokens == len(row.ids) for row in stored_rows)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert spark.read.orc(f"{root}/shards").count() > 1


def test_stripes_are_read_in_parallel_and_pruned_by_doc_id(spark, root):
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(docs_df, root, WORD_LEVEL_VOCABULARY, stripe_bytes=2**16)
    files = [pyarrow.orc.ORCFile(path) for path in glob.glob(f"{root}/tokens/*.orc")]
    assert sum(file.nstripes for file in files) > len(files)

    with defaulting(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_ids_df = (
            spark.read.orc(f"{root}/tokens")
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() > len(files)

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{root}/tokens").where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # This odd ID is absent but within the min/max statistics, so only the Bloom filter can prune it.
    assert count_scanned_rows(5001) == 0
    assert read_token_files(spark, root).where("doc_id = 5000").count() == 1


def test_empty_table_writes_empty_dataset_and_rejects_overwrite(spark, root):
    write_token_files(table(spark, []), root, WORD_LEVEL_VOCABULARY)
    assert read_token_files(spark, root).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(table(spark, []), root, WORD_LEVEL_VOCABULARY)
