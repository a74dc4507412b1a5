from __future__ import annotations

import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from marketmill.llm import queries
from marketmill.llm.tables import resolve_tokenizer_path
from marketmill.llm.token_store import (
    ROW_INDEX_STRIDE,
    read_token_store,
    write_token_store,
)
from marketmill.llm.tokenizing import JsonTokenizer
from tests import helpers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import TRICKY_TEXTS


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_offsets_and_checksums_are_correct_across_shards(
    spark, small_dir, expected_ids, many_partitions
):
    expected, offset = set(), 0
    for doc in sorted(
        read_stored_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*expected_ids(doc["text"]), 0]
        expected.add(
            (
                doc["doc_id"],
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert helpers.collect_as_set(queries.stored_tokens(spark, small_dir)) == expected


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, tmp_path, tokenizer, expected_ids
):
    doc_ids = [None, *range(-3, len(EDGE_CASE_TEXTS) - 4)]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, doc_id=doc_ids)
    )
    write_token_store(docs.unionAll(docs), str(tmp_path), tokenizer, end_id=7)
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (doc_id, [*expected_ids(text), 7])
        for doc_id, text in zip(doc_ids, EDGE_CASE_TEXTS)
        for _ in range(2)
    ]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer
):
    write_token_store(make_documents(spark, []), str(tmp_path), tokenizer)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException):
        write_token_store(make_documents(spark, ["new"]), str(tmp_path), tokenizer)


def test_stripes_are_read_in_parallel_and_pruned_by_index(spark, tmp_path, tokenizer):
    texts = [" ".join(random_words(8, seed % 700)) for seed in range(8_000)]
    docs = make_documents(spark, texts, doc_id=range(0, 16_000, 2))
    with helpers.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(docs, str(tmp_path), tokenizer, stripe_bytes=64 << 10)
    (orc_path,) = (tmp_path / "tokens").glob("part-*")
    assert orc.ORCFile(orc_path).nstripes > 2
    assert orc.read_table(orc_path)["doc_id"].to_pylist() == list(range(0, 16_000, 2))

    tokens_df = spark.read.orc(str(orc_path))
    with helpers.settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert 0 < rows_scanned(tokens_df.filter("doc_id = 9000")) <= ROW_INDEX_STRIDE
    # This missing id is within a row group's min/max range, so only the Bloom filter can prune it.
    assert rows_scanned(tokens_df.filter("doc_id = 9001")) == 0
    filtered_df = read_token_store(spark, str(tmp_path)).filter("doc_id = 9000")
    assert "EqualTo(doc_id,9000)" in helpers.get_final_plan(filtered_df)


@given(TRICKY_TEXTS)
@settings(
    max_examples=400,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, expected_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError):
        JsonTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
