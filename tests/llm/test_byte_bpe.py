from __future__ import annotations

import base64

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm import queries
from marketmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    RankedBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from marketmill.llm.tables import resolve_tokenizer_path
from marketmill.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)

TRICKY_TEXTS = st.lists(st.text(" \n\t\r\x1c\x85\xa0 　'stlda1é¿日😀.,!"), min_size=1)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> RankedBpe:
    return RankedBpe.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(queries.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def test_encoding_matches_tiktoken_and_round_trips(spark, small_dir, expected_ids):
    actual = by_id(queries.bpe_round_trip(spark, small_dir))
    for doc in read_stored_rows(small_dir, "documents"):
        ids = expected_ids(doc["text"])
        digests = (sha256(",".join(map(str, ids))), sha256(doc["text"] or ""))
        assert tuple(actual[doc["doc_id"]]) == (doc["doc_id"], len(ids), *digests)


def test_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, vocabulary, expected_ids
):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    rows = decode_documents(
        encode_documents(docs_df.unionAll(docs_df), vocabulary), vocabulary
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert encode_and_decode(docs_df.unionAll(docs_df), vocabulary).collect() == rows
    for row in rows:
        assert row.token_ids == expected_ids(row.text)
        assert row.decoded == (row.text or "").encode()
    assert encode_documents(make_documents(spark, []), vocabulary).isEmpty()


@given(TRICKY_TEXTS)
@settings(max_examples=400, deadline=None, database=None)
def test_word_splitting_preserves_token_ids(vocabulary, expected_ids, texts):
    sliced = pa.array(["ignored ", *texts])[1:]
    assert vocabulary.encode(sliced).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    vocabulary, expected_ids
):
    # After a letter or digit, `'s` is one piece; otherwise `'` groups with the preceding character.
    characters = regex.findall(
        r"[\p{L}\p{N}\p{M}\p{S}\s]", "".join(map(chr, range(0x110000)))
    )
    texts = [f"{character}'s" for character in characters]
    actual = zip(texts, vocabulary.encode(pa.array(texts)).to_pylist(), strict=True)
    assert [text for text, ids in actual if ids != expected_ids(text)] == []


def test_cache_eviction_preserves_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr("marketmill.llm.tokenizing.CACHE_BYTES", 60)
    for text in ("one two three four", "two three five", "one", "five six two"):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    bpe = RankedBpe(SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259})
    ids = bpe.encode(pa.array(["abc", "aaa", "xyz", "xyzx"])).to_pylist()
    assert ids == [[97, 256], [258, 97], [259], [120, 121, 122, 120]]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, 256], [-1], [None], [0xC3]]
    df = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    actual = by_id(decode_documents(df, RankedBpe(SINGLE_BYTES)))
    assert [actual[i].decoded for i in range(7)] == [
        b"hi",
        b"",
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        RankedBpe(ranks)
