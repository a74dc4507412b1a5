"""Per-row reports that run each operator on its full input table with default settings.

Large outputs, such as token ids and spans, are hashed so that two runs can be compared.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketmill.llm import secret_scan
from marketmill.llm.byte_bpe import RankedBpe, encode_and_decode
from marketmill.llm.chosen_path import find_similar_documents
from marketmill.llm.language import identify_languages, fit_language_profiles
from marketmill.llm.line_quality import RULES, clean_lines
from marketmill.llm.mixing import compute_balanced_weights, schedule_sources
from marketmill.llm.pii.masking import find_personal_data
from marketmill.llm.pii.patterns import PATTERN_KINDS
from marketmill.llm.projection_forest import find_similar_vectors
from marketmill.llm.tables import (
    read_documents,
    read_embeddings,
    resolve_tokenizer_path,
)
from marketmill.llm.token_store import read_token_store, write_token_store
from marketmill.llm.tokenizing import JsonTokenizer
from marketmill.llm.workers import flatten_with_offsets, make_sliced_udf
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize, resolve_output_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, removed line counts and quality filter result."""
    return clean_lines(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share", *(f"n_{rule}_lines" for rule in RULES)),
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded bytes."""
    tokenizer = RankedBpe.from_file(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts of the pattern-based matches."""
    spans = col("spans")
    pattern_spans = F.filter(spans, lambda span: span.by_pattern)
    findings = find_personal_data(read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *_summarize_spans(spans, pattern_spans, PATTERN_KINDS)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's class and links at a 0.8 Jaccard threshold on five-word shingles."""
    return find_similar_documents(read_documents(spark, data_dir))


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of live secrets and widely copied examples.

    The table has no repository column, so `doc_id` is the repository and `source` is the owner.
    Every row is reported with the spans of its own text, even if its id is null or duplicated.
    """
    docs = read_documents(spark, data_dir)
    findings = secret_scan.scan_secrets(
        docs, repository="doc_id", owner="source"
    ).filter("reported")
    kinds = [
        detector.kind
        for detector in secret_scan.BASE_DETECTORS + secret_scan.WIDE_DETECTORS
    ]
    kind = col("kind")
    span = struct("start", array_position(lit(kinds), kind).alias("rank"), kind, "end")
    # Wrap the join key in a struct so that null ids still match.
    findings_by_doc = findings.groupBy(struct("doc_id", "version").alias("key")).agg(
        sort_array(collect_list(span)).alias("spans"),
        count_if(col("verdict") == "live").alias("n_live"),
        count_if(col("verdict") == "example").alias("n_examples"),
    )
    keys = docs.select(struct("doc_id", xxhash64("text").alias("version")).alias("key"))
    joined = lookup_join(keys, findings_by_doc, "key", "left").fillna(
        0, ["n_live", "n_examples"]
    )
    spans = coalesce("spans", array())
    base_spans = F.filter(spans, lambda span: span.kind.isin(*secret_scan.BASE_KINDS))
    summary = _summarize_spans(spans, base_spans, secret_scan.BASE_KINDS)
    return joined.select("key.doc_id", *summary, "n_live", "n_examples")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_documents(spark, data_dir)
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 4 == 2)
    profiles = fit_language_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in a mix that caps sources at the average source size."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(docs.select("doc_id", "source", length("text").alias("chars")))
    return schedule_sources(
        sizes, compute_balanced_weights(sizes, col("chars")), col("chars")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC, then read back each document's offset and checksum."""
    output_dir = resolve_output_folder(spark, output)
    tokenizer = JsonTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    write_token_store(read_documents(spark, data_dir), output_dir, tokenizer)
    checksum = make_sliced_udf(spark, _crc32_of_ids, "bigint")("token_ids").alias(
        "ids_crc32"
    )
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links and component within its label, at a 0.93 cosine threshold."""
    return find_similar_vectors(read_embeddings(spark, data_dir))


def _crc32_of_ids(token_ids: pa.Array) -> pa.Array:
    ids, offsets = flatten_with_offsets(token_ids)
    ids = ids.to_numpy().astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def _summarize_spans(
    spans: Column, base_spans: Column, base_kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a hash of `base_spans`, plus all `spans` as `kind:start:end`."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    def format_span(span: Column) -> Column:
        return concat_ws(":", span.kind, span.start, span.end)

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(array_join(transform(base_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        array_join(transform(spans, format_span), ",").alias("spans"),
    ]
