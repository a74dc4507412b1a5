"""Convert raw documents to token IDs: filter by language, deduplicate, mask PII, mix and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve the columns of
the documents table. Run with `spark-submit corpus_pipeline.py <tables folder> <output folder>`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from marketmill.llm.byte_bpe import RankedBpe, encode_and_decode
from marketmill.llm.chosen_path import drop_near_duplicates
from marketmill.llm.language import filter_known_languages, fit_language_profiles
from marketmill.llm.mixing import compute_balanced_weights, mix_sources
from marketmill.llm.pii.masking import mask_personal_data
from marketmill.llm.queries import MULTILINGUAL_RANKS
from marketmill.llm.tables import read_documents, resolve_tokenizer_path
from marketmill.session import build_session
from marketmill.workspace import run_checkpointed_steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches no language in the labelled rows."""
    return filter_known_languages(docs, fit_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cap each source, including null, at the average source size and interleave the sources."""
    return mix_sources(docs, compute_balanced_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode back to the original text.

    Null text produces no tokens. There is no shuffle, so each output file contains contiguous
    ranges of the interleaved rows.
    """
    tokenizer = RankedBpe.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return encode_and_decode(docs, tokenizer).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`.

    Each stage's output is checkpointed to Parquet and released once the next stage has consumed it.
    """
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_checkpointed_steps(read_documents(spark, sf_dir), steps)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
