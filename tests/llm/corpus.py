"""Small synthetic corpora for the tests."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from marketmill.workspace import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 ... !!",
    "ends with spaces  ",
    "it's  we'll  don't   x 　y\x1c z\x00",
    "naïve façade 😀 日本語のテキスト。 Ελληνικά ▁ <|endoftext|> <unk>",
    "a" * 20_000,
    "word " * 60_000,
]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row node rank size key lane block slot range score kept spans token_ids decoded n_words "
    "clean_text start end kind owner version shard tokens window body weight vector tree"
).split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Sequence
) -> DataFrame:
    """Build documents with ids from 0. `overrides` may set per-row doc_id, lang or source."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    doc_id, lang, source = (defaults | overrides).values()
    n_chars = [None if text is None else len(text) for text in texts]
    return create_local_dataframe(
        spark, zip(doc_id, texts, lang, source, n_chars, strict=True), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    collected = rows.collect()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in collected}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_prose(num_sentences: int, seed: int) -> str:
    """Generate random text with one ten-word sentence per line."""
    lines = (" ".join(random_words(10, 1000 * seed + i)) for i in range(num_sentences))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def summarize_graph(adjacency: Mapping[int, set[int]]) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest node id in its connected component."""
    component_ids: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {node: (len(adjacency[node]), component_ids[node]) for node in adjacency}
