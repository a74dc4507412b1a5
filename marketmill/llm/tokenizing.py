"""Shared byte-level tokenizer logic: each distinct word is encoded once and cached.

The pre-tokenizer pattern always splits at a space or line feed that precedes a visible character,
and at a period or comma that follows a letter. Splitting texts there gives *words* whose token ids
do not depend on the surrounding text.
"""

from __future__ import annotations

import json
import string
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from marketmill.llm.workers import flatten_with_offsets, make_sliced_udf

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# A worker clears its word cache when the cache exceeds this size.
CACHE_BYTES = 32 << 20

# UTF-8 leading bytes of control and whitespace characters.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": TOKEN_IDS_TYPE})
_WORDS_PER_CALL = 2_000


class ByteTokenizer(ABC):
    """Base tokenizer for Arrow arrays of texts. Subclasses implement word-level encoding."""

    def __init__(self) -> None:
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word in a batch of a few thousand, bypassing the cache."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, or an empty list for a null text."""
        words, text_offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        ids, word_offsets = flatten_with_offsets(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return pa.ListArray.from_arrays(word_offsets[text_offsets], ids)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._known.nbytes > CACHE_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        # Build the hash table on the smaller side (this slice's words) and probe it with the cache.
        hits = pc.index_in(self._known["word"], words)
        hit_indices = hits.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self.encode_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in starts
        ]
        new_entries = pa.table(
            [new_words, pa.chunked_array(new_ids, TOKEN_IDS_TYPE)],
            schema=_WORD_CACHE_SCHEMA,
        )
        entries = pa.concat_tables([self._known.filter(hits.is_valid()), new_entries])
        self._known = pa.concat_tables([self._known, new_entries.combine_chunks()])
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return entries["ids"].combine_chunks().take(order)


class JsonTokenizer(ByteTokenizer):
    """A byte-level tokenizer loaded from a Hugging Face `tokenizers` JSON file.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str | Path):
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
        has_custom_tokens = not all(
            token["special"] for token in config.get("added_tokens", [])
        )
        if not splits_words or alters_text or has_custom_tokens:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words, then split the token ids by each word's byte length.

        This amortizes the per-call overhead, which is as large as the cost of encoding a word.
        """
        can_concat = pc.match_substring_regex(words, "^ [!-~]")
        split_points = [0, *np.flatnonzero(pc.invert(can_concat)), len(words)]
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        segments = [
            "".join(word_list[start:end]) for start, end in pairwise(split_points)
        ]
        # Pass one pre-tokenized input so segments are encoded independently but on a single core.
        (encoded,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        byte_ends = np.cumsum(pc.binary_length(words).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self._token_sizes[ids]), byte_ends, side="right"
        )
        return pa.ListArray.from_arrays(np.concatenate([[0], token_ends]), ids)


def make_encode_udf(
    spark: SparkSession, tokenizer: ByteTokenizer
) -> Callable[[Column | str], Column]:
    """Create a UDF that encodes text to token ids using a broadcast tokenizer."""
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    return make_sliced_udf(
        spark, lambda texts: tokenizer_bc.value.encode(texts), "array<int>"
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a zero-copy view, and each text's offsets into it."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    content = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    space_indices = np.flatnonzero(
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    )
    is_boundary[space_indices] = ~_MAY_BE_WHITESPACE[content[space_indices + 1]]
    before_punctuation = np.flatnonzero(
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    is_boundary[before_punctuation + 1] = _IS_LETTER[content[before_punctuation]]
    # Do not split at a text's trailing space, regardless of how the next text starts.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words, np.searchsorted(boundaries, offsets)
