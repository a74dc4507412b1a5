"""Byte-level BPE from a rank file, backed by a SentencePiece model generated at runtime.

SentencePiece merges the adjacent pair whose piece scores highest, leftmost first. With every byte
mapped to a distinct character, each piece scored by its negative rank and normalisation disabled,
this is equivalent to merging by lowest rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from marketmill.llm.tokenizing import TOKEN_IDS_TYPE, ByteTokenizer, make_encode_udf
from marketmill.llm.workers import flatten_with_offsets, make_sliced_udf

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
# Map bytes to U+0100 through U+01FF, none of which SentencePiece treats specially.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


class RankedBpe(ByteTokenizer):
    """A byte-level BPE tokenizer whose ranks, contiguous from 0, are also the token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps or repeats")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        self.model = _serialise_model(sorted(ranks, key=ranks.get))

    @classmethod
    def from_file(cls, path: str | Path) -> RankedBpe:
        """Load a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        pre_tokens_by_word = map(_pre_tokenize, words.to_pylist())
        return pa.array(
            [
                list(chain(*map(self._merge, pre_tokens)))
                for pre_tokens in pre_tokens_by_word
            ],
            TOKEN_IDS_TYPE,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown or null id."""
        ids, offsets = flatten_with_offsets(token_ids)
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(is_known, ids, None))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def _merge(self, pre_token: str) -> list[int]:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token that is in the vocabulary is one token, even if no merges lead to it.
        piece_id = self._processor.piece_to_id(piece)
        return (
            self._processor.encode(piece)
            if piece_id == self._processor.unk_id()
            else [piece_id]
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces]
        )


def encode_documents(docs: DataFrame, tokenizer: RankedBpe) -> DataFrame:
    """Encode the full `text` into `token_ids`, replacing any column of that name.

    A null or empty text has no ids. Rows are encoded independently, without a shuffle.
    """
    return docs.withColumn(
        "token_ids", make_encode_udf(docs.sparkSession, tokenizer)("text")
    )


def decode_documents(docs: DataFrame, tokenizer: RankedBpe) -> DataFrame:
    """Decode `token_ids` into `decoded`, replacing any column of that name.

    The result is binary because a range of ids may end inside a multi-byte character. A null list
    decodes to empty bytes, and a list with a null or unknown id decodes to null.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    decode_udf = make_sliced_udf(
        docs.sparkSession, lambda ids: broadcast_tokenizer.value.decode(ids), "binary"
    )
    return docs.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: RankedBpe) -> DataFrame:
    """Add both `token_ids` and `decoded`, for round-trip verification of an encoding.

    Both steps run in a single UDF, so a task needs one Python worker instead of two.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_tokenizer.value.decode(ids)], ["ids", "decoded"]
        )

    result = make_sliced_udf(
        docs.sparkSession, round_trip, "ids array<int>, decoded binary"
    )("text")
    return docs.withColumns({"token_ids": result.ids, "decoded": result.decoded})


def _pre_tokenize(word: str) -> list[str]:
    """Split a word into pre-tokens.

    `regex` uses a newer Unicode version than `tokenizers`, so they can disagree on whether recently
    added characters are letters. Words that may contain any use the slower `tokenizers` engine.
    """
    if word.strip().isprintable():
        return _PRE_TOKEN.findall(word)
    return [pre_token for pre_token, _ in _SPLITTER.pre_tokenize_str(word)]


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a SentencePiece BPE model.

    The mandatory unknown piece comes last, so that a token's id equals its rank.
    """
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
        )
        + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
