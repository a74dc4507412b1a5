"""Word shingling, exact Jaccard similarity, and MinHash signatures that estimate it."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SIGNATURE_LENGTH = 128
SIGNATURE_TYPE = "digest binary, tokens array<smallint>"

_SHINGLE_BATCH_SIZE = 2048
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each odd multiplier defines a different pseudorandom permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = (
    np.frombuffer(hashlib.shake_128(b"orders").digest(4 * SIGNATURE_LENGTH), "<u4") | 1
)


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct lowercased shingles of `width` words.

    Words are split on ASCII whitespace. A text with fewer words is a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * _ROLLING_HASH_MULTIPLIER
            + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def signatures(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute each text's shingle set `digest` (null if it has no words) and MinHash `tokens`.

    Two signatures match at a given position with probability equal to the Jaccard similarity.
    """
    digests = []
    min_hashes = np.full(
        (len(texts), SIGNATURE_LENGTH), np.iinfo(np.uint32).max, np.uint32
    )
    for text, row in zip(texts.fill_null("").to_pylist(), min_hashes, strict=True):
        shingles = hash_shingles(text, width)
        digests.append(
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
        )
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                row, np.multiply.outer(_MINHASH_MULTIPLIERS, batch).min(axis=1), out=row
            )
    offsets = np.arange(len(texts) + 1) * SIGNATURE_LENGTH
    tokens = pa.ListArray.from_arrays(offsets, min_hashes.astype(np.int16).ravel())
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), tokens], ["digest", "tokens"]
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Exact Jaccard similarity as a `links.SimilarityMetric`. Each text must contain a word."""

    threshold: float
    width: int

    @property
    def halfway(self) -> float:
        return (1 + self.threshold) / 2

    def similarities(self, texts: pa.Array) -> np.ndarray:
        return _pairwise_jaccard(self._sets(texts))

    def centre(self, texts: pa.Array) -> bytes:
        """Return the shingle hashes that occur in more than half of the texts, as bytes."""
        shingles, doc_freqs = np.unique(
            np.concatenate(self._sets(texts)), return_counts=True
        )
        return shingles[2 * doc_freqs > len(texts)].tobytes()

    def closeness(self, text: pa.Scalar, centre: bytes) -> float:
        text_set = hash_shingles(text.as_py(), self.width)
        centre_set = np.frombuffer(centre, np.uint64)
        n_common = len(np.intersect1d(text_set, centre_set, assume_unique=True))
        return n_common / (len(text_set) + len(centre_set) - n_common)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [hash_shingles(text, self.width) for text in texts.to_pylist()]


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(sets)), sizes)[order],
    )
    # Only shingles that occur in at least two texts can contribute to an intersection.
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    n_common = np.zeros((len(sets), len(sets)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        n_common += incidence @ incidence.T
    np.fill_diagonal(n_common, sizes)
    return n_common / (sizes[:, None] + sizes - n_common)
