"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by *binding*: its letter
vectors are rotated by position and multiplied element-wise. A text's profile is the sum (*bundle*)
of its trigram vectors, and a language's prototype is the sum of its document profiles. The
predicted language is the one whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from marketmill.llm.workers import iter_bounded_slices, map_batches, make_sliced_udf

UNDETERMINED = "und"
DIMENSIONS = 2048
# Cosine similarity of unrelated profiles has mean 0 and std dev 1 / sqrt(DIMENSIONS), or 0.022.
MIN_SCORE = 0.1
# Number of distinct trigrams at which the full score threshold applies.
FULL_THRESHOLD_TRIGRAMS = 100

_NGRAM_SIZE = 3
_LETTERS_PER_STEP = 1 << 18
_GRAMS_PER_STEP = 1024
# Normalized profiles are summed in fixed point, so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """The known languages, in alphabetical order, and a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    def closest(self, texts: pa.Array) -> pa.StructArray:
        cosines = (
            _normalize_rows(compute_text_profiles(texts, self.prototypes.shape[1]))
            @ self.prototypes.T
        )
        languages = pa.array(self.languages).take(cosines.argmax(axis=1))
        scores = cosines.max(axis=1).clip(0, 1).round(9)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["language", "score"]
        )

    def could_be_known(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Return whether each text meets the length-adjusted threshold for a known language.

        A short text's score grows with the square root of its distinct trigram count, so the
        threshold scales the same way. It also allows for three standard deviations of noise,
        which means texts of a word or two always pass.
        """
        scores = self.closest(texts).field("score").to_numpy()
        passes = scores >= min_score
        if len(low_indices := np.flatnonzero(~passes)):
            scale = np.sqrt(
                _count_distinct_trigrams(texts.take(low_indices))
                / FULL_THRESHOLD_TRIGRAMS
            )
            margin = 3 / np.sqrt(self.prototypes.shape[1])
            passes[low_indices] = (
                scores[low_indices] >= (min_score + margin) * scale - margin
            )
        return pa.array(passes)


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit prototypes on the full `text` of every document that has a `lang` and contains a letter.

    Rows are weighted equally regardless of text length. Each task emits one partial sum per
    language, and the driver collects one vector per language. `dimensions` must be a multiple of 8.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    partial_sums = map_batches(
        labelled,
        lambda batches: _sum_by_language(batches, dimensions),
        "lang string, dimension bigint, total bigint",
    )
    sums = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = _normalize_rows(sums["total"].to_numpy().reshape(-1, dimensions))
    return LanguageProfiles(sums["lang"].unique().to_pylist(), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score` (cosine similarity, 0 to 1), based only on the full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` has
    no languages. Ties are broken alphabetically. Existing columns with these names are replaced.
    """
    prediction = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if profiles.languages:
        predict_udf = make_sliced_udf(
            docs.sparkSession, profiles.closest, "language string, score double"
        )
        prediction = when(_has_letter(), predict_udf("text")).otherwise(prediction)
    return docs.withColumns(
        {"lang_pred": prediction.language, "score": prediction.score}
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and resembles a known language.

    The threshold is below `min_score` for texts with fewer than `FULL_THRESHOLD_TRIGRAMS` distinct
    trigrams. Only a letter is required if a text is too short to classify or `profiles` has no
    languages.
    """
    if not profiles.languages:
        return docs.filter(_has_letter())
    meets_threshold_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: profiles.could_be_known(texts, min_score),
        "boolean",
    )
    return docs.filter(_has_letter() & meets_threshold_udf("text"))


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Sum each text's trigram vectors, with words lowercased and surrounded by single spaces."""
    char_ids, text_ids, alphabet = _encode_characters(texts)
    sign_bits = np.stack([get_letter_vector(letter, dimensions) for letter in alphabet])
    # A set bit represents -1, so multiplication is an XOR of the packed bytes.
    rotations = [
        np.packbits(np.roll(sign_bits, shift, axis=1), axis=1)
        for shift in range(_NGRAM_SIZE)
    ]
    profiles = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(char_ids) - _NGRAM_SIZE + 1, _LETTERS_PER_STEP):
        chunk = slice(start, start + _LETTERS_PER_STEP + _NGRAM_SIZE - 1)
        _accumulate_trigram_vectors(
            char_ids[chunk], text_ids[chunk], rotations, profiles
        )
    return profiles


def get_letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom bit vector, which is deterministic across machines."""
    digest = hashlib.shake_128(letter.encode()).digest(dimensions // 8)
    return np.unpackbits(np.frombuffer(digest, np.uint8))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return each character's alphabet index and text index, plus the alphabet (space is 0)."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    distinct_chars = map(chr, np.flatnonzero(np.bincount(code_points)))
    alphabet = [
        " ",
        *(char for char in distinct_chars if unicodedata.category(char)[0] in "LM"),
    ]
    char_id_lookup = np.zeros(code_points.max() + 1, np.int32)
    char_id_lookup[list(map(ord, alphabet))] = np.arange(len(alphabet))
    char_ids = char_id_lookup[code_points]
    text_ids = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    keep_mask = np.ones(len(char_ids), bool)
    keep_mask[1:] = (
        (char_ids[1:] > 0) | (char_ids[:-1] > 0) | (text_ids[1:] != text_ids[:-1])
    )
    return char_ids[keep_mask], text_ids[keep_mask], alphabet


def _count_distinct_trigrams(texts: pa.Array) -> np.ndarray:
    """Count the distinct trigrams in each text, capped at `FULL_THRESHOLD_TRIGRAMS`."""
    char_ids, text_ids, _ = _encode_characters(texts)
    counts = []
    for text_chars in np.split(char_ids, np.flatnonzero(np.diff(text_ids)) + 1):
        seen = set()
        for trigram in zip(*(text_chars[offset:] for offset in range(_NGRAM_SIZE))):
            seen.add(trigram)
            if len(seen) == FULL_THRESHOLD_TRIGRAMS:
                break
        counts.append(len(seen))
    return np.array(counts)


def _accumulate_trigram_vectors(
    char_ids: np.ndarray,
    text_ids: np.ndarray,
    rotations: list[np.ndarray],
    profiles: np.ndarray,
) -> None:
    """Encode each distinct trigram once and add it to `profiles` in place, weighted by count."""
    shape = (len(rotations[0]),) * _NGRAM_SIZE
    n_trigrams = len(char_ids) - _NGRAM_SIZE + 1
    within_text = text_ids[:n_trigrams] == text_ids[-n_trigrams:]
    codes = np.ravel_multi_index(
        [char_ids[i : i + n_trigrams] for i in range(_NGRAM_SIZE)], shape
    )
    trigrams = pa.array(codes[within_text]).dictionary_encode()
    profile_view = profiles[text_ids[0] : text_ids[-1] + 1]
    keys = trigrams.indices.to_numpy().astype(np.int64) * len(profile_view)
    keys = np.sort(keys + (text_ids[:n_trigrams][within_text] - text_ids[0]))
    for start in range(0, len(trigrams.dictionary), _GRAMS_PER_STEP):
        trigram_chars = np.unravel_index(
            trigrams.dictionary.slice(start, _GRAMS_PER_STEP).to_numpy(), shape
        )
        vectors = np.bitwise_xor.reduce(
            [rotation[ids] for rotation, ids in zip(rotations[::-1], trigram_chars)]
        )
        low, high = np.searchsorted(
            keys, np.array([start, start + len(vectors)]) * len(profile_view)
        )
        counts = np.bincount(
            keys[low:high] - start * len(profile_view),
            None,
            len(vectors) * len(profile_view),
        )
        counts = counts.reshape(len(vectors), len(profile_view)).T.astype(np.float32)
        negative_counts = counts @ np.unpackbits(vectors, axis=1).astype(np.float32)
        profile_view += counts.sum(axis=1, keepdims=True) - 2 * negative_counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def _sum_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            profiles = _normalize_rows(
                compute_text_profiles(batch["text"][row_slice], dimensions)
            )
            for language, profile in zip(
                batch["lang"][row_slice].to_pylist(), profiles, strict=True
            ):
                totals[language] += np.rint(profile * _FIXED_POINT_SCALE).astype(
                    np.int64
                )
    for language, total in totals.items():
        yield pa.record_batch(
            {
                "lang": [language] * dimensions,
                "dimension": np.arange(dimensions),
                "total": total,
            }
        )
