"""Build a graph of candidate PII tokens from a batch of texts.

Nodes are either all words or only candidates: words that are capitalised, contain a digit, follow a
title, or are in an uncased script and follow any cue. This filtering splits the chain into short
segments, and the remaining words contribute only through their neighbours' features.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketmill.llm.pii.patterns import is_card_number
from marketmill.llm.pii.skip_chain import TokenGraph
from marketmill.llm.workers import split_words

# English, German, French and Spanish cue words that precede or accompany PII.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra",
    "naming": "name named called heiße nom m'appelle nombre llamo",
    "greeting": "dear hello hi regards sincerely hallo liebe lieber bonjour hola estimado estimada",
    "role": "patient customer tenant employee applicant signed kunde client cliente paciente",
    "residence": "address lives resides wohnt anschrift adresse habite dirección vive",
    "street": "street road avenue lane drive boulevard straße platz rue calle avenida",
    "phone": "phone telephone tel mobile fax call telefon téléphone teléfono móvil",
    "birth": "born birth birthday dob geboren geburtsdatum née naissance nacido nacimiento",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "document": "ssn passport iban account insurance ausweis konto passeport pasaporte dni",
}
# Shape patterns for words that contain a digit. The first match takes precedence.
_NUMBER_PATTERNS = (
    r"\d{1,2}",
    r"\d{3}",
    r"(?:19|20)\d\d",
    r"\d{4}",
    r"\d{5}",
    r"\d{6,12}",
    r"\d+",
    r"\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d\d-\d\d",
    r"\d{3}-\d\d-\d{4}",
    r"(?:\d{2,4}[.-])?\d{3}[.-]\d{4}",
    r"[A-Z]{1,3}\d{6,}[A-Z]?|\d{7,}[A-Z]",
    r".*",
)
_NUMBER = re.compile(
    "|".join(f"({pattern})" for pattern in _NUMBER_PATTERNS), re.DOTALL
)
# IDs of the other word shapes. IDs for the number patterns continue after `_CARD`.
_OTHER, _LOWER, _UNCASED, _TITLE, _UPPER, _INITIAL, _DIAL_CODE, _CARD = range(8)
_TRAILING_PUNCTUATION_IDS = {"": 0, ".": 1, ",": 2, ":": 3, ")": 4}
_WORD_TO_CUE = {
    word: cue for cue, words in enumerate(CUES.values(), 1) for word in words.split()
}

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Combining marks (accents, vowel signs) are not letters, but belong to the preceding letter.
_COMBINING_MARKS = "".join(
    char for char in map(chr, range(0x1F000)) if unicodedata.category(char)[0] == "M"
)
WORD_CORE = re.compile(rf"[^\W_](?:.*[^\W_])?[{_COMBINING_MARKS}]*", re.DOTALL)
_DIGIT = re.compile(r"\d")
_IGNORED_IN_KEY = re.compile(r"['’]s$|[\W_]")

# Most features are a property of the word at a given offset. Each has _VALUES_PER_FEATURE weights.
_FEATURE_OFFSETS = {"cue": range(3), "shape": range(-2, 3), "ending": range(-1, 1)}
_VALUES_PER_FEATURE = 128
N_FEATURES = (sum(map(len, _FEATURE_OFFSETS.values())) + 2) * _VALUES_PER_FEATURE
_MAX_CUE_DISTANCE = 4


class GraphNodes(NamedTuple):
    """A token graph, with each node's text index and word position within that text."""

    graph: TokenGraph
    texts: np.ndarray
    places: np.ndarray


def build_graph(texts: pa.Array, every_word: bool) -> GraphNodes:
    """Build the token graph for a batch of texts.

    Chain edges connect adjacent nodes and have two types: with or without punctuation in between.
    The period after an initial does not count as punctuation. Skip edges connect mentions of the
    same word within a text and also have two types: with or without a preceding cue.
    """
    words = _WordFeatures(texts, every_word)
    text_indices = words.owners[words.nodes]
    cue_features = _compute_cue_features(words)
    first_mention, is_common = words.mentions()
    context = (
        words.nearby(name, offset)
        for name, offsets in _FEATURE_OFFSETS.items()
        for offset in offsets
    )
    features = np.stack([*context, cue_features, is_common])
    features += _VALUES_PER_FEATURE * np.arange(len(features))[:, None]

    left = np.flatnonzero((np.diff(words.nodes) == 1) & (np.diff(text_indices) == 0))
    chain = np.stack([left, left + 1])
    punct_ids = words.nearby("ending", 0)[left]
    is_initial = (words.nearby("shape", 0)[left] == _INITIAL) & (
        punct_ids == _TRAILING_PUNCTUATION_IDS["."]
    )
    no_punct = (punct_ids == 0) | is_initial
    skips = _build_skip_edges(first_mention, cue_features > 0)
    has_cue = cue_features[skips[0]] > 0
    edges = [
        chain[:, no_punct],
        chain[:, ~no_punct],
        skips[:, has_cue],
        skips[:, ~has_cue],
    ]
    positions = words.nodes - np.searchsorted(words.owners, text_indices)
    return GraphNodes(TokenGraph(features, edges), text_indices, positions)


def find_lowercase_mentions(words: list[str], positions: list[int]) -> list[int]:
    """Locate lowercase or uncased mentions of the words at `positions`, excluding initials."""
    features = (_extract_word_features(words[pos]) for pos in positions)
    keys = {key for shape, _, _, key in features if shape != _INITIAL}
    return [
        pos
        for pos, (shape, _, _, key) in enumerate(map(_extract_word_features, words))
        if key in keys and shape in (_LOWER, _UNCASED)
    ]


class _WordFeatures:
    """Features of all words in a batch of texts, in order, computed once per distinct word."""

    def __init__(self, texts: pa.Array, every_word: bool):
        words, self.owners = split_words(texts)
        features = np.array(
            [_extract_word_features(word) for word in words.dictionary.to_pylist()],
            np.int64,
        )
        self._properties = dict(
            zip(("shape", "cue", "ending", "key"), features.reshape(-1, 4).T)
        )
        self._types = words.indices.to_numpy()
        self._shapes = self._properties["shape"][self._types]
        is_candidate = every_word or (self._shapes >= _TITLE) | self._follows_cue()
        self.nodes = np.flatnonzero(is_candidate & (self._shapes != _OTHER))

    def _follows_cue(self) -> np.ndarray:
        """Flag uncased words in the window after a cue, and any word directly after a title."""
        cues = np.flatnonzero((self._properties["cue"] > 0)[self._types])
        mask = np.zeros(len(self._types), bool)
        for offset in range(1, _MAX_CUE_DISTANCE + 1):
            cues = cues[cues + offset < len(mask)]
            is_title = self._properties["cue"][self._types[cues]] == _WORD_TO_CUE["dr"]
            is_candidate = (self._shapes[cues + offset] == _UNCASED) | (
                is_title & (offset == 1)
            )
            mask[cues + offset] |= is_candidate & (
                self.owners[cues + offset] == self.owners[cues]
            )
        return mask

    def nearby(self, name: str, offset: int) -> np.ndarray:
        """Return property `name` of the word at `offset` from each node, or 0 outside its text."""
        pos = np.clip(self.nodes + offset, 0, len(self._types) - 1)
        within_text = (pos == self.nodes + offset) & (
            self.owners[pos] == self.owners[self.nodes]
        )
        return self._properties[name][self._types[pos]] * within_text

    def mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first mention in its text, and if it also occurs there lowercased."""
        keys = self._properties["key"][self._types] + self.owners
        node_keys = pa.array(keys[self.nodes])
        first_mention = pc.index_in(node_keys, node_keys).to_numpy()
        lowercase_matches = pc.index_in(
            keys[self._shapes == _LOWER], node_keys
        ).drop_null()
        is_common = np.isin(first_mention, lowercase_matches.to_numpy())
        return first_mention, is_common & (self._shapes[self.nodes] != _LOWER)


def _compute_cue_features(words: _WordFeatures) -> np.ndarray:
    """Encode each node's nearest preceding cue, or 0 if there is none within the window.

    The value also encodes the number of intervening words that are neither capitalised nor
    numeric, and whether a period separates the cue from the node.
    """
    features = n_plain_words = has_period = np.zeros(len(words.nodes), np.int64)
    for offset in range(-1, -_MAX_CUE_DISTANCE - 1, -1):
        cue = words.nearby("cue", offset)
        has_period = has_period | (
            words.nearby("ending", offset) == _TRAILING_PUNCTUATION_IDS["."]
        )
        code = (cue * _MAX_CUE_DISTANCE + n_plain_words) * 2 + has_period
        features = np.where((features == 0) & (cue > 0), code, features)
        n_plain_words = n_plain_words + (words.nearby("shape", offset) < _TITLE)
    return features


def _build_skip_edges(word_ids: np.ndarray, has_cue: np.ndarray) -> np.ndarray:
    """Connect all mentions of a word to a hub: its first mention after a cue, or else its first.

    This star topology needs one edge per mention and keeps any two mentions within two hops.
    """
    order = np.argsort(2 * word_ids.astype(np.int64) + ~has_cue, kind="stable")
    is_hub = np.diff(word_ids[order], prepend=-1) != 0
    hubs = order[is_hub][np.cumsum(is_hub) - 1]
    return np.stack([hubs, order])[:, ~is_hub]


@lru_cache(maxsize=1 << 16)
def _extract_word_features(word: str) -> tuple[int, int, int, int]:
    """Return a word's shape ID, cue ID, trailing punctuation ID and hash key.

    The key ignores case, accents and punctuation.
    """
    match = WORD_CORE.search(word)
    if not match:
        return _OTHER, 0, len(_TRAILING_PUNCTUATION_IDS), 0
    core = match[0]
    if core.isdecimal() and word.startswith("+"):
        shape = _DIAL_CODE
    elif core.isdecimal() and is_card_number(core):
        shape = _CARD
    elif _DIGIT.search(core):
        shape = _CARD + _NUMBER.fullmatch(core).lastindex
    elif core[0].isupper():
        shape = _INITIAL if len(core) == 1 else _UPPER if core.isupper() else _TITLE
    else:
        shape = _LOWER if core[0].title() != core[0] else _UNCASED
    key = _IGNORED_IN_KEY.sub("", unicodedata.normalize("NFKD", core.casefold()))
    punct_id = _TRAILING_PUNCTUATION_IDS.get(
        word[match.end() :], len(_TRAILING_PUNCTUATION_IDS)
    )
    return (
        shape,
        _WORD_TO_CUE.get(core.lower(), 0),
        punct_id,
        xxhash.xxh3_64_intdigest(key) >> 2,
    )
