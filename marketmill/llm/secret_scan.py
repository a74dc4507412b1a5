"""Detect secrets in text and distinguish them from examples by how widely they occur.

A key that appears across many owners and repositories was copied from documentation. One that looks
random and has a single owner is probably live. Only the DataFrame API is used, and candidates
are hashed on extraction, so no plaintext secret is ever shuffled, stored or returned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize


class Detector(NamedTuple):
    """A regex whose `group` captures a candidate secret of at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Always reported, regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Reported only if they look live and are not widely copied.
WIDE_DETECTORS = (
    # Documented access token prefixes for code hosting, chat, payment and cloud services.
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abps]-|[rs]k_live_|sk-|AIza)[\w-]{16,}",
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        1,
        40,
    ),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 6),
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{32})(?=[\w+/-]*[A-Z])(?=[\w+/-]*\d)[\w+/-]+=*",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Substrings that indicate a placeholder value.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|redacted|xxxx|1234567"
)
_MIN_DISTINCT_CHARACTERS = 6
# Random text starts a new word or number every two or three characters; paths and names do not.
_WORD_OR_NUMBER = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
_LONG_VALUE, _MAX_CHARACTERS_PER_WORD = 32, 4


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Scan each full `text` and return one row per candidate secret, with its span and verdict.

    Matches of one kind are leftmost and non-overlapping; offsets are in code points and `end` is
    exclusive. `n_owners` and `n_repositories` are distinct counts per `secret_sha256`.
    The `verdict` is the first that applies:

    - `example`: has at least `min_example_owners` owners and `min_example_repos` repositories.
    - `placeholder`: does not look random.
    - `shared`: has more than one owner, for example after a fork.
    - `live`: has a single owner, in any number of repositories.

    `reported` is true for all base kinds, and for other kinds that are `live` or `shared`.
    A null text has no candidates. Null counts as one owner, or as one repository of its owner.
    Duplicate rows count once, and other columns are ignored. Different texts with the same id are
    distinguished by `version`, the `xxhash64` of the text.
    """
    candidates = materialize(_extract_candidates(docs, repository, owner))
    # Partial aggregation before each shuffle avoids skew, even for a value in a third of all rows.
    secret_repos = candidates.select("secret_sha256", "owner", "repository").distinct()
    repos_per_owner = secret_repos.groupBy("secret_sha256", "owner").count()
    secret_counts = repos_per_owner.groupBy("secret_sha256").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners) & (n_repos >= min_example_repos), "example"
        )
        .when(~col("looks_live"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    spans = candidates.drop("owner", "repository").distinct()
    return lookup_join(spans, secret_counts, "secret_sha256").select(
        *(
            "doc_id",
            "version",
            "kind",
            "start",
            "end",
            "secret_sha256",
            n_owners,
            n_repos,
        ),
        verdict.alias("verdict"),
        (col("kind").isin(*BASE_KINDS) | verdict.isin("live", "shared")).alias(
            "reported"
        ),
    )


def _extract_candidates(
    docs: DataFrame, repository: Column | str, owner: Column | str
) -> DataFrame:
    """Extract hashed candidate secrets with their offsets.

    Spark does not return match offsets, so they are running sums of gap and match lengths.
    """
    texts = docs.select("doc_id", repository, owner, "text", xxhash64("text"))
    texts = texts.toDF("doc_id", "repository", "owner", "text", "version")
    keys = ["doc_id", "repository", "owner", "version", "kind"]
    results = array(
        *(_find_matches(detector) for detector in BASE_DETECTORS + WIDE_DETECTORS)
    )
    hit = col("hit")
    hits = (
        texts.select(*keys[:-1], inline(results))
        .select(*keys, "min_length", posexplode("hits").alias("index", "hit"))
        .filter(hit.value.isNotNull())
        .select(
            *(*keys, "index", hit.gap.alias("gap"), hit.width.alias("width")),
            (length(hit.value) >= col("min_length")).alias("long_enough"),
            sha2(hit.value, 256).alias("secret_sha256"),
            _is_likely_live_secret(hit.value).alias("looks_live"),
        )
        .distinct()
    )
    end = F.sum(col("gap") + col("width")).over(
        Window.partitionBy(*keys).orderBy("index")
    )
    spans = hits.withColumns({"start": end - col("width"), "end": end}).filter(
        "long_enough"
    )
    return spans.drop("index", "gap", "width", "long_enough")


def _find_matches(detector: Detector) -> Column:
    """Return a detector's matches, each with the length of the preceding gap.

    A text with no matches is scanned only once.
    """
    text = col("text")
    pattern = lit(detector.pattern)
    hits = arrays_zip(
        transform(split(text, pattern), length).alias("gap"),
        transform(regexp_extract_all(text, pattern, 0), length).alias("width"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    return struct(
        lit(detector.kind).alias("kind"),
        lit(detector.min_length).alias("min_length"),
        when(text.rlike(detector.pattern), hits).alias("hits"),
    )


def _is_likely_live_secret(value: Column) -> Column:
    has_varied_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    has_mixed_char_classes = value.rlike("[A-Za-z]") & value.rlike("[0-9]|[a-z][A-Z]")
    n_words = regexp_count(value, lit(_WORD_OR_NUMBER))
    is_readable = length(value) >= greatest(
        lit(_LONG_VALUE), _MAX_CHARACTERS_PER_WORD * n_words
    )
    return (
        has_varied_chars
        & has_mixed_char_classes
        & ~is_readable
        & ~value.rlike(_PLACEHOLDER)
    )
