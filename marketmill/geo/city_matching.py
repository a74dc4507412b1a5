"""Resolve free-text city names to canonical cities with fuzzy matching.

Each value is split at commas, slashes and spaced dashes, since a street or a state may appear
before or after the city. Every part is compared with the most frequent city in its zip prefix,
and with similarly spelt known cities in its state. The closest match is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    levenshtein,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
)

from marketmill.datasets import CUSTOMERS, DELIVERY_ADDRESSES, GEOLOCATION, SELLERS
from marketmill.functions.text import (
    fold_case,
    normalize_spaces,
    strip_accents,
    title_case,
)
from marketmill.marketplace import Marketplace
from marketmill.operators.dedup import keep_first
from marketmill.operators.fuzzy import find_fuzzy_candidates
from marketmill.operators.joins import lookup_join
from marketmill.operators.unions import union_all
from marketmill.workspace import materialize

# A zip prefix's top city with at least this many occurrences is a known city, never a misspelling.
MIN_CITY_OCCURRENCES = 3
# Fuzzy match thresholds: letters per allowed typo, and maximum edit distance. A transposition is
# one typo but two edits. The thresholds are looser when the zip prefix also matches the city.
LETTERS_PER_SLIP, MAX_EDITS = 5, 3
LETTERS_PER_SLIP_IN_ZIP, MAX_EDITS_IN_ZIP = 3, 6

_ADDRESS_DATASETS = {
    "customer": CUSTOMERS,
    "seller": SELLERS,
    "geolocation": GEOLOCATION,
}
_ADDRESS_COLUMNS = ["zip_code_prefix", "raw_state", "raw_city"]
_CITY_KEY = ["state", "name"]
_PART_SEPARATOR_PATTERN = r"[,/]|\s-\s"
_ANY_STATE = ""


def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each raw zip, state and city to a canonical `city` and `state`.

    Covers customers, sellers and geolocation points. `mentions` counts the rows with those raw
    values, and `match_kind` describes the differences ignored: exact (only case and spacing),
    spelling (accents or punctuation), address (surrounding text) or typo. A name that matches no
    known city is unconfirmed, and a value that contains no name is unresolved.
    """
    return match_cities(_union_addresses(Marketplace(spark, data_dir)))


def delivery_address_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical `city` and `state`, and the `match_kind`, of each delivery address.

    Reference cities come from the other tables, so a common customer typo never becomes one.
    """
    marketplace = Marketplace(spark, data_dir)
    addresses = marketplace.raw(DELIVERY_ADDRESSES)
    addresses = addresses.select("address_id", *_address_columns("address")).toDF(
        "address_id", *_ADDRESS_COLUMNS
    )
    matches = match_cities(addresses, _union_addresses(marketplace))
    keyed_dfs = (
        df.withColumn("address", struct(*_ADDRESS_COLUMNS))
        for df in (addresses, matches)
    )
    resolved = lookup_join(*keyed_dfs, "address", "left").select(
        "address_id", "city", "state", "match_kind"
    )
    return resolved.fillna({"match_kind": "unresolved"})


def match_cities(
    addresses: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Build the canonical city lookup for rows of zip_code_prefix, raw_state and raw_city.

    Known cities come from the addresses in `reference_df` if given, otherwise from `addresses`.
    """
    parts = materialize(_split_address_parts(addresses))
    reference_parts = (
        parts
        if reference_df is None
        else materialize(_split_address_parts(reference_df))
    ).filter("name != ''")
    top_cities = materialize(_get_top_city_by_zip(reference_parts))
    state = coalesce("state", "leader_state", lit(_ANY_STATE))
    parts = lookup_join(parts, top_cities, "zip_code_prefix", "left").withColumn(
        "state", state
    )
    resolved = materialize(_select_best_matches(materialize(parts), top_cities))

    unconfirmed = resolved.filter("NOT is_known AND name != ''").select(
        *reference_parts.columns
    )
    canonical_names = _get_most_frequent(
        reference_parts.unionByName(unconfirmed), _CITY_KEY, ["written"]
    )
    canonical_names = canonical_names.select(*_CITY_KEY, col("written").alias("city"))
    match_kind = (
        when(col("city").isNull(), "unresolved")
        .when(~col("is_known"), "unconfirmed")
        .when(col("slips") > 0, "typo")
        .when(col("has_other_text"), "address")
        .when(col("written") != col("city"), "spelling")
        .otherwise("exact")
    )
    return lookup_join(resolved, canonical_names, _CITY_KEY, "left").select(
        "address.*",
        "city",
        nullif("state", lit(_ANY_STATE)).alias("state"),
        match_kind.alias("match_kind"),
        "mentions",
    )


def _address_columns(prefix: str) -> list[str]:
    return [f"{prefix}_zip_code_prefix", f"{prefix}_state", f"{prefix}_city"]


def _union_addresses(marketplace: Marketplace) -> DataFrame:
    return union_all(
        marketplace.raw(dataset)
        .select(*_address_columns(prefix))
        .toDF(*_ADDRESS_COLUMNS)
        for prefix, dataset in _ADDRESS_DATASETS.items()
    )


def _split_address_parts(addresses: DataFrame) -> DataFrame:
    """Split each distinct `address` into parts, title-cased as `written` and normalised as `name`.

    A part with no letters gets an empty `name`.
    """
    address_counts = (
        addresses.dropna(subset="raw_city").groupBy(*_ADDRESS_COLUMNS).count()
    )
    parts = address_counts.select(
        struct(*_ADDRESS_COLUMNS).alias("address"),
        "zip_code_prefix",
        nullif(upper(trim("raw_state")), lit("")).alias("state"),
        col("count").alias("mentions"),
        col("raw_city").rlike(_PART_SEPARATOR_PATTERN).alias("has_other_text"),
        posexplode(split("raw_city", _PART_SEPARATOR_PATTERN)).alias(
            "position", "written"
        ),
    )
    parts = parts.withColumn("written", title_case(normalize_spaces("written")))
    unaccented = strip_accents(fold_case(col("written")))
    name = trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
    return parts.withColumn(
        "name", when(col("written").rlike(r"\p{L}"), name).otherwise("")
    )


def _get_top_city_by_zip(parts: DataFrame) -> DataFrame:
    """Return the most frequent city for each zip prefix."""
    first_parts = parts.filter("position = 0").dropna(
        subset=["zip_code_prefix", "state"]
    )
    top_cities = _get_most_frequent(first_parts, ["zip_code_prefix"], _CITY_KEY)
    return top_cities.withColumnsRenamed(
        {name: f"leader_{name}" for name in [*_CITY_KEY, "mentions"]}
    )


def _select_best_matches(parts: DataFrame, top_cities: DataFrame) -> DataFrame:
    """Select each address's best match, or its first part that is not a state code or street."""
    name = col("name")
    fallback_rank = struct(
        name == "", length(name) <= 2, name.rlike(r"\p{N}"), "position"
    )
    fallbacks = parts.withColumns({"doubt": fallback_rank, "is_known": lit(False)})
    candidates = _find_candidate_matches(parts, top_cities).unionByName(
        fallbacks, allowMissingColumns=True
    )
    sort_key = struct(~col("is_known"), "distance", "doubt", *_CITY_KEY)
    return keep_first(candidates, ["address"], sort_key)


def _find_candidate_matches(parts: DataFrame, top_cities: DataFrame) -> DataFrame:
    """Pair each address part with every known city it may match, using that state and name."""
    is_known_city = col("leader_mentions") >= MIN_CITY_OCCURRENCES
    top_city = struct(
        col("leader_state").alias("state"), col("leader_name").alias("name")
    )
    known_cities = top_cities.filter(is_known_city).groupBy(top_city.alias("place"))
    known_cities = known_cities.agg(F.sum("leader_mentions").alias("renown"))
    by_zip = parts.filter(is_known_city).withColumn("place", top_city)
    by_name = lookup_join(parts, _fuzzy_match_names(parts, known_cities), _CITY_KEY)
    candidates = by_zip.unionByName(by_name, allowMissingColumns=True)

    name = col("name")
    known_name = col("place.name")
    is_zip_match = isnull("renown")
    has_trailing_text = is_zip_match & name.startswith(concat(known_name, lit(" ")))
    typo_count = when(has_trailing_text, 0).when(
        _extract_digits(name) == _extract_digits(known_name),
        _edit_distance(name, known_name),
    )
    max_typos = length(known_name) / when(
        is_zip_match, LETTERS_PER_SLIP_IN_ZIP
    ).otherwise(LETTERS_PER_SLIP)
    matches = candidates.withColumn("slips", typo_count).filter(
        col("slips").between(0, max_typos)
    )
    return matches.withColumns(
        {
            "state": col("place.state"),
            "name": known_name,
            "is_known": lit(True),
            "has_other_text": col("has_other_text") | has_trailing_text,
            "distance": struct(
                name != known_name, ~is_zip_match, "slips", -col("renown"), "position"
            ),
        }
    )


def _fuzzy_match_names(parts: DataFrame, known_cities: DataFrame) -> DataFrame:
    """Match each distinct state and name to the known cities within `MAX_EDITS` edits."""
    input_names = parts.select("state", col("name").alias("text")).distinct()
    known_names = known_cities.select(
        explode(array("place.state", lit(_ANY_STATE))).alias("state"),
        col("place.name").alias("known_text"),
        *known_cities.columns,
    )
    candidates = find_fuzzy_candidates(input_names, known_names, ["state"], MAX_EDITS)
    candidates = candidates.filter(levenshtein("text", "known_text", MAX_EDITS) >= 0)
    return candidates.join(known_names, ["state", "known_text"]).select(
        "state", col("text").alias("name"), *known_cities.columns
    )


def _get_most_frequent(
    df: DataFrame, keys: list[str], value_columns: list[str]
) -> DataFrame:
    totals = df.groupBy(*keys, *value_columns).agg(F.sum("mentions").alias("mentions"))
    return keep_first(totals, keys, struct(-col("mentions"), *value_columns))


def _edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance, counting a lone transposition as 1; -1 above `MAX_EDITS_IN_ZIP`."""
    distance = levenshtein(left, right, MAX_EDITS_IN_ZIP)
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    return (
        when(left == right, 0).when((distance == 2) & is_anagram, 1).otherwise(distance)
    )


def _extract_digits(name: Column) -> Column:
    return regexp_replace(name, r"\P{N}", "")
