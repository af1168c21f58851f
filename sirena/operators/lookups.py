"""Place lookups in the raw incidents and the catalog, for investigating match failures.

``searches`` have a ``search_id``, the three place names as typed, and ``fragments`` of the parish name.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    transform,
    upper,
    when,
)

from sirena.functions.text import contains_all, contains_in_order, normalize_name
from sirena.operators.similarity import find_fragment_candidates
from sirena.operators.skew import with_group_stats
from sirena.operators.summaries import value_counts
from sirena.schema import NORM_PLACE_FIELDS, PLACE_FIELDS
from sirena.storage import checkpoint

SEARCH_SCHEMA = "search_id bigint, provincia string, canton string, parroquia string, fragments array<string>"

_MATCH_COLUMNS = ("search_id", *PLACE_FIELDS, "cod_parroquia")


def count_reported_places(raw: DataFrame) -> DataFrame:
    """Count rows per reported combination of names and code, so searches need not scan every incident."""
    return value_counts(raw, *PLACE_FIELDS, "cod_parroquia")


def lookup_exact(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the reported places whose three names equal a search's, ignoring case but not accents or whitespace."""
    join_keys = {f"upper_{name}": upper(name) for name in PLACE_FIELDS}
    search_terms = searches.withColumns(join_keys).select("search_id", *join_keys)
    return (
        places.withColumns(join_keys)
        .join(search_terms, list(join_keys))
        .select(*_MATCH_COLUMNS, "cantidad")
    )


def lookup_fragments(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the reported places whose parish name contains all of a search's fragments, ignoring case."""
    fragments = transform(array_compact("fragments"), lambda fragment: upper(fragment))
    search_terms = searches.select("search_id", fragments.alias("fragments"))
    uppercased = checkpoint(places.withColumn("name", upper("parroquia")))
    candidates = find_fragment_candidates(uppercased, "name", search_terms, "fragments")
    return candidates.filter(contains_all(col("name"), col("fragments"))).select(
        *_MATCH_COLUMNS, "cantidad"
    )


def lookup_with_fallback(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's ``exact`` matches, falling back to ``loose`` matches, then to one row of tier ``none``."""
    places = checkpoint(places)
    exact = lookup_exact(places, searches)
    loose = lookup_fragments(places, searches.join(exact, "search_id", "left_anti"))
    matches = exact.withColumn("tier", lit("exact")).union(
        loose.withColumn("tier", lit("loose"))
    )
    results = searches.select("search_id").join(matches, "search_id", "left")
    return results.fillna({"tier": "none", "cantidad": 0}).select(
        *_MATCH_COLUMNS, "tier", "cantidad"
    )


def lookup_patterns(
    df: DataFrame, column: str, patterns: Sequence[str], normalized: bool = False
) -> DataFrame:
    """Return the rows where ``column`` matches every regular expression, ignoring case. Nulls never match.

    With ``normalized``, accents and extra whitespace are removed from the value before matching.
    """
    text = normalize_name(column) if normalized else col(column)
    return df.filter(
        reduce(
            and_,
            (text.rlike(f"(?iu){pattern}") for pattern in patterns),
            col(column).isNotNull(),
        )
    )


def search_catalog(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the parishes with an ``equal`` normalized name per search and edition, falling back to ``similar`` ones.

    A name is similar if it contains the search's normalized fragments in order.
    """
    columns = ["catalog_year", "parish_code", *NORM_PLACE_FIELDS]
    entries = checkpoint(catalog.select(columns).distinct())
    exact = entries.join(
        searches.select("search_id", normalize_name("parroquia").alias("parr_norm")),
        "parr_norm",
    )
    fragments = transform(
        array_compact("fragments"), lambda fragment: normalize_name(fragment)
    )
    search_terms = searches.select("search_id", fragments.alias("fragments"))
    similar = find_fragment_candidates(
        entries, "parr_norm", search_terms, "fragments"
    ).filter(contains_in_order(col("parr_norm"), col("fragments")))
    matches = exact.select("search_id", *columns, lit("equal").alias("tier")).union(
        similar.select("search_id", *columns, lit("similar").alias("tier"))
    )
    has_exact_match = bool_or(col("tier") == "equal").over(
        Window.partitionBy("search_id", "catalog_year")
    )
    return (
        matches.withColumn("kept", has_exact_match == (col("tier") == "equal"))
        .filter("kept")
        .drop("kept")
    )


def search_catalog_patterns(catalog: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return each catalog row once per regular expression that matches its normalized parish name, ignoring case.

    ``pattern_id`` is the pattern's 1-based index, and ``year_hits`` is its match count in the row's edition.
    """
    matched_ids = [
        when(col("parr_norm").rlike(f"(?iu){pattern}"), index)
        for index, pattern in enumerate(patterns, 1)
    ]
    pattern_id = explode(array_compact(array(*matched_ids).cast("array<int>"))).alias(
        "pattern_id"
    )
    matches = catalog.select(
        pattern_id,
        "catalog_year",
        "dpa_despro",
        "dpa_descan",
        "dpa_despar",
        "dpa_parroq",
    )
    return with_group_stats(
        matches,
        ["pattern_id", "catalog_year"],
        {"year_hits": count("*")},
        spread_by="dpa_parroq",
    )
