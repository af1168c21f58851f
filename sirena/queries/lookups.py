"""Ad hoc place lookups in the raw incidents and the parish catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import lookups
from sirena.queries import inputs, sql
from sirena.sources.tables import read_table
from sirena.storage import checkpoint


def _load_places_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return lookups.count_reported_places(inputs.raw(spark, data_dir)), read_table(
        spark, data_dir, "place_searches"
    )


def lookup_place_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw incidents whose place names equal each search's, ignoring case, by place and parish code."""
    return lookups.lookup_exact(*_load_places_and_searches(spark, data_dir))


LOOKUP_PLACE_EXACT_SQL = """
SELECT search_id, i.provincia, i.canton, i.parroquia, cod_parroquia, count(*) AS cantidad
FROM incidents_raw i JOIN place_searches s
  ON upper(i.provincia) = upper(s.provincia) AND upper(i.canton) = upper(s.canton)
 AND upper(i.parroquia) = upper(s.parroquia)
GROUP BY ALL
"""


def lookup_place_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, count raw incidents whose parish name contains all of the search's substrings."""
    return lookups.lookup_fragments(*_load_places_and_searches(spark, data_dir))


LOOKUP_PLACE_FRAGMENTS_SQL = """
SELECT search_id, i.provincia, i.canton, i.parroquia, cod_parroquia, count(*) AS cantidad
FROM incidents_raw i JOIN place_searches
  ON list_bool_and(list_transform(fragments, lambda f: contains(upper(i.parroquia), upper(f))))
GROUP BY ALL
"""


def lookup_place_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's exact matches, falling back to substring matches, then to a row with tier 'none'."""
    return lookups.lookup_with_fallback(*_load_places_and_searches(spark, data_dir))


LOOKUP_PLACE_WITH_FALLBACK_SQL = f"""
WITH exact_hits AS ({LOOKUP_PLACE_EXACT_SQL}), loose_hits AS ({LOOKUP_PLACE_FRAGMENTS_SQL})
SELECT search_id, h.provincia, h.canton, h.parroquia, cod_parroquia, coalesce(tier, 'none') AS tier,
       coalesce(cantidad, 0) AS cantidad
FROM place_searches LEFT JOIN (
    SELECT *, 'exact' AS tier FROM exact_hits
    UNION ALL
    SELECT *, 'loose' FROM loose_hits WHERE search_id NOT IN (SELECT search_id FROM exact_hits)) h USING (search_id)
"""


def lookup_place_patterns(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (r"[^a-z ]",),
    normalized: bool = True,
) -> DataFrame:
    """Return the reported places whose parish name matches all of the given regular expressions.

    The default pattern finds names that still contain digits or punctuation after normalization.
    """
    places = checkpoint(lookups.count_reported_places(inputs.raw(spark, data_dir)))
    return lookups.lookup_patterns(places, "parroquia", patterns, normalized)


LOOKUP_PLACE_PATTERNS_SQL = f"""
SELECT provincia, canton, parroquia, cod_parroquia, count(*) AS cantidad
FROM incidents_raw WHERE regexp_matches({sql.normalized("parroquia")}, '[^a-z ]') GROUP BY ALL
"""


def search_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each catalog edition by normalized parish name, falling back to ordered substring matching."""
    return lookups.search_catalog(
        inputs.catalog(spark, data_dir), read_table(spark, data_dir, "place_searches")
    )


SEARCH_CATALOG_NAMES_SQL = f"""
WITH searches AS (
    SELECT search_id, {sql.normalized("parroquia")} AS name,
           list_count(fragments) > 0 AS loose,
           array_to_string(list_transform(fragments, lambda f: regexp_escape({sql.normalized("f")})), '.*') AS pattern
    FROM place_searches)
SELECT DISTINCT search_id, catalog_year, parish_code, prov_norm, canton_norm, parr_norm,
       CASE WHEN parr_norm = name THEN 'equal' ELSE 'similar' END AS tier
FROM searches JOIN {sql.CATALOG} ON parr_norm = name OR (loose AND regexp_matches(parr_norm, pattern))
QUALIFY tier = min(tier) OVER (PARTITION BY search_id, catalog_year)
"""


# Match saints' names with "de", a "puerto" or "villa" prefix, a parenthesized alias, digits, and "Gral." (General).
NAME_PATTERNS = ("san.* de ", "^(puerto|villa) ", r"\(.+\)$", "[0-9]", r"^GRAL\.")


def search_catalog_patterns(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = NAME_PATTERNS
) -> DataFrame:
    """Search the normalized parish names of all catalog editions by regex, to see how a place is listed."""
    return lookups.search_catalog_patterns(inputs.catalog(spark, data_dir), patterns)


SEARCH_CATALOG_PATTERNS_SQL = f"""
SELECT pattern_id, catalog_year, dpa_despro, dpa_descan, dpa_despar, dpa_parroq,
       count(*) OVER (PARTITION BY pattern_id, catalog_year) AS year_hits
FROM {sql.CATALOG}
JOIN (VALUES {", ".join(f"({n}, '{pattern}')" for n, pattern in enumerate(NAME_PATTERNS, 1))}) p(pattern_id, pattern)
  ON regexp_matches(parr_norm, pattern, 'i')
"""
