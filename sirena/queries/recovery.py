"""Queries that diagnose and repair failed or suspect catalog matches."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import recovery, variants
from sirena.operators.matching import georeference
from sirena.queries import inputs, sql


def recover_codes_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover official codes for unmatched incidents from their province, canton and parish names."""
    catalog = inputs.catalog(spark, data_dir)
    recovered = recovery.recover_codes_by_name(
        georeference(inputs.raw(spark, data_dir), catalog), catalog
    )
    return recovered.select(
        "row_id",
        "source_year",
        "cod_parroquia",
        "candidates",
        "outcome",
        "recovered_code",
    )


RECOVER_CODES_BY_NAME_SQL = f"""
SELECT row_id, source_year, cod_parroquia, count(DISTINCT parish_code) AS candidates,
       CASE candidates WHEN 0 THEN 'not_found' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome,
       CASE WHEN candidates = 1 THEN min(parish_code) END AS recovered_code
FROM {sql.GEOREFERENCED} i
LEFT JOIN {sql.PARISHES} ON catalog_year = source_year AND prov_norm = nullif(provincia, '')
                        AND canton_norm = nullif(canton, '') AND parr_norm = nullif(parroquia, '')
WHERE i.dpa_parroq IS NULL GROUP BY row_id, source_year, cod_parroquia
"""


def resolve_parish_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve parish codes for unmatched incidents by place name, falling back to other catalog editions."""
    catalog = inputs.catalog(spark, data_dir)
    resolved = recovery.resolve_codes(
        georeference(inputs.raw(spark, data_dir), catalog), catalog
    )
    return resolved.select(
        "row_id", "source_year", "cod_parroquia", "resolved_code", "method"
    )


RESOLVE_PARISH_CODES_SQL = f"""
SELECT row_id, i.source_year, i.cod_parroquia, coalesce(recovered_code, min(parish_code)) AS resolved_code,
       CASE WHEN recovered_code IS NOT NULL THEN 'by_name' WHEN resolved_code IS NULL THEN 'unresolved'
            ELSE 'other_edition' END AS method
FROM ({RECOVER_CODES_BY_NAME_SQL}) JOIN {sql.GEOREFERENCED} i USING (row_id)
LEFT JOIN {sql.PARISHES} ON parish_code = i.cod_parroquia AND prov_norm = provincia AND parr_norm = parroquia
GROUP BY row_id, i.source_year, i.cod_parroquia, recovered_code
"""


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog parish by edit distance for each unmatched, possibly misspelled parish name."""
    return recovery.suggest_catalog_matches(
        inputs.raw(spark, data_dir), inputs.catalog(spark, data_dir)
    )


SUGGEST_CATALOG_MATCHES_SQL = f"""
SELECT i.*, parish_code AS suggested_code, parr_norm AS suggested_name,
       CAST(levenshtein(parroquia, parr_norm) AS INTEGER) AS distance
FROM (SELECT source_year, provincia, parroquia, count(*) AS cantidad
      FROM {sql.GEOREFERENCED} WHERE dpa_parroq IS NULL AND parroquia <> '' GROUP BY ALL) i
LEFT JOIN {sql.PARISHES}
       ON catalog_year = source_year AND prov_norm = provincia AND levenshtein(parroquia, parr_norm) <= 3
QUALIFY row_number() OVER (PARTITION BY source_year, provincia, parroquia ORDER BY distance, parish_code, parr_norm) = 1
"""


def rematch_nearest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unmatched codes as outdated, not yet listed or never listed, by the nearest edition containing them."""
    return recovery.rematch_nearest_catalog(
        inputs.raw(spark, data_dir), inputs.catalog(spark, data_dir)
    )


REMATCH_NEAREST_CATALOG_SQL = f"""
SELECT i.*, catalog_year AS nearest_year,
       CASE WHEN catalog_year < source_year THEN 'outdated' WHEN catalog_year > source_year THEN 'not_yet_listed'
            ELSE 'never_listed' END AS verdict
FROM (SELECT source_year, cod_parroquia, count(*) AS cantidad
      FROM {sql.GEOREFERENCED} WHERE dpa_parroq IS NULL AND cod_parroquia IS NOT NULL GROUP BY ALL) i
LEFT JOIN {sql.PARISHES} ON parish_code = cod_parroquia
QUALIFY row_number() OVER (
    PARTITION BY source_year, cod_parroquia ORDER BY abs(catalog_year - source_year), catalog_year) = 1
"""


def name_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched incidents whose place names conflict with the catalog entry for their code."""
    return recovery.find_name_code_conflicts(
        inputs.raw(spark, data_dir), inputs.catalog(spark, data_dir)
    )


NAME_CODE_CONFLICTS_SQL = f"""
SELECT source_year, i.dpa_parroq, provincia, canton, parroquia,
       CASE WHEN bool_and(nullif(provincia, '') <> nullif(prov_norm, '')) THEN 'provincia'
            WHEN bool_and(nullif(canton, '') <> nullif(canton_norm, '')) THEN 'canton'
            WHEN bool_and(nullif(parroquia, '') <> nullif(parr_norm, '')) THEN 'parroquia' END AS conflict_level,
       count(DISTINCT row_id) AS cantidad
FROM {sql.GEOREFERENCED} i JOIN {sql.PARISHES} ON catalog_year = source_year AND parish_code = i.dpa_parroq
GROUP BY source_year, i.dpa_parroq, provincia, canton, parroquia HAVING conflict_level IS NOT NULL
"""


def cluster_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parish name variants transitively by edit distance, using the most frequent spelling as canonical."""
    return variants.cluster_name_variants(
        variants.count_named_places(inputs.raw(spark, data_dir))
    )


CLUSTER_NAME_VARIANTS_SQL = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT provincia, canton, parroquia, count(*) AS cantidad FROM {sql.CLEANED}
    WHERE provincia <> '' AND canton <> '' AND parroquia <> '' GROUP BY ALL),
reach AS (
    SELECT *, parroquia AS variant, cantidad AS variant_rows FROM places
    UNION
    SELECT r.provincia, r.canton, r.parroquia, r.cantidad, p.parroquia, p.cantidad
    FROM reach r JOIN places p USING (provincia, canton) WHERE levenshtein(r.variant, p.parroquia) = 1)
SELECT provincia, canton, parroquia, cantidad, first(variant ORDER BY variant_rows DESC, variant) AS canonical_name,
       count(*) AS group_variants, CAST(sum(variant_rows) AS BIGINT) AS group_rows
FROM reach GROUP BY ALL
"""


def recover_dropped_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover incidents dropped for an invalid province by looking up their parish code in the catalog."""
    return recovery.recover_dropped_provinces(
        inputs.raw(spark, data_dir), inputs.catalog(spark, data_dir)
    )


RECOVER_DROPPED_PROVINCES_SQL = f"""
WITH dropped AS (
    SELECT row_id, source_year, {sql.padded_code("cod_parroquia")} AS code, {sql.join_key("code")} AS key,
           nullif({sql.normalized("canton")}, '') AS canton, nullif({sql.normalized("parroquia")}, '') AS parroquia
    FROM incidents_raw WHERE row_id NOT IN (SELECT row_id FROM {sql.CLEANED})),
entries AS (
    SELECT *, CASE WHEN prov_norm NOT IN ('', '0', 'zona no delimitada') THEN prov_norm END AS candidate
    FROM {sql.CATALOG})
SELECT row_id, source_year, key AS cod_parroquia,
       CASE count(DISTINCT candidate) WHEN 0 THEN 'not_found' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome,
       CASE WHEN outcome = 'recovered' THEN min(candidate) END AS recovered_provincia,
       coalesce(bool_or(canton = canton_norm AND parroquia = parr_norm), false) AS names_agree
FROM dropped LEFT JOIN entries ON catalog_year = source_year AND parish_code = key
GROUP BY row_id, source_year, key
"""
