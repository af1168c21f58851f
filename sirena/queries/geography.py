"""Geographic aggregations of the final dataset."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import geography, sketches
from sirena.queries import inputs, sql


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by official code at parish, canton and province level."""
    return geography.build_geographic_rollup(
        inputs.final(spark, data_dir), inputs.catalog(spark, data_dir)
    )


GEOGRAPHIC_ROLLUP_SQL = " UNION ALL ".join(
    f"""SELECT '{level}' AS nivel, codigo, nombre, cantidad
        FROM (SELECT {code_expr} AS codigo, count(*) AS cantidad FROM {sql.FINAL} GROUP BY ALL)
        LEFT JOIN (SELECT {code_expr} AS codigo, first({name_col} ORDER BY catalog_year DESC, {name_col}) AS nombre
                   FROM {sql.PARISHES} WHERE {name_col} IS NOT NULL GROUP BY ALL) USING (codigo)"""
    for level, code_expr, name_col in (
        ("parroquia", "parish_code", "parr_norm"),
        ("canton", "parish_code[:4]", "canton_norm"),
        ("provincia", "parish_code[:2]", "prov_norm"),
    )
)


def top_subtypes_per_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent incident subtypes in each canton."""
    return geography.top_subtypes_per_canton(inputs.final(spark, data_dir))


TOP_SUBTYPES_PER_CANTON_SQL = f"""
SELECT provincia, canton,
       CAST(row_number() OVER (PARTITION BY provincia, canton ORDER BY count(*) DESC, subtipo) AS INTEGER) AS posicion,
       subtipo, count(*) AS cantidad,
       CAST(sum(count(*)) OVER (PARTITION BY provincia, canton) AS BIGINT) AS canton_total
FROM {sql.FINAL} WHERE provincia IS NOT NULL AND canton IS NOT NULL AND subtipo IS NOT NULL
GROUP BY provincia, canton, subtipo QUALIFY posicion <= 3
"""


def silent_parishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog parishes with no incidents in a year, which suggests gaps in reporting or coding."""
    return geography.find_parishes_without_incidents(
        inputs.final(spark, data_dir), inputs.catalog(spark, data_dir)
    )


SILENT_PARISHES_SQL = f"""
SELECT catalog_year, parish_code, count(source_year) AS other_years_rows,
       max(source_year) FILTER (source_year < catalog_year) AS last_active_year
FROM (SELECT catalog_year, parish_code FROM {sql.PARISHES} EXCEPT SELECT source_year, parish_code FROM {sql.FINAL})
LEFT JOIN {sql.FINAL} USING (parish_code)
GROUP BY catalog_year, parish_code
"""


def parish_code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each parish's successive codes so that its incidents can be aggregated across years."""
    return geography.build_parish_code_lineage(
        inputs.final(spark, data_dir), inputs.catalog(spark, data_dir)
    )


PARISH_CODE_LINEAGE_SQL = f"""
WITH RECURSIVE entries AS MATERIALIZED {sql.PARISHES},
links AS MATERIALIZED (
    SELECT a.parish_code AS a, b.parish_code AS b
    FROM entries a JOIN entries b
      ON b.catalog_year = a.catalog_year + 1 AND a.prov_norm = b.prov_norm AND a.parr_norm = b.parr_norm
    WHERE NOT EXISTS (FROM entries e WHERE e.parish_code = a.parish_code AND e.catalog_year = b.catalog_year)
      AND NOT EXISTS (FROM entries e WHERE e.parish_code = b.parish_code AND e.catalog_year = a.catalog_year)),
reach AS (
    SELECT parish_code, parish_code AS related FROM entries
    UNION
    SELECT parish_code, CASE WHEN a = related THEN b ELSE a END FROM reach JOIN links ON related IN (a, b))
SELECT parish_code, min(related) AS lineage_code, count(*) AS lineage_size,
       coalesce(max(n) FILTER (related = parish_code), 0) AS cantidad,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS lineage_rows
FROM reach LEFT JOIN (SELECT parish_code AS related, count(*) AS n FROM {sql.FINAL} GROUP BY ALL) USING (related)
GROUP BY parish_code
"""


def approx_frequent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (parish, subtype) pairs that are heavy hitters among all incidents, with approximate counts."""
    return sketches.find_frequent_hotspots(inputs.final(spark, data_dir))


EXACT_PAIR_COUNTS_SQL = f"""
SELECT parish_code, subtipo, count(*) AS cantidad FROM {sql.FINAL} WHERE subtipo IS NOT NULL GROUP BY ALL
"""
