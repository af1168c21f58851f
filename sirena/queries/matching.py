"""Queries that match incidents to the parish catalog and report match coverage."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import coverage, dashboard
from sirena.operators.catalog import filter_edition
from sirena.operators.matching import (
    MATCHED_COLUMNS,
    georeference,
    count_georeferenced,
    is_matched,
)
from sirena.operators.ordering import add_row_number
from sirena.operators.summaries import rollup_counts
from sirena.plans.georeference import georeference_table
from sirena.queries import inputs, sql
from sirena.sources.outputs import OutputFolder


def top_parishes(
    spark: SparkSession, data_dir: str, n: int = dashboard.DEFAULT_PARISHES
) -> DataFrame:
    """Return the top `n` parishes by matched incident count, computed from the raw incidents."""
    incidents = inputs.raw(spark, data_dir).dropna(subset="parroquia")
    matched_counts = count_georeferenced(
        incidents, inputs.catalog(spark, data_dir), "parroquia"
    ).filter(is_matched())
    return dashboard.top_parishes(
        rollup_counts(matched_counts, "parroquia", "provincia"), n
    )


TOP_PARISHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, parroquia, provincia) AS INTEGER) AS posicion,
       parroquia, provincia, parroquia || ' (' || provincia || ')' AS etiqueta, count(*) AS cantidad
FROM {sql.GEOREFERENCED} WHERE dpa_parroq IS NOT NULL AND parroquia IS NOT NULL
GROUP BY parroquia, provincia QUALIFY posicion <= 15
"""


def match_catalog_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cleaned incident to the catalog edition for its source year (the year of its file's folder)."""
    return inputs.georeferenced(spark, data_dir).select(*MATCHED_COLUMNS)


MATCH_CATALOG_BY_YEAR_SQL = f"""
SELECT row_id, source_year, archivo_origen, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo,
       dpa_parroq
FROM {sql.GEOREFERENCED}
"""


def georeference_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_year: int = inputs.FIRST_EDITION,
) -> DataFrame:
    """Clean the incidents, match them against a single catalog edition and report match coverage."""
    raw = inputs.raw(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return georeference_table(
        raw, catalog, catalog_year, OutputFolder.at(spark, output_dir)
    )


GEOREFERENCE_INCIDENTS_SQL = f"""
SELECT row_id, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo,
       provincia AS prov_norm, canton AS canton_norm, parroquia AS parr_norm, dpa_parroq
FROM {sql.georeferenced("incidents_raw", edition="2021")}
"""


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match coverage per file, per year and overall."""
    return coverage.coverage_rollup(
        inputs.raw(spark, data_dir), inputs.catalog(spark, data_dir)
    )


COVERAGE_ROLLUP_SQL = f"""
SELECT ['file', 'year', NULL, 'total'][1 + grouping(r.source_year, r.archivo_origen)] AS nivel,
       coalesce(CAST(r.source_year AS VARCHAR), 'total') AS periodo, coalesce(r.archivo_origen, '') AS archivo_origen,
       count(g.row_id) AS total_registros, count(dpa_parroq) AS georreferenciados,
       total_registros - georreferenciados AS sin_georreferenciar,
       {sql.percentage("georreferenciados", "total_registros")} AS porcentaje_exito,
       {sql.percentage("sin_georreferenciar", "total_registros")} AS porcentaje_sin_codigo
FROM incidents_raw r LEFT JOIN {sql.GEOREFERENCED} g ON r.row_id = g.row_id
GROUP BY ROLLUP (r.source_year, r.archivo_origen)
"""


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each year's raw rows by outcome: dropped for an invalid province, dropped as unmatched, or retained."""
    return coverage.row_loss_funnel(
        inputs.raw(spark, data_dir), inputs.catalog(spark, data_dir)
    )


ROW_LOSS_FUNNEL_SQL = f"""
SELECT r.source_year, count(*) AS raw_rows, count(*) - count(g.row_id) AS dropped_no_province,
       count(g.row_id) AS clean_rows, count(g.row_id) - count(dpa_parroq) AS dropped_unmatched,
       count(dpa_parroq) AS final_rows, count(dpa_parroq) FILTER (g.fecha IS NULL) AS final_without_date,
       count(dpa_parroq) FILTER (g.servicio IS NULL) AS final_without_service
FROM incidents_raw r LEFT JOIN {sql.GEOREFERENCED} g ON r.row_id = g.row_id
GROUP BY r.source_year
"""


def unmatched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned incidents that did not match an official parish code, with the reason."""
    catalog = inputs.catalog(spark, data_dir)
    georeferenced = georeference(inputs.raw(spark, data_dir), catalog)
    return coverage.unmatched_incidents(georeferenced.select(*MATCHED_COLUMNS), catalog)


UNMATCHED_INCIDENTS_SQL = f"""
SELECT row_id, source_year, archivo_origen, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo,
       CASE WHEN cod_parroquia IS NULL THEN 'no_code'
            WHEN source_year NOT IN (SELECT catalog_year FROM parish_catalog) THEN 'no_catalog'
            ELSE 'unknown_code' END AS reason
FROM {sql.GEOREFERENCED} WHERE dpa_parroq IS NULL
"""


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 300 distinct places with unmatched incidents."""
    return coverage.unmatched_places(inputs.georeferenced(spark, data_dir))


UNMATCHED_PLACES_SQL = f"""
SELECT min(row_id) AS first_row_id, provincia, canton, parroquia, count(*) AS cantidad
FROM {sql.GEOREFERENCED} WHERE dpa_parroq IS NULL
GROUP BY ALL ORDER BY first_row_id LIMIT 300
"""


def unmatched_code_counts(
    spark: SparkSession, data_dir: str, catalog_year: int = inputs.FIRST_EDITION
) -> DataFrame:
    """Count incidents per numeric parish code missing from the given catalog edition, numbered in code order."""
    catalog = filter_edition(inputs.catalog(spark, data_dir), catalog_year)
    return add_row_number(
        coverage.unknown_code_counts(inputs.raw(spark, data_dir), catalog), ["codigo"]
    )


UNMATCHED_CODE_COUNTS_SQL = f"""
SELECT codigo, count(*) AS cantidad, row_number() OVER (ORDER BY codigo) AS posicion
FROM (SELECT {sql.integer_part("cod_parroquia")} AS codigo FROM {sql.CLEANED})
ANTI JOIN (SELECT {sql.integer_part(sql.trimmed("dpa_parroq"))} AS codigo FROM parish_catalog WHERE catalog_year = 2021)
     USING (codigo)
WHERE codigo IS NOT NULL GROUP BY codigo
"""
