"""Queries that train models on the incidents. Their SQL defines the holdout sets and evaluation baselines."""

from pyspark.sql import DataFrame, SparkSession

from sirena.plans import learning
from sirena.queries import inputs, sql
from sirena.sources.outputs import OutputFolder


def impute_missing_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict the responding service from the incident subtype, and impute missing values."""
    return learning.impute_missing_service(
        inputs.raw(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


MAJORITY_SERVICES_SQL = f"""
WITH incidents AS MATERIALIZED (
    SELECT *, coalesce(source_year < 2025 AND servicio <> '', false) AS trains FROM {sql.CLEANED}),
votes AS (SELECT subtipo, servicio, count(*) AS n FROM incidents WHERE trains GROUP BY ALL)
SELECT row_id, CASE WHEN servicio <> '' THEN 'test' ELSE 'missing' END AS role, servicio,
       coalesce((SELECT first(servicio ORDER BY n DESC, servicio) FROM votes WHERE votes.subtipo = incidents.subtipo),
                (SELECT servicio FROM votes GROUP BY servicio ORDER BY sum(n) DESC, servicio LIMIT 1)) AS majority
FROM incidents WHERE NOT trains
"""


def predict_parish_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on reported place names, and predict parish codes for unmatched incidents."""
    raw = inputs.raw(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return learning.predict_parish_code(
        raw, catalog, OutputFolder.at(spark, output_dir)
    )


MAJORITY_CODES_SQL = f"""
WITH incidents AS MATERIALIZED (
    SELECT *, [provincia, canton, parroquia] AS place, source_year < 2025 AND dpa_parroq IS NOT NULL AS trains
    FROM {sql.GEOREFERENCED}),
votes AS (SELECT place, dpa_parroq, count(*) AS n FROM incidents WHERE trains GROUP BY ALL)
SELECT row_id, CASE WHEN dpa_parroq IS NULL THEN 'unmatched' ELSE 'test' END AS role, dpa_parroq,
       (SELECT first(dpa_parroq ORDER BY n DESC, dpa_parroq) FROM votes WHERE votes.place = incidents.place) AS majority
FROM incidents WHERE NOT trains
"""


def forecast_province_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each province's monthly incident counts six months ahead, and evaluate against actuals."""
    return learning.forecast_province_counts(
        inputs.final(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


HELD_OUT_MONTHS_SQL = f"""
WITH incidents AS MATERIALIZED {sql.FINAL},
grid AS (SELECT DISTINCT provincia, unnest(range(3, 9)) AS mes FROM incidents WHERE fecha < '2025-03-01')
SELECT provincia, printf('2025-%02d', mes) AS anio_mes,
       count(*) FILTER (year(fecha) = 2025 AND month(fecha) = mes) AS cantidad,
       count(*) FILTER (year(fecha) = 2024 AND month(fecha) = mes) AS baseline
FROM grid JOIN incidents USING (provincia) GROUP BY provincia, mes
"""


def cluster_parish_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster parishes by their distribution of responding services, to compare places with similar needs."""
    return learning.cluster_parish_profiles(
        inputs.final(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


SERVICE_SHARES_SQL = f"""
SELECT parish_code, servicio, count(*) / sum(count(*)) OVER parish AS share, sum(count(*)) OVER parish AS cantidad
FROM {sql.FINAL} WHERE servicio IS NOT NULL GROUP BY parish_code, servicio
WINDOW parish AS (PARTITION BY parish_code) QUALIFY cantidad >= 10
"""
