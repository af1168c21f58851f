"""Dashboard queries over the final dataset."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sirena.functions.dates import calendar_parts, month_key, month_start
from sirena.operators import dashboard
from sirena.operators.aggregates import BY_PROVINCE, BY_WEEKDAY, BY_YEAR_MONTH
from sirena.operators.summaries import rollup_counts, count_by, value_counts
from sirena.plans.publish import PublishedCounts
from sirena.queries import inputs, sql
from sirena.session import run_concurrently
from sirena.sources.outputs import OutputFolder
from sirena.storage import checkpoint


def dashboard_headlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly and weekday count tables, then compute the headline metrics from the stored tables only.

    The metrics are the peak weekday, the peak month, the lowest month and the monthly mean.
    """
    published = PublishedCounts(OutputFolder.at(spark, output_dir))
    tables = (BY_YEAR_MONTH, BY_WEEKDAY)
    incidents = inputs.final(spark, data_dir).withColumns(calendar_parts("fecha"))
    counts = checkpoint(count_by(incidents, "anio", "mes", "dia_semana"))
    run_concurrently(
        spark,
        *(
            partial(published.write, table, rollup_counts(counts, *table.keys))
            for table in tables
        ),
    )
    return dashboard.headlines(*map(published.read, tables))


DASHBOARD_HEADLINES_SQL = f"""
WITH dated AS (SELECT fecha FROM {sql.FINAL} WHERE fecha IS NOT NULL),
weekdays AS (SELECT isodow(fecha) AS number, count(*) AS n FROM dated GROUP BY ALL),
months AS (
    SELECT {sql.MONTHS}[month(fecha)] || ' ' || year(fecha) AS label, min(fecha) AS start, count(*) AS n
    FROM dated GROUP BY label)
SELECT (SELECT {sql.WEEKDAYS}[first(number ORDER BY n DESC, number)] FROM weekdays) AS dia_pico,
       (SELECT max(n) FROM weekdays) AS dia_pico_cantidad,
       first(label ORDER BY n DESC, start) AS mes_pico, max(n) AS mes_pico_cantidad,
       first(label ORDER BY n, start) AS mes_bajo, min(n) AS mes_bajo_cantidad, avg(n) AS promedio_mensual
FROM months
"""


def year_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incident counts into a year-by-month matrix."""
    return dashboard.year_month_heatmap(
        BY_YEAR_MONTH.count(inputs.final(spark, data_dir))
    )


YEAR_MONTH_HEATMAP_SQL = f"""
SELECT *
FROM (SELECT CAST(year(fecha) AS INTEGER) AS anio, month(fecha) AS mes FROM {sql.FINAL} WHERE fecha IS NOT NULL)
PIVOT (count(*) FOR mes IN (1 AS ene, 2 AS feb, 3 AS mar, 4 AS abr, 5 AS may, 6 AS jun,
                            7 AS jul, 8 AS ago, 9 AS sep, 10 AS oct, 11 AS nov, 12 AS dic))
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts by weekday, with day names and a flag for the peak day."""
    return dashboard.weekday_profile(BY_WEEKDAY.count(inputs.final(spark, data_dir)))


WEEKDAY_PROFILE_SQL = f"""
SELECT dia_semana, {sql.WEEKDAYS}[dia_semana + 1] AS dia, cantidad,
       row_number() OVER (ORDER BY cantidad DESC, dia_semana) = 1 AS es_pico
FROM (SELECT CAST(isodow(fecha) - 1 AS INTEGER) AS dia_semana, count(*) AS cantidad
      FROM {sql.FINAL} WHERE fecha IS NOT NULL GROUP BY ALL)
"""


def top_provinces(
    spark: SparkSession, data_dir: str, n: int = dashboard.DEFAULT_PROVINCES
) -> DataFrame:
    """Return the top `n` provinces by incident count, with their percentage of the total."""
    return dashboard.top_provinces(BY_PROVINCE.count(inputs.final(spark, data_dir)), n)


TOP_PROVINCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, provincia) AS INTEGER) AS posicion, provincia,
       count(*) AS cantidad, 100 * count(*) / sum(count(*)) OVER () AS porcentaje
FROM {sql.FINAL} WHERE provincia IS NOT NULL GROUP BY provincia QUALIFY posicion <= 10
"""


def top_province_series(
    spark: SparkSession, data_dir: str, provinces: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly incident counts for the given provinces, defaulting to the top five by count."""
    incidents = inputs.final(spark, data_dir).dropna(subset="provincia")
    counts = checkpoint(
        value_counts(incidents, "provincia", month_start("fecha").alias("month"))
    )
    monthly_counts = counts.dropna().withColumn("anio_mes", month_key("month"))
    return dashboard.province_series(
        monthly_counts, rollup_counts(counts, "provincia"), provinces
    )


TOP_PROVINCE_SERIES_SQL = f"""
SELECT provincia, strftime(fecha, '%Y-%m') AS anio_mes, count(*) AS cantidad
FROM {sql.FINAL}
WHERE fecha IS NOT NULL AND provincia IN (SELECT provincia FROM ({TOP_PROVINCES_SQL}) WHERE posicion <= 5)
GROUP BY ALL
"""
