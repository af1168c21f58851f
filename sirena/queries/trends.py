"""Time series queries over incidents."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import bursts, trends
from sirena.queries import inputs, sql


def service_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in incident count for each service."""
    return trends.compute_service_year_over_year(inputs.final(spark, data_dir))


SERVICE_YEAR_OVER_YEAR_SQL = f"""
WITH yearly AS (
    SELECT CAST(year(fecha) AS INTEGER) AS anio, servicio, count(*) AS cantidad,
           CAST(count(DISTINCT month(fecha)) AS INTEGER) AS meses_observados
    FROM {sql.FINAL} WHERE fecha IS NOT NULL AND servicio IS NOT NULL GROUP BY ALL)
SELECT y.*, p.cantidad AS cantidad_anterior, y.cantidad - p.cantidad AS diferencia,
       100 * diferencia / p.cantidad AS variacion_pct
FROM yearly y LEFT JOIN yearly p ON p.servicio = y.servicio AND p.anio = y.anio - 1
"""


def hour_weekday_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by service, weekday and hour, for shift planning."""
    return trends.count_by_weekday_hour(inputs.final(spark, data_dir))


HOUR_WEEKDAY_LOAD_SQL = f"""
WITH timed AS (SELECT * FROM {sql.FINAL} WHERE servicio IS NOT NULL AND fecha <> date_trunc('day', fecha)),
week AS (
    SELECT servicio, CAST(slot // 24 AS INTEGER) AS dia_semana, CAST(slot % 24 AS INTEGER) AS hora
    FROM (SELECT servicio, unnest(range(168)) AS slot FROM (SELECT DISTINCT servicio FROM timed)))
SELECT w.*, count(fecha) AS cantidad, count(fecha) / sum(count(fecha)) OVER (PARTITION BY w.servicio) AS proporcion
FROM week w LEFT JOIN timed t ON t.servicio = w.servicio AND isodow(fecha) - 1 = dia_semana AND hour(fecha) = hora
GROUP BY w.servicio, dia_semana, hora
"""


def province_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per province, with month-over-month change and a 12-month moving average."""
    return trends.compute_province_monthly_trend(inputs.final(spark, data_dir))


PROVINCE_MONTHLY_TREND_SQL = f"""
WITH dated AS (
    SELECT provincia, date_trunc('month', fecha) AS start
    FROM {sql.FINAL} WHERE fecha IS NOT NULL AND provincia IS NOT NULL),
grid AS (
    SELECT provincia, unnest((SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH) FROM dated)) AS start
    FROM (SELECT DISTINCT provincia FROM dated)),
counts AS (
    SELECT g.provincia, g.start, count(d.start) AS cantidad
    FROM grid g LEFT JOIN dated d ON d.provincia = g.provincia AND d.start = g.start GROUP BY ALL)
SELECT provincia, strftime(start, '%Y-%m') AS anio_mes, cantidad, cantidad - lag(cantidad) OVER w AS cambio,
       CASE WHEN count(*) OVER w = 12 THEN avg(cantidad) OVER w END AS media_12_meses
FROM counts WINDOW w AS (PARTITION BY provincia ORDER BY start ROWS 11 PRECEDING)
"""


def parish_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a parish's incident count far exceeds its trailing 28-day average."""
    return trends.detect_parish_daily_spikes(inputs.final(spark, data_dir))


PARISH_DAILY_SPIKES_SQL = f"""
WITH daily AS (
    SELECT parish_code, CAST(fecha AS DATE) AS dia, count(*) AS cantidad
    FROM {sql.FINAL} WHERE fecha IS NOT NULL GROUP BY ALL)
SELECT d.*, CAST(coalesce(sum(e.cantidad), 0) AS BIGINT) AS previous_28_days
FROM daily d LEFT JOIN daily e ON e.parish_code = d.parish_code AND e.dia BETWEEN d.dia - 28 AND d.dia - 1
WHERE d.cantidad >= 5 GROUP BY ALL HAVING 28 * d.cantidad >= 3 * previous_28_days
"""


def month_completeness(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Compute each month's completeness 15, 45 and 90 days after month end, to decide when to publish it.

    Percentages are null for periods that haven't elapsed by ``as_of``, which defaults to the latest arrival date.
    """
    return trends.compute_month_completeness(
        inputs.cleaned(spark, data_dir), as_of=as_of
    )


def _completeness_pct_sql(days: int) -> str:
    pct_expr = sql.percentage(f"count(*) FILTER (wait <= {days})", "cantidad")
    return (
        f"CASE WHEN max(waited) >= {days} THEN {pct_expr} END AS pct_after_{days}_days"
    )


MONTH_COMPLETENESS_SQL = f"""
SELECT strftime(fecha, '%Y-%m') AS anio_mes, count(*) AS cantidad, {", ".join(map(_completeness_pct_sql, (15, 45, 90)))},
       CASE WHEN max(waited) >= 90 THEN CAST(max(wait) AS INTEGER) END AS days_to_complete
FROM (SELECT fecha, CAST(received_at AS DATE) - last_day(fecha) AS wait,
             CAST(max(received_at) OVER () AS DATE) - last_day(fecha) AS waited
      FROM {sql.CLEANED})
WHERE fecha IS NOT NULL GROUP BY anio_mes
"""


def parish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of calls per parish and service, as a batch query over all raw incidents."""
    return bursts.parish_bursts(inputs.georeferenced(spark, data_dir))


PARISH_BURSTS_SQL = f"""
WITH calls AS (
    SELECT dpa_parroq, servicio, fecha,
           fecha > lag(fecha) OVER (PARTITION BY dpa_parroq, servicio ORDER BY fecha) + INTERVAL 30 MINUTE AS after_gap
    FROM {sql.GEOREFERENCED}
    WHERE dpa_parroq IS NOT NULL AND servicio IS NOT NULL AND fecha <> date_trunc('day', fecha))
SELECT dpa_parroq, servicio, min(fecha) AS started_at, max(fecha) AS ended_at, count(*) AS cantidad
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY dpa_parroq, servicio ORDER BY fecha) AS run FROM calls)
GROUP BY dpa_parroq, servicio, run HAVING cantidad >= 5
"""
