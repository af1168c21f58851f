"""Incident time series. Windows run only over pre-aggregated counts, so the date range bounds their size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    hour,
    lag,
    last_day,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
    year,
)

from sirena.functions.codes import join_key
from sirena.functions.dates import (
    to_calendar_date,
    has_time_of_day,
    month_key,
    month_start,
)
from sirena.functions.measures import percentage, total
from sirena.operators.summaries import rollup_counts, value_counts
from sirena.storage import checkpoint

HOURS_PER_WEEK = 7 * 24
MOVING_MEAN_MONTHS = 12
SPIKE_LOOKBACK_DAYS = 28
COMPLETENESS_WAIT_DAYS = (15, 45, 90)


def compute_service_year_over_year(incidents: DataFrame) -> DataFrame:
    """Compare each service's yearly incident count with the previous calendar year, and count its observed months."""
    valid = incidents.dropna(subset=["fecha", "servicio"])
    monthly = value_counts(valid, "servicio", month_start("fecha").alias("month"))
    yearly = monthly.groupBy(year("month").alias("anio"), "servicio").agg(
        F.sum("cantidad").alias("cantidad"),
        F.count("*").cast("int").alias("meses_observados"),
    )
    previous_count = F.sum("cantidad").over(
        Window.partitionBy("servicio").orderBy("anio").rangeBetween(-1, -1)
    )
    return (
        yearly.withColumn("cantidad_anterior", previous_count)
        .withColumn("diferencia", col("cantidad") - col("cantidad_anterior"))
        .withColumn(
            "variacion_pct", col("diferencia") * 100.0 / col("cantidad_anterior")
        )
    )


def count_by_weekday_hour(incidents: DataFrame) -> DataFrame:
    """Count incidents per service for all 168 hours of the week, excluding rows without a time of day."""
    valid = incidents.filter(col("servicio").isNotNull() & has_time_of_day("fecha"))
    counts = value_counts(
        valid, "servicio", (weekday("fecha") * 24 + hour("fecha")).alias("slot")
    )
    by_service = counts.groupBy("servicio").agg(
        map_from_entries(collect_list(struct("slot", "cantidad"))).alias("by_slot"),
        F.sum("cantidad").alias("all"),
    )
    slot = col("slot")
    count = coalesce(try_element_at("by_slot", slot), lit(0))
    return by_service.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "servicio",
        (slot / 24).cast("int").alias("dia_semana"),
        (slot % 24).alias("hora"),
        count.alias("cantidad"),
        (count / col("all")).alias("proporcion"),
    )


def count_by_province_month(incidents: DataFrame) -> DataFrame:
    """Count incidents per province and ``month`` (first day of the month), excluding rows missing either."""
    valid = incidents.dropna(subset=["fecha", "provincia"])
    return value_counts(valid, "provincia", month_start("fecha").alias("month"))


def compute_province_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Return zero-filled monthly counts per province, with month-over-month change and a 12-month moving average."""
    counts = checkpoint(count_by_province_month(incidents))
    month_range = counts.agg(
        sequence(F.min("month"), F.max("month"), expr("interval 1 month"))
    ).scalar()
    spine = counts.select("provincia").distinct().withColumn("span", month_range)
    grid = counts.unionByName(
        spine.select(
            "provincia", explode("span").alias("month"), lit(0).alias("cantidad")
        )
    )
    window = Window.partitionBy("provincia").orderBy("month")
    trailing_window = window.rowsBetween(1 - MOVING_MEAN_MONTHS, 0)
    moving_mean = when(
        row_number().over(window) >= MOVING_MEAN_MONTHS,
        avg("cantidad").over(trailing_window),
    )
    return rollup_counts(grid, "provincia", "month").select(
        "provincia",
        month_key("month").alias("anio_mes"),
        "cantidad",
        (col("cantidad") - lag("cantidad").over(window)).alias("cambio"),
        moving_mean.alias("media_12_meses"),
    )


def compute_month_completeness(
    cleaned: DataFrame,
    wait_days: Sequence[int] = COMPLETENESS_WAIT_DAYS,
    as_of: date | str | None = None,
) -> DataFrame:
    """Compute the percentage of each incident month's rows received within each of ``wait_days`` after month end.

    Only rows received by ``as_of`` (default: the latest arrival date) are counted. Since late data may still arrive,
    a percentage is null until its wait has elapsed, and ``days_to_complete`` is null until the longest wait has.
    """
    arrivals = value_counts(
        cleaned,
        month_start("fecha").alias("month"),
        to_calendar_date("received_at").alias("arrival"),
    )
    arrivals = checkpoint(arrivals)
    cutoff = lit(as_of or arrivals.agg(F.max("arrival")).first()[0]).cast("date")
    delay = datediff("arrival", last_day("month"))
    elapsed = datediff(cutoff, last_day("month"))
    percentages = {
        days: when(elapsed >= days, percentage(total(where=delay <= days), total()))
        for days in wait_days
    }
    monthly = (
        arrivals.filter(col("month").isNotNull() & (col("arrival") <= cutoff))
        .groupBy("month")
        .agg(
            total().alias("cantidad"),
            *(pct.alias(f"pct_after_{days}_days") for days, pct in percentages.items()),
            when(elapsed >= max(wait_days), F.max(delay)).alias("days_to_complete"),
        )
    )
    return monthly.select(month_key("month").alias("anio_mes"), *monthly.columns[1:])


def detect_parish_daily_spikes(
    incidents: DataFrame, min_incidents: int = 5, factor: int = 3
) -> DataFrame:
    """Find the days on which a parish's count was at least ``factor`` times its daily mean over the previous 28 days."""
    by_raw_code = value_counts(
        incidents.dropna(subset="fecha"),
        "dpa_parroq",
        to_calendar_date("fecha").alias("dia"),
    )
    by_parish = by_raw_code.withColumn(
        "parish_code", join_key("dpa_parroq")
    ).repartition("parish_code")
    lookback = (
        Window.partitionBy("parish_code")
        .orderBy(unix_date("dia"))
        .rangeBetween(-SPIKE_LOOKBACK_DAYS, -1)
    )
    daily = rollup_counts(by_parish, "parish_code", "dia").withColumn(
        "previous_28_days", coalesce(F.sum("cantidad").over(lookback), lit(0))
    )
    count = col("cantidad")
    return daily.filter(
        (count >= min_incidents)
        & (count * SPIKE_LOOKBACK_DAYS >= col("previous_28_days") * factor)
    )
