"""Burst detection by sessionizing calls per parish and service into runs of closely spaced calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    make_dt_interval,
    struct,
    when,
)

from sirena.functions.dates import (
    to_calendar_date,
    epoch,
    has_time_of_day,
    seconds_between,
)
from sirena.operators.matching import is_matched

MAX_GAP_MINUTES = 30
MIN_BURST_CALLS = 5

RUN_GROUP_KEYS = ("dpa_parroq", "servicio")
RUN_SCHEMA = "dpa_parroq string, servicio string, started_at timestamp_ntz, ended_at timestamp_ntz, cantidad bigint"


def build_call_spans(
    georeferenced: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Aggregate matched calls that have a service and a time of day into one span per parish, service and time bucket.

    Buckets are ``max_gap_minutes`` wide, so the calls in a span always belong to the same run. The number of spans
    per parish and service is bounded by the number of buckets, regardless of call volume. No span crosses midnight.
    """
    call_time = when(
        col("servicio").isNotNull() & has_time_of_day("fecha"), col("fecha")
    )
    calls = georeferenced.filter(is_matched()).select(
        *RUN_GROUP_KEYS, call_time.alias("time")
    )
    bucket = floor(seconds_between(epoch(), "time") / (max_gap_minutes * 60))
    spans = calls.groupBy(
        *RUN_GROUP_KEYS, struct(to_calendar_date("time"), bucket).alias("slot")
    ).agg(
        F.min("time").alias("started_at"),
        F.max("time").alias("ended_at"),
        count("time").alias("cantidad"),
    )
    return spans.filter(col("cantidad") > 0).drop("slot")


def merge_spans(
    spans: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES, within: Sequence[str] = ()
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap_minutes`` apart into runs. ``within`` adds partition keys."""
    group_keys = [*RUN_GROUP_KEYS, *within]
    window = Window.partitionBy(*group_keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = col("started_at") - max_previous_end > make_dt_interval(
        mins=lit(max_gap_minutes)
    )
    sessionized = spans.withColumn("_gap", starts_new_run).withColumn(
        "_run", count_if("_gap").over(window)
    )
    runs = sessionized.groupBy(*group_keys, "_run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("cantidad").alias("cantidad"),
    )
    return runs.drop("_run")


def find_bursts_in_daily_runs(
    daily_runs: DataFrame,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    min_calls: int = MIN_BURST_CALLS,
) -> DataFrame:
    """Find bursts in runs split at midnight. Short runs that can't merge across days are dropped before the shuffle."""
    max_gap = make_dt_interval(mins=lit(max_gap_minutes))
    is_burst = col("cantidad") >= min_calls
    is_near_midnight = to_calendar_date(
        col("started_at") - max_gap
    ) != to_calendar_date(col("ended_at") + max_gap)
    return merge_spans(
        daily_runs.filter(is_burst | is_near_midnight), max_gap_minutes
    ).filter(is_burst)


def parish_bursts(
    georeferenced: DataFrame,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    min_calls: int = MIN_BURST_CALLS,
) -> DataFrame:
    """Return the runs with at least ``min_calls`` calls, with their start and end times."""
    runs = merge_spans(
        build_call_spans(georeferenced, max_gap_minutes), max_gap_minutes
    )
    return runs.filter(col("cantidad") >= min_calls)
