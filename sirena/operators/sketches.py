"""Approximate aggregates using mergeable sketches: a single scan, with a shuffle size independent of the values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
    when,
    xxhash64,
)

from sirena.functions.codes import join_key
from sirena.functions.dates import seconds_between
from sirena.functions.measures import total
from sirena.operators.summaries import aggregate_by_year_and_overall
from sirena.schema import INCIDENT_FIELDS, PLACE_FIELDS

# 2^14 registers give a relative standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Per-task frequent-items sketches are large, so they are merged in groups before the final merge.
_MERGE_GROUPS = 1024
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns))


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate the number of distinct codes, place spellings and records, per year and overall."""
    hashes = {
        "distinct_codes": when(
            col("cod_parroquia").isNotNull(), xxhash64("cod_parroquia")
        ),
        "distinct_places": _null_safe_hash(*PLACE_FIELDS),
        "distinct_records": _null_safe_hash(*INCIDENT_FIELDS),
    }
    sketches = [hll_sketch_agg(name, _HLL_PRECISION).alias(name) for name in hashes]
    yearly = (
        raw.withColumns(hashes)
        .groupBy("source_year")
        .agg(count("*").alias("cantidad"), *sketches)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name) for name in hashes
    ]
    return aggregate_by_year_and_overall(
        yearly, total().alias("total_rows"), *estimates
    )


def find_frequent_hotspots(incidents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (parish, incident subtype) pairs that account for at least ``min_share`` of the matched incidents.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is sized to keep the
    error under ``min_share / 4``, so every pair above ``min_share`` is returned and none below half of it is.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    pairs = incidents.dropna(subset=["dpa_parroq", "subtipo"]).withColumn(
        "code", join_key("dpa_parroq")
    )
    # The sketch counts plain strings, so length-prefix the code to allow decoding each pair afterwards.
    items = pairs.select(
        concat_ws(" ", length("code"), concat("code", "subtipo")).alias("item"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    merged = (
        items.groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("cantidad"),
        )
        .groupBy(floor(col("group") / _MERGE_GROUPS))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            total().alias("total_rows"),
        )
    )
    top_k = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")),
        "total_rows",
    )
    parts = split("item", " ", 2)
    code_length = parts[0].cast("int")
    return top_k.filter(col("count") >= col("total_rows") * min_share * 0.75).select(
        left(parts[1], code_length).alias("parish_code"),
        substr(parts[1], code_length + 1).alias("subtipo"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )


def estimate_reporting_delay(cleaned: DataFrame) -> DataFrame:
    """Estimate per-province quantiles of the delay, in seconds, between an incident and the arrival of its file."""
    delays = cleaned.select(
        "provincia", seconds_between("fecha", "received_at").alias("delay")
    )
    estimates = delays.groupBy("provincia").agg(
        count("delay").alias("cantidad"),
        percentile_approx(
            "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(_DELAY_QUANTILES)
    ]
    return estimates.filter(col("cantidad") > 0).select(
        "provincia", "cantidad", *quantiles
    )
