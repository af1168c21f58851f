"""Aggregation helpers shared across reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

OVERALL_LABEL = "total"


def value_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key combination as ``cantidad``, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("cantidad"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows per key combination as ``cantidad``, excluding rows with a null key."""
    # Spark would push a filter on the keys below the aggregate and evaluate derived keys twice.
    keys_not_null = reduce(and_, (col(key).isNotNull() for key in keys))
    return (
        df.groupBy(*keys)
        .agg(when(keys_not_null, count("*")).alias("cantidad"))
        .filter(col("cantidad").isNotNull())
    )


def rollup_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum pre-aggregated ``cantidad`` counts by coarser keys."""
    return counts.groupBy(*keys).agg(F.sum("cantidad").alias("cantidad"))


def aggregate_by_year_and_overall(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate per ``source_year`` and overall, labelling each row in ``periodo``.

    Unlike a rollup, this returns the overall row even for empty input. It does so by appending a row of
    nulls, which the measures must ignore.
    """
    periods = df.withColumn(
        "periodo", explode(array(col("source_year").cast("string"), lit(OVERALL_LABEL)))
    )
    overall = df.sparkSession.range(1, numPartitions=1).select(
        lit(OVERALL_LABEL).alias("periodo")
    )
    return (
        periods.unionByName(overall, allowMissingColumns=True)
        .groupBy("periodo")
        .agg(*measures)
    )
