"""Data profiling for any table: null counts, summary statistics and example values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from sirena.functions.expressions import named
from sirena.functions.measures import total
from sirena.operators.ordering import top_n_per_group, add_running_total
from sirena.operators.summaries import count_by
from sirena.storage import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_TYPE_LABELS = {"string": "text", "timestamp_ntz": "timestamp"}


def null_count(
    name: str, data_type: str, value: Column, row_filter: Column | None = None
) -> list[Column]:
    """Build aggregates for a column's name, type, row count and null count, optionally limited by ``row_filter``."""
    row_filter = lit(True) if row_filter is None else row_filter
    return [
        lit(name).alias("column_name"),
        lit(_TYPE_LABELS.get(data_type, data_type)).alias("data_type"),
        count_if(row_filter).alias("total_rows"),
        count_if(row_filter & value.isNull()).alias("null_rows"),
    ]


def profile_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the type, row count and null count of each column, overall or per group, in a single scan."""
    profiles = [
        struct(*null_count(name, dtype, named(name)))
        for name, dtype in df.dtypes
        if name not in by
    ]
    return (
        df.groupBy(*by)
        .agg(array(*profiles).alias("profiles"))
        .select(*by, inline("profiles"))
    )


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of each numeric column, taking the sorted value nearest to each quantile's position.

    Spark's built-in exact percentile holds all distinct values of a column in one task. This instead counts the
    values, sorts them across the cluster, and locates each position from the cumulative counts.
    """
    numeric_df = df.select([named(column).cast("double") for column in columns])
    counts = count_by(
        numeric_df.unpivot([], None, "column_name", "value"), "column_name", "value"
    )
    cumulative_counts = add_running_total(
        counts, ["column_name", "value"], "cantidad", "through"
    )
    column_ranges = cumulative_counts.groupBy("column_name").agg(
        F.min(col("through") - col("cantidad")).alias("start"),
        F.sum("cantidad").alias("values"),
    )

    def value_at_quantile(quantile: float) -> Column:
        position = col("start") + floor(quantile * (col("values") - 1) + 0.5)
        return F.min(when(col("through") > position, col("value")))

    quantile_aggs = [
        value_at_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        cumulative_counts.join(column_ranges, "column_name")
        .groupBy("column_name")
        .agg(*quantile_aggs)
    )


def _column_summary(field: StructField) -> Column:
    value = named(field.name)
    is_numeric = isinstance(field.dataType, NumericType)

    def format_value(column: Column) -> Column:
        text = column.cast("string")
        return (
            substring_index(text, ".", 1)
            if isinstance(field.dataType, TimestampType | TimestampNTZType)
            else text
        )

    return struct(
        lit(field.name).alias("column_name"),
        count(value).alias("non_null_rows"),
        (count("*") - count(value)).alias("null_rows"),
        format_value(F.min(value)).alias("min_value"),
        format_value(F.max(value)).alias("max_value"),
        (avg(value) if is_numeric else lit(None)).cast("double").alias("mean"),
        (stddev_samp(value) if is_numeric else lit(None))
        .cast("double")
        .alias("std_dev"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Return counts, min and max for every column, plus mean, standard deviation and exact quartiles for numeric ones."""
    summaries = df.agg(array(*map(_column_summary, df.schema)).alias("all")).select(
        inline("all")
    )
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_columns:
        return summaries.withColumns(dict.fromkeys(QUARTILES, lit(None).cast("double")))
    return summaries.join(
        compute_exact_quantiles(df, numeric_columns, QUARTILES), "column_name", "left"
    )


def profile_values(
    df: DataFrame, column: str, by: Sequence[str], order: str, max_examples: int = 10
) -> DataFrame:
    """Return row counts, distinct count and the first distinct values of ``column`` per group, skipping all-null groups."""
    values = checkpoint(
        df.groupBy(*by, column).agg(
            count("*").alias("cantidad"), F.min(order).alias("first")
        )
    )
    counts = values.groupBy(*by).agg(
        total().alias("total_rows"),
        total(where=col(column).isNotNull()).alias("non_null_rows"),
        count(column).alias("distinct_values"),
    )
    first_values = top_n_per_group(
        values.dropna(subset=column), by, ["first"], max_examples
    )
    ordered_examples = sort_array(collect_list(struct("posicion", column)))[column]
    return counts.join(
        first_values.groupBy(*by).agg(ordered_examples.alias("examples")), list(by)
    )
