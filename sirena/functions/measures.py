"""Aggregate expressions and ratios shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, struct, try_divide, when

from sirena.functions.expressions import as_column


def total(count: Column | str = "cantidad", where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``; return 0 instead of null if no rows match."""
    summand = as_column(count) if where is None else when(where, as_column(count))
    return coalesce(F.sum(summand), lit(0))


def most_frequent(value: Column | str, count: Column | str = "cantidad") -> Column:
    """Return the value from the row with the highest count, breaking ties by the smallest value."""
    return F.min(
        struct((-as_column(count)).alias("rank"), as_column(value).alias("value"))
    )["value"]


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` rounded half-even to two decimals, or 0 if the denominator is 0."""
    return coalesce(
        bround(try_divide(as_column(numerator) * 100.0, denominator), 2), lit(0.0)
    )
