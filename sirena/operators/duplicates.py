"""Duplicate detection. Identical rows may be separate incidents, so rows are never dropped on equality alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    replace,
    when,
    xxhash64,
)

from sirena.functions.expressions import named
from sirena.operators.skew import with_group_stats
from sirena.operators.summaries import value_counts
from sirena.schema import EVENT_KEY, NAME_FIELDS, YEARLY_SUFFIX
from sirena.session import half_size_partitions
from sirena.storage import materialize


def duplicate_events(cleaned: DataFrame, key: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Return every row whose key occurs more than once, with the number of ``copies``.

    Keys are compared null-safely, and key columns missing from the table are ignored.
    """
    key = [column for column in key if column in cleaned.columns]
    # Materialize because the rows are reused, and reading them back is cheaper than cleaning them again.
    hashed = materialize(cleaned.withColumn("_hash", xxhash64(*key)))
    # Most events are unique. Counting hashes rules them out while shuffling one column; the rest are compared by full key.
    duplicate_hashes = materialize(
        value_counts(hashed, "_hash").filter(col("cantidad") > 1).select("_hash")
    )
    candidates = hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
    return with_group_stats(
        candidates,
        key,
        {"copies": count("*")},
        spread_by="row_id",
        having=col("copies") > 1,
    )


def repeated_events(cleaned: DataFrame) -> DataFrame:
    """Return one row per event key that occurs more than once. Supports batch and streaming input."""
    events = cleaned.groupBy(*EVENT_KEY).agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        count("*").alias("copies"),
    )
    return events.filter(col("copies") > 1).select(
        "first_row_id", "last_row_id", *EVENT_KEY, "copies"
    )


def _composite_key(*columns: str) -> Column:
    """Encode string or integer columns as a single collision-free string key. Nulls compare as equal."""

    def escape(column: str) -> Column:
        text = replace(col(column).cast("string"), lit("\\"), lit("\\\\"))
        return coalesce(replace(text, lit("|"), lit("\\|")), lit("\\N"))

    return concat_ws("|", *map(escape, columns))


def double_count_audit(history: DataFrame) -> DataFrame:
    """Check each year for a double load, indicated by every distinct record occurring an even number of times."""
    # Most records are unique, so most rows are shuffled. A single string key saves each field's offset, length and padding.
    record_key = _composite_key("cod_parroquia", *NAME_FIELDS).alias("place_and_kind")
    record_counts = history.groupBy("source_year", "fecha", record_key).agg(
        count("*").alias("copies"),
        count_if(col("archivo_origen").endswith(YEARLY_SUFFIX)).alias("yearly"),
    )
    odd_records = count_if(col("copies") % 2 == 1)
    year_stats = record_counts.groupBy("source_year").agg(
        F.sum("copies").alias("total_rows"),
        count("*").alias("records"),
        odd_records.alias("odd_records"),
        (odd_records == 0).alias("looks_doubled"),
        when(odd_records == 0, expr("sum(copies) div 2"))
        .otherwise(0)
        .alias("surplus_rows"),
        F.sum("yearly").alias("rows_from_yearly_file"),
    )
    # Spark sizes partitions by shuffle bytes, so at the usual size each task would hold more of these compact records in memory.
    with half_size_partitions(history.sparkSession):
        return materialize(year_stats)


def drop_double_loaded_rows(history: DataFrame) -> DataFrame:
    """Drop the rows that a yearly union re-ingested from its own output, in years where this is confirmed.

    A year is confirmed if the rows from its yearly file equal its other rows as a multiset, across all columns
    except the file name. Legitimate duplicate incidents are therefore preserved, and other years are unchanged.
    """
    from_yearly_file = col("archivo_origen").endswith(YEARLY_SUFFIX)
    records = history.groupBy(
        [named(column) for column in history.columns if column != "archivo_origen"]
    ).agg((count_if(from_yearly_file) * 2 == count("*")).alias("mirrored"))
    year_flags = materialize(
        records.groupBy("source_year").agg(bool_and("mirrored").alias("doubled"))
    )
    return (
        history.join(year_flags, "source_year")
        .filter(~(col("doubled") & from_yearly_file))
        .select(history.columns)
    )
