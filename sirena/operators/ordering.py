"""Sorting, ranking and row numbering that never shuffle a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from sirena.storage import checkpoint, materialize

_BUCKETS_PER_REQUESTED_ROW = 4


def sort_rows(
    df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``keys`` with nulls last, in ascending order except for the keys listed in ``descending``."""
    return df.orderBy(
        [
            desc_nulls_last(key) if key in descending else asc_nulls_last(key)
            for key in keys
        ]
    )


def top_n(counts: DataFrame, n: int, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the ``n`` rows with the largest ``cantidad``, with their 1-based rank in ``posicion``."""
    sortable_row = struct(
        (-col("cantidad")).alias("rank"),
        *tie_breakers,
        struct(*counts.columns).alias("row"),
    )
    top = counts.orderBy(desc("cantidad"), *tie_breakers).limit(n)
    ranked = top.agg(sort_array(collect_list(sortable_row)).alias("top")).select(
        posexplode("top")
    )
    return ranked.select((col("pos") + 1).alias("posicion"), "col.row.*")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``posicion``.

    Spark applies the limit in every task before the shuffle, so group size doesn't matter. However, each task
    first sorts all its rows; to select a few rows from a large table, use ``smallest_n_per_group``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("posicion", row_number).filter(col("posicion") <= n)


def smallest_n_per_group(
    df: DataFrame, group_by: Sequence[str], column: str, n: int
) -> DataFrame:
    """Like ``top_n_per_group`` ordered by one column, but pre-filters so it sorts few more rows than it returns.

    A first pass hashes each group's values into buckets and takes the minimum of each. The ``n``-th smallest
    minimum has at least ``n`` rows at or below it, so all rows above it can be pruned. ``df`` is scanned twice.
    """
    bucket = pmod(xxhash64(column), lit(_BUCKETS_PER_REQUESTED_ROW * max(n, 1)))
    bucket_minima = df.groupBy(*group_by, bucket).agg(F.min(column).alias("_least"))
    cutoffs = bucket_minima.groupBy(*group_by).agg(
        get(sort_array(collect_list("_least")), n - 1)
    )
    join_keys = [f"_key_{index}" for index in range(len(group_by))]
    join_conditions = [
        col(name).eqNullSafe(col(key)) for name, key in zip(group_by, join_keys)
    ]
    joined = df.join(
        materialize(cutoffs.toDF(*join_keys, "_cutoff")), join_conditions or None
    )
    candidates = joined.filter(coalesce(col(column) <= col("_cutoff"), lit(True))).drop(
        *join_keys, "_cutoff"
    )
    return top_n_per_group(candidates, group_by, [column], n)


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into range partitions. Their bounds are sampled, so a checkpoint keeps them stable across retries."""
    return checkpoint(
        sort_rows(df, order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )


def _lookup_by_partition(values: dict[int, int]) -> Column:
    literals = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return get(expr(f"array({literals})"), "_range")


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str = "posicion"
) -> DataFrame:
    """Add a global 1-based row number in ``order_by`` order, nulls last. The result is sorted the same way.

    Each range partition numbers its own rows. Only one summary row per partition is collected to compute offsets.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    offsets, preceding_rows = {}, 0
    for partition_id, row_count, first_id in sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_id")).collect()
    ):
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    return partitioned.withColumn(
        output_column, col("_id") + _lookup_by_partition(offsets)
    ).drop("_range", "_id")


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the global cumulative sum of ``value_column`` in ``order_by`` order, including the current row."""
    partitioned = _range_partition_and_sort(df, order_by)
    offsets, preceding_total = {}, 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(value_column)).collect()
    ):
        offsets[partition_id] = preceding_total
        preceding_total += subtotal
    local_cumsum = F.sum(value_column).over(Window.partitionBy("_range").orderBy("_id"))
    return partitioned.withColumn(
        output_column, local_cumsum + _lookup_by_partition(offsets)
    ).drop("_range", "_id")
