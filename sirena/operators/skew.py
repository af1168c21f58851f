"""Salted joins that add group aggregates to every row when the grouping keys may be skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

# Each salt maps to one bit of a 64-bit long.
NUM_SALTS = 64


def compute_salt(spread_by: str) -> Column:
    """Compute a deterministic salt from ``spread_by``, so a retried task partitions its rows the same way."""
    return pmod(F.hash(spread_by), lit(NUM_SALTS))


def salt_bitmask_agg(salt_column: str) -> Column:
    """Aggregate the salts present in a group into a bitmask."""
    return bit_or(expr(f"shiftleft(1L, {salt_column})"))


def decode_salt_bitmask(mask: str) -> Column:
    """Decode a ``salt_bitmask_agg`` result into an array of salts, with a fast path for the common single-salt case."""
    has_single_salt = (bit_count(mask) == 1) & (col(mask) > 0)
    set_bits = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)),
        lambda position: getbit(mask, position) == 1,
    )
    return when(has_single_salt, array(bit_count(col(mask) - 1))).otherwise(set_bits)


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``keys``; null keys compare equal.

    A window would shuffle each group to a single task. Instead, groups are aggregated map-side and joined
    back on the keys and a salt derived from ``spread_by``. Each result is replicated only to the salts
    present in its group, so small groups add no overhead. ``having`` filters the groups.
    ``df`` is read twice.
    """
    salted = df.withColumn("_salt", compute_salt(spread_by))
    groups = salted.groupBy(*keys).agg(
        salt_bitmask_agg("_salt").alias("_salts"),
        *(stat.alias(name) for name, stat in stats.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.select(
        struct(*keys).alias("_key"),
        *stats,
        explode(decode_salt_bitmask("_salts")).alias("_to"),
    )
    join_condition = (struct(*keys) == col("_key")) & (col("_salt") == col("_to"))
    return salted.join(replicated, join_condition).select(*df.columns, *stats)
