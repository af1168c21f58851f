"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from sirena.operators.ordering import top_n_per_group
from sirena.storage import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, id_column: str, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows from each stratum, or all rows of a smaller one, and add its row count as ``stratum_rows``.

    The rows with the smallest hash of their unique id are selected, so the sample is independent of partitioning
    and row order. A first pass builds a log2 histogram of each stratum's hashes. The second pass keeps only the
    buckets it needs, so it sorts about twice ``size`` rows per stratum instead of the whole table.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), id_column), 1)
    hashed = df.withColumns(
        {"_stratum": struct(*strata), "_ticket": id_hash}
    ).withColumn("_magnitude", floor(log2(col("_ticket") + 1.0)))
    stratum_window = Window.partitionBy("_stratum")
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_magnitude")) - col(
        "count"
    )
    cutoffs = (
        hashed.groupBy("_stratum", "_magnitude")
        .count()
        .withColumn("needed", when(preceding_rows < size, col("_magnitude")))
        .groupBy("_stratum")
        .agg(F.max("needed").alias("_cutoff"), F.sum("count").alias("stratum_rows"))
    )
    candidates = hashed.join(materialize(cutoffs), "_stratum").filter(
        col("_magnitude") <= col("_cutoff")
    )
    return top_n_per_group(candidates, strata, ["_ticket", id_column], size).select(
        *df.columns, "stratum_rows"
    )
