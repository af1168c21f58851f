"""K-means clustering of parishes by the mix of services they use."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from sirena.operators.geography import parish_counts
from sirena.operators.ordering import add_row_number
from sirena.operators.skew import with_group_stats
from sirena.storage import checkpoint

DEFAULT_GROUPS = 5
MIN_PARISH_INCIDENTS = 10

_PROFILES_PER_TASK = 100_000


def service_profiles(
    incidents: DataFrame, min_incidents: int = MIN_PARISH_INCIDENTS
) -> DataFrame:
    """Return each service's ``share`` per parish, for parishes whose total (``cantidad``) reaches ``min_incidents``."""
    counts = parish_counts(incidents, "servicio").withColumnRenamed("cantidad", "calls")
    totals = with_group_stats(
        counts,
        ["parish_code"],
        {"cantidad": F.sum("calls")},
        "servicio",
        having=col("cantidad") >= min_incidents,
    )
    return checkpoint(
        totals.selectExpr(
            "parish_code", "cantidad", "servicio", "calls / cantidad AS share"
        )
    )


def _fill_empty_clusters(clustered: DataFrame, groups: int) -> DataFrame:
    """Fill each cluster that k-means left empty with a profile from the cluster with the most distinct profiles.

    The reassignment never increases the within-cluster sum of squares.
    """
    while True:
        cluster_stats = (
            clustered.groupBy("cluster_id")
            .agg(count_distinct("profile"), F.max("profile"))
            .collect()
        )
        empty_ids = set(range(groups)) - {row[0] for row in cluster_stats}
        profile_count, profile_to_move = max((row[1], row[2]) for row in cluster_stats)
        if not empty_ids or profile_count == 1:
            return clustered
        cluster_id = when(
            col("profile") == lit(profile_to_move), min(empty_ids)
        ).otherwise(col("cluster_id"))
        clustered = clustered.withColumn("cluster_id", cluster_id)


def _sparse_profiles(profiles: DataFrame) -> DataFrame:
    """Encode each parish's ``profile`` as a JSON sparse vector, joining to a service index for the dimensions."""
    service_index = add_row_number(
        profiles.select("servicio").distinct(), ["servicio"], "number"
    )
    entries = sort_array(
        collect_list(struct((col("number") - 1).alias("index"), "share"))
    )
    vector = {
        "type": lit(0),
        "size": lit(service_index.count()),
        "indices": entries["index"],
        "values": entries.share,
    }
    point = struct(*(value.alias(name) for name, value in vector.items())).alias(
        "point"
    )
    by_parish = profiles.join(service_index, "servicio").groupBy(
        "parish_code", "cantidad"
    )
    return checkpoint(by_parish.agg(to_json(struct(point)).alias("profile")))


def cluster_profiles(
    profiles: DataFrame, groups: int = DEFAULT_GROUPS, seed: int = 1
) -> DataFrame:
    """Return each parish with its ``cantidad`` and k-means ``cluster_id``. All parishes are weighted equally."""
    parishes = _sparse_profiles(profiles)
    if not (num_partitions := math.ceil(parishes.count() / _PROFILES_PER_TASK)):
        return parishes.withColumn("cluster_id", lit(None).cast("int")).drop("profile")
    # Initial centroids are sampled by row position, so partitioning and sort order must depend only on the data.
    partitioned = parishes.repartition(
        num_partitions, "parish_code"
    ).sortWithinPartitions("parish_code")
    vector = from_json("profile", StructType().add("point", VectorUDT())).point
    features = checkpoint(partitioned).withColumn("point", vector)
    model = KMeans(
        k=groups, seed=seed, featuresCol="point", predictionCol="cluster_id"
    ).fit(features)
    return _fill_empty_clusters(model.transform(features), groups).drop(
        "profile", "point"
    )


def mean_profiles(profiles: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return each cluster's parish count and the mean share of every service it uses."""
    cluster_sizes = clustered.groupBy("cluster_id").agg(count("*").alias("parishes"))
    sums = (
        profiles.join(clustered, "parish_code")
        .groupBy("cluster_id", "servicio")
        .agg(F.sum("share").alias("share"))
    )
    return sums.join(cluster_sizes, "cluster_id").select(
        "cluster_id",
        "parishes",
        "servicio",
        (col("share") / col("parishes")).alias("mean_share"),
    )
