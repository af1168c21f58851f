"""Cluster spelling variants of parish names so that rankings by name count each parish once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, monotonically_increasing_id

from sirena.functions.measures import most_frequent
from sirena.operators.cleaning import clean_fields, count_with_valid_province
from sirena.operators.columns import with_pushdown_barrier
from sirena.operators.components import connected_components
from sirena.operators.similarity import find_single_edit_edges
from sirena.operators.skew import with_group_stats
from sirena.operators.summaries import rollup_counts
from sirena.schema import PLACE_FIELDS
from sirena.storage import checkpoint


def count_named_places(raw: DataFrame) -> DataFrame:
    """Count cleaned rows per province, canton and parish name, where all three are non-empty."""
    counts = rollup_counts(
        clean_fields(count_with_valid_province(raw, "canton", "parroquia")),
        *PLACE_FIELDS
    )
    return with_pushdown_barrier(counts, PLACE_FIELDS).filter(
        "provincia != '' AND canton != '' AND parroquia != ''"
    )


def cluster_name_variants(places: DataFrame) -> DataFrame:
    """Cluster each canton's parish names into connected components, linking names at edit distance 1.

    Adds each cluster's most frequent spelling, variant count and incident count.
    """
    nodes = checkpoint(places.withColumn("node", monotonically_increasing_id()))
    components = connected_components(
        find_single_edit_edges(nodes, ["provincia", "canton"], "parroquia", "node")
    )
    clustered = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    stats = {
        "canonical_name": most_frequent("parroquia"),
        "group_variants": count("*"),
        "group_rows": F.sum("cantidad"),
    }
    return with_group_stats(clustered, ["root"], stats, spread_by="node").drop(
        "node", "root"
    )
