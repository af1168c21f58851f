"""Geographic aggregations. Grouping by official code separates places with the same name and merges misspellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from sirena.functions.codes import LEVEL_WIDTHS, code_at_level, join_key
from sirena.functions.measures import total
from sirena.operators.catalog import listed_codes, parish_entries
from sirena.operators.catalog_history import find_recoding_links
from sirena.operators.components import connected_components
from sirena.operators.ordering import top_n_per_group
from sirena.operators.skew import with_group_stats
from sirena.operators.summaries import rollup_counts, count_by
from sirena.schema import NORM_PLACE_FIELDS, PLACE_FIELDS


def parish_counts(incidents: DataFrame, *by: str) -> DataFrame:
    """Count matched incidents per repaired ``parish_code``. Pre-aggregates so each stored code is repaired only once."""
    return rollup_counts(
        count_by(incidents, "dpa_parroq", *by),
        join_key("dpa_parroq").alias("parish_code"),
        *by,
    )


def _latest_name_agg(column: str) -> Column:
    """Build an aggregate that picks the non-null name from the latest edition, breaking ties by smallest name."""
    sort_key = struct((-col("catalog_year")).alias("age"), col(column).alias("name"))
    return F.min(when(col(column).isNotNull(), sort_key))["name"]


def _explode_geo_levels(**level_columns: dict[str, str]) -> Column:
    """Explode into one row per level with ``nivel``, ``codigo`` and that level's column from each keyword mapping."""
    levels = [
        struct(
            lit(level).alias("nivel"),
            code_at_level("parish_code", level).alias("codigo"),
            *(
                col(columns[level]).alias(name)
                for name, columns in level_columns.items()
            ),
        )
        for level in LEVEL_WIDTHS
    ]
    return inline(array(*levels))


def build_geographic_rollup(incidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count incidents per parish, canton and province code, labeled with the latest official name."""
    counts = rollup_counts(
        parish_counts(incidents).select(_explode_geo_levels(), "cantidad"),
        "nivel",
        "codigo",
    )
    entries = parish_entries(catalog).select(
        "catalog_year",
        _explode_geo_levels(nombre=dict(zip(PLACE_FIELDS, NORM_PLACE_FIELDS))),
    )
    names = entries.groupBy("nivel", "codigo").agg(
        _latest_name_agg("nombre").alias("nombre")
    )
    return counts.join(names, ["nivel", "codigo"], "left").select(
        "nivel", "codigo", "nombre", "cantidad"
    )


def top_subtypes_per_canton(incidents: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most frequent incident subtypes in each canton, along with the canton's total."""
    canton_key = ["provincia", "canton"]
    counts = count_by(incidents, *canton_key, "subtipo")
    top = top_n_per_group(counts, canton_key, [desc("cantidad"), "subtipo"], n)
    totals = counts.groupBy(*canton_key).agg(F.sum("cantidad").alias("canton_total"))
    return top.join(totals, canton_key).select(
        *canton_key, "posicion", "subtipo", "cantidad", "canton_total"
    )


def find_parishes_without_incidents(
    incidents: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each edition's parishes with no incidents in that year's files, with their activity in other years."""
    source_year = col("source_year")
    catalog_year = col("catalog_year")
    activity = (
        listed_codes(catalog)
        .join(parish_counts(incidents, "source_year"), "parish_code", "left")
        .groupBy("catalog_year", "parish_code")
        .agg(
            total(where=source_year == catalog_year).alias("own_rows"),
            total().alias("other_years_rows"),
            F.max(when(source_year < catalog_year, source_year)).alias(
                "last_active_year"
            ),
        )
    )
    return activity.filter(col("own_rows") == 0).drop("own_rows")


def build_parish_code_lineage(incidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each catalog code to its lineage (all codes the same parish has had), with incident counts for both."""
    components = connected_components(find_recoding_links(catalog)).withColumnRenamed(
        "node", "parish_code"
    )
    codes = (
        parish_entries(catalog)
        .select("parish_code")
        .distinct()
        .join(components, "parish_code", "left")
        .join(parish_counts(incidents), "parish_code", "left")
        .select(
            "parish_code",
            coalesce("root", "parish_code").alias("lineage_code"),
            "cantidad",
        )
        .fillna({"cantidad": 0})
    )
    stats = {"lineage_size": count("*"), "lineage_rows": F.sum("cantidad")}
    return with_group_stats(
        codes, ["lineage_code"], stats, spread_by="parish_code"
    ).select("parish_code", "lineage_code", "lineage_size", "cantidad", "lineage_rows")


def build_boundary_layer(
    incidents: DataFrame, catalog: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Enrich each boundary (``dpa_parroq``, ``geometry``) with its official names and incident count.

    Boundaries without incidents get a count of 0, and incidents without a boundary get a null geometry, so
    the layer drops neither parishes nor incidents.
    """
    geometries = boundaries.select(
        join_key("dpa_parroq").alias("parish_code"), "geometry"
    ).dropna(subset="parish_code")
    names = (
        parish_entries(catalog)
        .groupBy("parish_code")
        .agg(
            *(
                _latest_name_agg(norm_field).alias(field)
                for norm_field, field in zip(NORM_PLACE_FIELDS, PLACE_FIELDS)
            )
        )
    )
    layer = geometries.join(parish_counts(incidents), "parish_code", "full").join(
        names, "parish_code", "left"
    )
    return layer.fillna({"cantidad": 0}).select(
        "parish_code", *PLACE_FIELDS, "cantidad", "geometry"
    )
