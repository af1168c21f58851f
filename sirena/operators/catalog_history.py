"""Change detection and version history (SCD Type 2) across parish catalog editions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    row_number,
    struct,
    when,
)

from sirena.operators.catalog import filter_edition, list_edition_years, parish_entries
from sirena.operators.ordering import top_n_per_group
from sirena.schema import NORM_PLACE_FIELDS

VERSION_SCHEMA = (
    "parish_code string, valid_from int, valid_to int, "
    "prov_norm string, canton_norm string, parr_norm string, is_current boolean"
)


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Return the parishes ``added``, ``removed`` or ``renamed`` in each edition relative to the previous one."""
    years = lit(list_edition_years(catalog)).cast("array<int>")
    next_year = get(years, array_position(years, col("catalog_year")).cast("int"))
    # Emit each entry twice: as the new side of its own edition's diff, and as the old side of the next edition's.
    exploded = parish_entries(catalog).withColumn(
        "compared_in", explode(array("catalog_year", next_year))
    )
    is_new = col("compared_in") == col("catalog_year")
    diff = (
        exploded.filter(col("compared_in") > get(years, 0))
        .groupBy("compared_in", "parish_code")
        .agg(
            bool_or(~is_new).alias("was_listed"),
            bool_or(is_new).alias("is_listed"),
            F.min(when(~is_new, col("parr_norm"))).alias("old_name"),
            F.min(when(is_new, col("parr_norm"))).alias("new_name"),
        )
    )
    change_type = (
        when(~col("was_listed"), "added")
        .when(~col("is_listed"), "removed")
        .when(col("old_name") != col("new_name"), "renamed")
    )
    return diff.select(
        col("compared_in").alias("catalog_year"),
        "parish_code",
        change_type.alias("change"),
        "old_name",
        "new_name",
    ).filter(col("change").isNotNull())


def _deduplicate_entries(catalog: DataFrame) -> DataFrame:
    sort_order = [asc_nulls_last(name) for name in reversed(NORM_PLACE_FIELDS)]
    return top_n_per_group(
        parish_entries(catalog), ["parish_code", "catalog_year"], sort_order, 1
    ).drop("posicion")


def parish_versions(catalog: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one version per parish code and run of consecutive editions in ``years`` with unchanged names."""
    editions = lit(list(years)).cast("array<int>")
    entries = _deduplicate_entries(
        catalog.filter(array_contains(editions, col("catalog_year")))
    )
    # Gaps and islands: the edition's position minus the row number is constant within a run.
    run_id = array_position(editions, col("catalog_year")) - row_number().over(
        Window.partitionBy("parish_code", *NORM_PLACE_FIELDS).orderBy("catalog_year")
    )
    versions = (
        entries.withColumn("run", run_id)
        .groupBy("parish_code", *NORM_PLACE_FIELDS, "run")
        .agg(
            F.min("catalog_year").alias("valid_from"),
            F.max("catalog_year").alias("valid_to"),
        )
    )
    is_current = col("valid_to") == array_max(editions)
    return versions.select(
        "parish_code",
        "valid_from",
        "valid_to",
        *NORM_PLACE_FIELDS,
        is_current.alias("is_current"),
    )


def merge_edition(
    versions: DataFrame, catalog: DataFrame, year: int, previous_year: int | None
) -> DataFrame:
    """Upsert the ``year`` edition, which follows ``previous_year``, into ``versions``. The merge is idempotent."""
    merge_key = struct("parish_code", *NORM_PLACE_FIELDS).alias("identity")
    incoming = _deduplicate_entries(filter_edition(catalog, year)).select(
        merge_key, lit(True).alias("open"), "catalog_year"
    )
    is_open = col("valid_to") >= (year if previous_year is None else previous_year)
    existing = versions.select(
        merge_key, is_open.alias("open"), "valid_from", "valid_to"
    )
    return existing.join(incoming, ["identity", "open"], "full").select(
        "identity.parish_code",
        coalesce("valid_from", "catalog_year").alias("valid_from"),
        coalesce("catalog_year", "valid_to").alias("valid_to"),
        *(f"identity.{name}" for name in NORM_PLACE_FIELDS),
        col("catalog_year").isNotNull().alias("is_current"),
    )


def find_recoding_links(catalog: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that connect a parish's old code to its new one.

    A code removed after one year is linked to a code added the next year with the same province and
    parish name. If several codes match, each is linked to the smallest instead of to all the others.
    """
    year = col("catalog_year")
    listed_years = collect_set("catalog_year").over(Window.partitionBy("parish_code"))
    entries = (
        parish_entries(catalog)
        .drop("canton_norm")
        .distinct()
        .withColumn("listed_years", listed_years)
    )
    removed_after = when(~array_contains("listed_years", year + 1), year)
    added_after = when(~array_contains("listed_years", year - 1), year - 1)
    join_keys = ["last_year", "prov_norm", "parr_norm"]
    events = entries.withColumn(
        "last_year", explode(array(removed_after, added_after))
    ).dropna(subset=join_keys)
    recodings = (
        events.groupBy(*join_keys)
        .agg(
            F.min("parish_code").alias("b"),
            (F.min(year) < F.max(year)).alias("has_both_sides"),
        )
        .filter("has_both_sides")
    )
    return events.join(recodings, join_keys).select(col("parish_code").alias("a"), "b")
