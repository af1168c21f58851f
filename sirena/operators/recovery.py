"""Recovery and validation of missing or suspect codes, using catalog names and other catalog editions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
)

from sirena.functions.codes import join_key
from sirena.functions.text import PLACEHOLDERS, is_usable_name, null_if_empty
from sirena.operators.catalog import listed_codes, parish_entries
from sirena.operators.cleaning import clean_fields
from sirena.operators.matching import count_georeferenced, is_matched
from sirena.operators.similarity import edit_distance_join
from sirena.operators.summaries import rollup_counts
from sirena.schema import NORM_PLACE_FIELDS, PLACE_FIELDS
from sirena.storage import checkpoint

MAX_SUGGESTION_DISTANCE = 3


def recover_codes_by_name(georeferenced: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up unmatched rows by their three place names in the catalog edition of their year.

    Adds the number of ``candidates``, the ``outcome`` and, if there is exactly one candidate, the ``recovered_code``.
    """
    name_columns = [
        col(norm_field).alias(field)
        for norm_field, field in zip(NORM_PLACE_FIELDS, PLACE_FIELDS)
    ]
    has_all_names = least(*NORM_PLACE_FIELDS) != ""
    codes_by_name = (
        parish_entries(catalog)
        .groupBy(col("catalog_year").alias("source_year"), *name_columns)
        .agg(
            when(has_all_names, count_distinct("parish_code")).alias("candidates"),
            F.min("parish_code").alias("recovered_code"),
        )
    )
    candidate_count = coalesce("candidates", lit(0))
    outcome = (
        when(candidate_count == 0, "not_found")
        .when(candidate_count == 1, "recovered")
        .otherwise("ambiguous")
    )
    recovered_code = when(candidate_count == 1, col("recovered_code"))
    joined = georeferenced.filter(~is_matched()).join(
        codes_by_name, ["source_year", *PLACE_FIELDS], "left"
    )
    return joined.withColumns(
        {
            "candidates": candidate_count,
            "outcome": outcome,
            "recovered_code": recovered_code,
        }
    )


def suggest_catalog_matches(
    raw: DataFrame, catalog: DataFrame, max_distance: int = MAX_SUGGESTION_DISTANCE
) -> DataFrame:
    """Suggest the closest catalog name in the same province and year for each unmatched parish, breaking ties by code."""
    blocking_keys = ["source_year", "provincia"]
    unmatched = count_georeferenced(raw, catalog, "parroquia").filter(~is_matched())
    names = checkpoint(rollup_counts(unmatched, *blocking_keys, "parroquia")).filter(
        col("parroquia") != ""
    )
    entries = parish_entries(catalog).select(
        col("catalog_year").alias("source_year"),
        col("prov_norm").alias("provincia"),
        "parish_code",
        "parr_norm",
    )
    candidates = edit_distance_join(
        names, entries, blocking_keys, "parroquia", "parr_norm", max_distance
    )
    best_matches = candidates.groupBy(*blocking_keys, "parroquia").agg(
        F.min(struct("distance", "parish_code", "parr_norm")).alias("best")
    )
    return names.join(best_matches, [*blocking_keys, "parroquia"], "left").select(
        *names.columns,
        col("best.parish_code").alias("suggested_code"),
        col("best.parr_norm").alias("suggested_name"),
        "best.distance",
    )


def rematch_nearest_catalog(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each unmatched code and year, find the nearest edition that lists the code, preferring the earlier on ties."""
    unmatched = count_georeferenced(raw.dropna(subset="cod_parroquia"), catalog).filter(
        ~is_matched()
    )
    counts = rollup_counts(unmatched, "source_year", "cod_parroquia")
    candidates = counts.join(
        listed_codes(catalog), col("cod_parroquia") == col("parish_code"), "left"
    )
    sort_key = struct(F.abs(col("catalog_year") - col("source_year")), "catalog_year")
    nearest = candidates.groupBy(*counts.columns).agg(
        min_by("catalog_year", sort_key).alias("nearest_year")
    )
    status = (
        when(col("nearest_year").isNull(), "never_listed")
        .when(col("nearest_year") < col("source_year"), "outdated")
        .otherwise("not_yet_listed")
    )
    return nearest.withColumn("verdict", status)


def find_name_code_conflicts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return matched places whose names conflict with their code's catalog entry, with the first conflicting level."""
    join_keys = ["source_year", "dpa_parroq"]
    places = rollup_counts(
        count_georeferenced(raw, catalog, "canton", "parroquia"),
        *join_keys,
        *PLACE_FIELDS,
    )
    # A code has one official name per level, or a few if it is duplicated within an edition.
    official_names = (
        parish_entries(catalog)
        .groupBy(
            col("catalog_year").alias("source_year"),
            col("parish_code").alias("dpa_parroq"),
        )
        .agg(
            *(
                collect_set(null_if_empty(norm_field)).alias(norm_field)
                for norm_field in NORM_PLACE_FIELDS
            )
        )
    )

    def flag_conflict(level: str, norm_field: str) -> Column:
        return when(
            (col(level) != "")
            & (size(norm_field) > 0)
            & ~array_contains(norm_field, col(level)),
            level,
        )

    conflict_level = coalesce(*map(flag_conflict, PLACE_FIELDS, NORM_PLACE_FIELDS))
    conflicts = places.join(official_names, join_keys).select(
        *join_keys, *PLACE_FIELDS, conflict_level.alias("conflict_level"), "cantidad"
    )
    return conflicts.filter(col("conflict_level").isNotNull())


def resolve_codes(georeferenced: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each unmatched row with its best official code, ``resolved_code``, and the resolution ``method``.

    ``by_name``: the three place names identify one parish in the row's own edition. The fallback is
    ``other_edition``: another edition lists the reported code under the row's province and parish name.
    A match on the code alone is not trusted, since a typo often produces another valid code.
    """
    join_condition = (
        (col("cod_parroquia") == col("parish_code"))
        & (col("provincia") == col("prov_norm"))
        & (col("parroquia") == col("parr_norm"))
    )
    all_entries = (
        parish_entries(catalog)
        .select("parish_code", "prov_norm", "parr_norm")
        .distinct()
    )
    method = (
        when(col("recovered_code").isNotNull(), "by_name")
        .when(col("parish_code").isNotNull(), "other_edition")
        .otherwise("unresolved")
    )
    resolved_code = coalesce("recovered_code", "parish_code").alias("resolved_code")
    candidates = recover_codes_by_name(georeferenced, catalog).join(
        all_entries, join_condition, "left"
    )
    return candidates.select(
        *georeferenced.columns, resolved_code, method.alias("method")
    )


def recover_dropped_provinces(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recover the province of each row that cleaning drops by looking up its code in the edition of its year.

    The ``outcome`` is ``recovered`` if exactly one province is found, else ``ambiguous`` or ``not_found``.
    ``names_agree`` is a cross-check: it is true if an entry for the code also has the row's canton and parish.
    """
    province = when(~col("prov_norm").isin("", *PLACEHOLDERS), col("prov_norm"))
    has_names = (col("canton_norm") != "") & (col("parr_norm") != "")
    # A code has one entry, or a few if it is duplicated within an edition.
    entries_by_code = (
        parish_entries(catalog)
        .groupBy(
            col("catalog_year").alias("source_year"),
            col("parish_code").alias("cod_parroquia"),
        )
        .agg(
            collect_set(province).alias("candidates"),
            collect_set(when(has_names, array("canton_norm", "parr_norm"))).alias(
                "names"
            ),
        )
    )
    dropped = clean_fields(
        raw.filter(~is_usable_name("provincia")),
        ["cod_parroquia", "canton", "parroquia"],
    )
    keyed = dropped.withColumn("cod_parroquia", join_key("cod_parroquia"))
    candidate_count = array_size("candidates")
    return keyed.join(entries_by_code, ["source_year", "cod_parroquia"], "left").select(
        "row_id",
        "source_year",
        "cod_parroquia",
        when(candidate_count == 1, "recovered")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("not_found")
        .alias("outcome"),
        when(candidate_count == 1, get("candidates", 0)).alias("recovered_provincia"),
        coalesce(
            array_contains("names", array("canton", "parroquia")), lit(False)
        ).alias("names_agree"),
    )
