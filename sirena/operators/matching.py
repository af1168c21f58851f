"""Georeferencing: matching each incident's parish code against the official catalog.

Catalog codes are deduplicated, so a code listed twice never causes join fan-out. No broadcast hint is
used: Spark broadcasts the codes when they fit under its threshold, which avoids shuffling the
incidents, and otherwise runs a shuffle join whose skewed partitions adaptive query execution splits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sirena.functions.codes import join_key
from sirena.functions.expressions import isolate_codegen
from sirena.operators.catalog import filter_edition, listed_codes
from sirena.operators.cleaning import (
    clean_fields,
    filter_valid_province,
    count_with_valid_province,
    with_incident_fields,
)
from sirena.schema import FILE_KEY, FINAL_FIELDS, NAME_FIELDS

MATCHED_COLUMNS = ("row_id", *FILE_KEY, *FINAL_FIELDS)


def is_matched() -> Column:
    """Return a predicate that is true for rows with an official parish code."""
    return col("dpa_parroq").isNotNull()


def match_catalog(
    cleaned: DataFrame, catalog: DataFrame, catalog_year: int | None = None
) -> DataFrame:
    """Convert ``cod_parroquia`` to its join key and add ``dpa_parroq``: the key if it is in the catalog, else null.

    Rows are matched to the edition of their ``source_year``, or all to ``catalog_year`` if that is given.
    Dates and names are not used for matching.
    """
    codes = listed_codes(
        catalog if catalog_year is None else filter_edition(catalog, catalog_year)
    )
    # Catalog codes are never null, so this is equivalent to plain equality. With "=", however, Spark would infer
    # a not-null filter and compute every join key a second time to evaluate it.
    join_condition = col("cod_parroquia").eqNullSafe(col("dpa_parroq"))
    if catalog_year is None:
        join_condition &= col("source_year") == col("catalog_year")
    keyed = cleaned.drop("dpa_parroq").withColumn(
        "cod_parroquia", isolate_codegen(join_key("cod_parroquia"))
    )
    return keyed.join(
        codes.withColumnRenamed("parish_code", "dpa_parroq"), join_condition, "left"
    ).drop("catalog_year")


def match_raw(
    raw: DataFrame, catalog: DataFrame, catalog_year: int | None = None
) -> DataFrame:
    """Repair and match the parish code of raw rows, leaving their other fields unchanged."""
    return match_catalog(clean_fields(raw, ["cod_parroquia"]), catalog, catalog_year)


def clean_and_match(
    raw: DataFrame, catalog: DataFrame, catalog_year: int | None = None
) -> DataFrame:
    """Match raw rows and clean the incident fields that are present, without dropping any rows.

    Names and dates are cleaned after the join, so filtering on the match result avoids cleaning discarded rows.
    """
    return clean_fields(match_raw(raw, catalog, catalog_year), ["fecha", *NAME_FIELDS])


def georeference(
    raw: DataFrame, catalog: DataFrame, catalog_year: int | None = None
) -> DataFrame:
    """Return cleaned incidents with their official code, or null if unmatched. Supports batch and streaming input."""
    return clean_and_match(
        filter_valid_province(with_incident_fields(raw)), catalog, catalog_year
    )


def count_georeferenced(
    raw: DataFrame, catalog: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like ``georeference``, but pre-aggregated for count-only reports: each row has its count in ``cantidad``.

    Raw rows are first counted by year, province, code and ``columns``, so the expensive cleaning runs once
    per distinct combination of raw values rather than once per incident.
    """
    return clean_and_match(
        count_with_valid_province(raw, "source_year", "cod_parroquia", *columns),
        catalog,
    )


def select_final_incidents(history: DataFrame) -> DataFrame:
    """Filter an all-years table to the matched rows that make up the final dataset, leaving them as stored."""
    return history.filter(is_matched())


def finalize(history: DataFrame) -> DataFrame:
    """Build the final dataset: matched rows with a repaired official code and no helper or lineage columns."""
    return (
        select_final_incidents(history)
        .withColumn("dpa_parroq", join_key("dpa_parroq"))
        .select(*FINAL_FIELDS)
    )
