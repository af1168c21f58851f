"""Preparation and filtering of the official parish catalog, which has one edition per year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sirena.functions.codes import join_key
from sirena.functions.text import normalize_name
from sirena.operators.columns import require_columns
from sirena.schema import CATALOG_FIELDS, NORM_PLACE_FIELDS

_OFFICIAL_NAME_COLUMNS = ("dpa_despro", "dpa_descan", "dpa_despar")


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Select the required columns, and add normalized names and a ``parish_code`` join key.

    All rows are kept, including footnotes and duplicates. Every operator that takes a ``catalog`` expects this schema.
    """
    required = ("catalog_year", *CATALOG_FIELDS)
    return require_columns(catalog, required, "The parish catalog").select(
        *required,
        *(
            normalize_name(source).alias(target)
            for source, target in zip(_OFFICIAL_NAME_COLUMNS, NORM_PLACE_FIELDS)
        ),
        join_key("dpa_parroq").alias("parish_code"),
    )


def parish_entries(catalog: DataFrame) -> DataFrame:
    """Return the year, code and normalized names of rows with a parish code, which excludes footnotes."""
    return catalog.filter(col("parish_code").isNotNull()).select(
        "catalog_year", "parish_code", *NORM_PLACE_FIELDS
    )


def listed_codes(catalog: DataFrame) -> DataFrame:
    """Return the distinct parish codes of each edition."""
    return parish_entries(catalog).select("catalog_year", "parish_code").distinct()


def filter_edition(catalog: DataFrame, year: int) -> DataFrame:
    """Filter the catalog to the edition for ``year``."""
    return catalog.filter(col("catalog_year") == year)


def list_edition_years(catalog: DataFrame) -> list[int]:
    """Return the sorted years of the editions that list at least one parish."""
    return sorted(
        row.catalog_year
        for row in parish_entries(catalog).select("catalog_year").distinct().collect()
    )
