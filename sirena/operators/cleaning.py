"""Cleaning of raw incidents, and data quality reports on how values are transformed."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from sirena.functions import codes
from sirena.functions.dates import date_parse_status, parse_incident_date
from sirena.functions.expressions import isolate_codegen
from sirena.functions.measures import total
from sirena.functions.text import is_usable_name, normalize_name, usable_name
from sirena.operators.columns import require_columns, add_missing_string_columns
from sirena.operators.summaries import count_by, value_counts
from sirena.schema import (
    INCIDENT_FIELDS,
    NAME_FIELDS,
    NORM_PLACE_FIELDS,
    PLACE_FIELDS,
    REQUIRED_FIELDS,
)

_CLEANERS = {
    "fecha": parse_incident_date,
    "cod_parroquia": codes.repair_code,
    **dict.fromkeys(NAME_FIELDS, normalize_name),
}


def with_incident_fields(raw: DataFrame) -> DataFrame:
    """Validate that the required fields are present, and add missing optional fields as nulls."""
    return add_missing_string_columns(
        require_columns(raw, REQUIRED_FIELDS, "The incident table"), INCIDENT_FIELDS
    )


def filter_valid_province(raw: DataFrame) -> DataFrame:
    """Keep the raw rows whose province is neither null nor a placeholder."""
    return raw.filter(is_usable_name("provincia"))


def count_with_valid_province(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Count rows with a valid province by raw province and ``columns``. Validation runs per group, not per row."""
    valid_count = when(is_usable_name("provincia"), count("*")).alias("cantidad")
    return (
        raw.groupBy("provincia", *columns)
        .agg(valid_count)
        .filter(col("cantidad").isNotNull())
    )


def clean_fields(df: DataFrame, fields: Iterable[str] = INCIDENT_FIELDS) -> DataFrame:
    """Parse the date, normalize names and repair the parish code, for the ``fields`` present in ``df``."""
    existing = {column.lower() for column in df.columns}
    return df.withColumns(
        {
            field: isolate_codegen(_CLEANERS[field](field))
            for field in fields
            if field in existing
        }
    )


def with_catalog_name_columns(cleaned: DataFrame) -> DataFrame:
    """Copy the cleaned place names into columns named after the catalog's normalized name columns."""
    return cleaned.withColumns(
        {target: col(source) for target, source in zip(NORM_PLACE_FIELDS, PLACE_FIELDS)}
    )


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Clean every incident field and drop the rows without a valid province.

    Other columns pass through. Rows are not deduplicated, since identical rows may be separate incidents.
    """
    return with_catalog_name_columns(
        clean_fields(filter_valid_province(with_incident_fields(raw)))
    )


def count_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return one row with the row counts before and after cleaning, and the number of rows dropped."""
    is_valid = is_usable_name("provincia")
    return value_counts(raw, "provincia").agg(
        total().alias("rows_before"),
        total(where=is_valid).alias("rows_after"),
        total(where=~is_valid).alias("rows_dropped"),
    )


def count_name_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw spelling of each name field, with its normalized form and row count."""
    unpivoted = raw.unpivot([], list(NAME_FIELDS), "column_name", "raw_value")
    return count_by(unpivoted, "column_name", "raw_value").select(
        "column_name",
        "raw_value",
        normalize_name("raw_value").alias("normalized"),
        usable_name("raw_value").alias("usable_value"),
        "cantidad",
    )


def count_code_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw parish code, with the forms that the jobs derive from it and its row count."""
    code_counts = count_by(
        raw.select(col("cod_parroquia").alias("raw_code")), "raw_code"
    )
    return code_counts.withColumns(
        {
            "cleaned": codes.clean_code("raw_code"),
            "padded": codes.repair_code("raw_code"),
        }
    ).select(
        "raw_code",
        "cleaned",
        "padded",
        codes.join_key("padded").alias("join_key"),
        codes.code_as_integer("raw_code").alias("as_integer"),
        codes.code_as_number("cleaned").alias("as_number"),
        "cantidad",
    )


def parse_dates(raw: DataFrame) -> DataFrame:
    """Parse ``fecha`` and add the parse status as ``outcome``. Rows that fail to parse are kept."""
    parsed = raw.withColumn("_parsed", parse_incident_date("fecha"))
    return parsed.withColumns(
        {"outcome": date_parse_status("fecha", "_parsed"), "fecha": col("_parsed")}
    ).drop("_parsed")
