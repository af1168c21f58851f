"""Queries that clean and normalize the raw incidents."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import cleaning
from sirena.plans import audits
from sirena.plans.georeference import clean_and_report
from sirena.queries import inputs, sql
from sirena.schema import FILE_KEY, INCIDENT_FIELDS, NORM_PLACE_FIELDS
from sirena.sources.outputs import OutputFolder


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse dates, normalize names, repair parish codes and drop rows without a valid province."""
    cleaned = clean_and_report(
        inputs.raw(spark, data_dir), OutputFolder.at(spark, output_dir)
    )
    return cleaned.select("row_id", *FILE_KEY, *INCIDENT_FIELDS, *NORM_PLACE_FIELDS)


CLEAN_INCIDENTS_SQL = f"""
SELECT row_id, source_year, archivo_origen, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo,
       provincia AS prov_norm, canton AS canton_norm, parroquia AS parr_norm
FROM {sql.CLEANED}
"""


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw value in the five name columns to its normalized form."""
    return cleaning.count_name_spellings(inputs.raw(spark, data_dir))


NORMALIZE_NAMES_SQL = f"""
SELECT column_name, raw_value, {sql.normalized("raw_value")} AS normalized,
       nullif(nullif(normalized, '0'), 'zona no delimitada') AS usable_value, cantidad
FROM (SELECT column_name, raw_value, count(*) AS cantidad
      FROM incidents_raw UNPIVOT (raw_value FOR column_name IN (provincia, canton, parroquia, servicio, subtipo))
      GROUP BY ALL)
"""


def standardize_parish_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw parish code to its cleaned, padded, join key and numeric forms."""
    return cleaning.count_code_spellings(inputs.raw(spark, data_dir))


STANDARDIZE_PARISH_CODES_SQL = f"""
SELECT raw_code, {sql.cleaned_code("raw_code")} AS cleaned, {sql.padded_code("raw_code")} AS padded,
       {sql.join_key("padded")} AS join_key, {sql.parse_integer("raw_code")} AS as_integer,
       {sql.integer_part("cleaned")} AS as_number, cantidad
FROM (SELECT cod_parroquia AS raw_code, count(*) AS cantidad FROM incidents_raw GROUP BY ALL)
WHERE raw_code IS NOT NULL
"""


def parse_incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incident's date, keeping and flagging rows that fail to parse."""
    return cleaning.parse_dates(inputs.raw(spark, data_dir)).select(
        "row_id", "fecha", "outcome"
    )


PARSE_INCIDENT_DATES_SQL = f"""
SELECT row_id, {sql.incident_date("written")} AS fecha,
       CASE WHEN written IS NULL THEN 'missing' WHEN fecha IS NULL THEN 'invalid'
            WHEN trim(written) LIKE strftime(fecha, '%Y-%m-%d') || '%' THEN 'iso' ELSE 'day_first' END AS outcome
FROM (SELECT row_id, fecha AS written FROM incidents_raw)
"""


def sorted_incident_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all cleaned incidents in a deterministic global sort order, so that duplicates are adjacent."""
    return audits.export_sorted(
        inputs.cleaned(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


SORTED_INCIDENT_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY fecha, canton, parroquia, cod_parroquia, servicio, subtipo, row_id) AS posicion,
       row_id, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo
FROM {sql.CLEANED}
"""
