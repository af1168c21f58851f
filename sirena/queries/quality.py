"""Data quality checks on the raw incidents and the legacy incident history table."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import duplicates, profiling, quality, sketches
from sirena.operators.cleaning import clean_fields, filter_valid_province
from sirena.operators.matching import is_matched, match_raw
from sirena.operators.ordering import smallest_n_per_group
from sirena.operators.sampling import stratified_sample
from sirena.operators.summaries import value_counts
from sirena.plans import audits
from sirena.queries import inputs, sql
from sirena.schema import FILE_KEY, INCIDENT_FIELDS, PLACE_FIELDS
from sirena.sources.outputs import OutputFolder
from sirena.sources.tables import read_table


def diagnose_raw_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count extra-column values, invalid provinces by reason and distinct codes per raw file, before cleaning."""
    return audits.diagnose_raw_incidents(
        inputs.raw(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


DIAGNOSE_RAW_INCIDENTS_SQL = """
SELECT source_year, archivo_origen, count(*) AS total_rows, count(unnamed_7) AS stray_values,
       count(*) FILTER (provincia = '0') AS province_zero,
       count(*) FILTER (upper(provincia) = 'ZONA NO DELIMITADA') AS province_undelimited,
       count(*) FILTER (provincia IS NULL) AS province_null,
       province_zero + province_undelimited + province_null AS rows_to_drop,
       count(DISTINCT cod_parroquia) AS distinct_codes
FROM incidents_raw GROUP BY source_year, archivo_origen
"""


def preview_source_files(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` raw rows of each file, to inspect its date and code formats."""
    first_rows = smallest_n_per_group(
        inputs.raw(spark, data_dir), FILE_KEY, "row_id", n
    )
    return first_rows.select(*FILE_KEY, "posicion", "row_id", *INCIDENT_FIELDS)


PREVIEW_SOURCE_FILES_SQL = """
SELECT source_year, archivo_origen,
       CAST(row_number() OVER (PARTITION BY source_year, archivo_origen ORDER BY row_id) AS INTEGER) AS posicion,
       row_id, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo
FROM incidents_raw QUALIFY posicion <= 20
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type and null count of each incident field, before and after cleaning."""
    return quality.profile_nulls_by_stage(inputs.raw(spark, data_dir))


NULL_PROFILE_SQL = (
    f"WITH clean AS MATERIALIZED {sql.CLEANED}, raw AS (FROM incidents_raw) "
    + " UNION ALL ".join(f"""SELECT '{stage}' AS stage, '{column}' AS column_name,
               CASE WHEN typeof(any_value({column})) = 'TIMESTAMP' THEN 'timestamp' ELSE 'text' END AS data_type,
               count(*) AS total_rows, count(*) - count({column}) AS null_rows
        FROM {stage}""" for stage in ("raw", "clean") for column in INCIDENT_FIELDS)
)


def province_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw province value, including null, to show what cleaning must handle."""
    return value_counts(inputs.raw(spark, data_dir), "provincia")


PROVINCE_VALUE_COUNTS_SQL = (
    "SELECT provincia, count(*) AS cantidad FROM incidents_raw GROUP BY provincia"
)


def invalid_province_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose province is null or a placeholder, with the rejection reason."""
    invalid_rows = quality.find_invalid_province_rows(inputs.raw(spark, data_dir))
    return invalid_rows.select(
        "row_id", *FILE_KEY, *PLACE_FIELDS, "cod_parroquia", "reason"
    )


INVALID_PROVINCE_ROWS_SQL = """
SELECT row_id, source_year, archivo_origen, provincia, canton, parroquia, cod_parroquia,
       CASE WHEN provincia IS NULL THEN 'missing' WHEN provincia = '0' THEN 'zero' ELSE 'undelimited' END AS reason
FROM incidents_raw WHERE provincia IS NULL OR upper(provincia) IN ('0', 'ZONA NO DELIMITADA')
"""


def province_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned incidents whose province is not in the ``provinces`` reference table."""
    incidents = clean_fields(
        filter_valid_province(inputs.raw(spark, data_dir)), ["provincia"]
    )
    violations = quality.province_domain_violations(
        incidents, read_table(spark, data_dir, "provinces")
    )
    other_columns = ["canton", "cod_parroquia"]
    return clean_fields(violations, other_columns).select(
        "row_id", *FILE_KEY, "provincia", *other_columns
    )


PROVINCE_DOMAIN_VIOLATIONS_SQL = f"""
SELECT row_id, source_year, archivo_origen, provincia, canton, cod_parroquia
FROM {sql.CLEANED} WHERE provincia NOT IN (SELECT {sql.normalized("province_name")} FROM provinces)
"""


def stray_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unexpected eighth column for each file that populates it, with example values."""
    return profiling.profile_values(
        inputs.raw(spark, data_dir), "unnamed_7", by=FILE_KEY, order="row_id"
    )


STRAY_COLUMN_PROFILE_SQL = """
SELECT source_year, archivo_origen, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(sum(n) FILTER (unnamed_7 IS NOT NULL) AS BIGINT) AS non_null_rows, count(unnamed_7) AS distinct_values,
       (list(unnamed_7 ORDER BY first_id) FILTER (unnamed_7 IS NOT NULL))[:10] AS examples
FROM (SELECT source_year, archivo_origen, unnamed_7, count(*) AS n, min(row_id) AS first_id
      FROM incidents_raw GROUP BY ALL)
GROUP BY source_year, archivo_origen HAVING distinct_values > 0
"""


def duplicate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report all cleaned incidents with a duplicate event key, without deduplicating them."""
    return audits.report_duplicate_events(
        inputs.cleaned(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


DUPLICATE_EVENTS_SQL = f"""
SELECT row_id, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo,
       count(*) OVER (PARTITION BY fecha, canton, parroquia, cod_parroquia, servicio, subtipo) AS copies
FROM {sql.CLEANED} QUALIFY copies > 1
"""


def misfiled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving or misdated incidents that appear in another month's file."""
    return quality.find_misfiled_incidents(inputs.cleaned(spark, data_dir))


MISFILED_INCIDENTS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', fecha) AS own_month FROM {sql.CLEANED} WHERE fecha IS NOT NULL),
file_months AS (
    SELECT source_year, archivo_origen, own_month AS main_month
    FROM dated GROUP BY source_year, archivo_origen, own_month
    QUALIFY row_number() OVER (PARTITION BY source_year, archivo_origen ORDER BY count(*) DESC, own_month DESC) = 1)
SELECT row_id, source_year, archivo_origen, fecha, strftime(main_month, '%Y-%m') AS file_month,
       CAST(date_diff('month', own_month, main_month) AS INTEGER) AS months_late,
       year(fecha) <> source_year AS other_year
FROM dated JOIN file_months USING (source_year, archivo_origen) WHERE own_month <> main_month
"""


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of incidents, stratified by year and match status, for manual review."""
    incidents = match_raw(
        filter_valid_province(inputs.raw(spark, data_dir)),
        inputs.catalog(spark, data_dir),
    )
    rows = incidents.select(
        "row_id",
        "source_year",
        is_matched().alias("matched"),
        *PLACE_FIELDS,
        "cod_parroquia",
    )
    return clean_fields(
        stratified_sample(rows, ["source_year", "matched"], size, "row_id", seed),
        PLACE_FIELDS,
    )


SAMPLING_POPULATION_SQL = f"""
SELECT row_id, source_year, dpa_parroq IS NOT NULL AS found, provincia, canton, parroquia, cod_parroquia,
       count(*) OVER stratum AS stratum_rows, row_number() OVER (stratum ORDER BY row_id) AS place
FROM {sql.GEOREFERENCED} WINDOW stratum AS (PARTITION BY source_year, found)
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of codes, place names and records per year, as a cheap check on large loads."""
    return sketches.estimate_distinct_counts(inputs.raw(spark, data_dir))


EXACT_DISTINCT_COUNTS_SQL = """
SELECT coalesce(CAST(source_year AS VARCHAR), 'total') AS periodo, count(*) AS total_rows,
       count(DISTINCT cod_parroquia) AS codes, count(DISTINCT [provincia, canton, parroquia]) AS places,
       count(DISTINCT [provincia, canton, parroquia, cod_parroquia, fecha, servicio, subtipo]) AS records
FROM incidents_raw GROUP BY ROLLUP (source_year) ORDER BY periodo
"""


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reporting delay per province, to determine when a month's data is complete."""
    return sketches.estimate_reporting_delay(inputs.cleaned(spark, data_dir))


SORTED_DELAYS_SQL = f"""
SELECT provincia, list_sort(list(CAST(trunc(epoch(received_at - fecha)) AS BIGINT))) AS seconds
FROM {sql.CLEANED} WHERE fecha IS NOT NULL GROUP BY ALL
"""


def describe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the history table."""
    return profiling.describe(inputs.history(spark, data_dir))


_HISTORY_TEXT_COLUMNS = (
    "archivo_origen",
    "fecha",
    "provincia",
    "canton",
    "parroquia",
    "servicio",
    "subtipo",
    "prov_norm",
    "canton_norm",
    "parr_norm",
    "dpa_parroq",
)
DESCRIBE_HISTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(v) AS non_null_rows, count(*) - count(v) AS null_rows,
               CAST(min(v) AS VARCHAR) AS min_value, CAST(max(v) AS VARCHAR) AS max_value,
               avg(x) AS mean, stddev_samp(x) AS std_dev,
               list(x ORDER BY x)[1 + (count(x) - 1 + 2) // 4] AS p25,
               list(x ORDER BY x)[1 + (2 * (count(x) - 1) + 2) // 4] AS p50,
               list(x ORDER BY x)[1 + (3 * (count(x) - 1) + 2) // 4] AS p75
        FROM (SELECT {column} AS v, CAST({"NULL" if column in _HISTORY_TEXT_COLUMNS else column} AS DOUBLE) AS x
              FROM incident_history)"""
    for column in ("source_year", "cod_parroquia", *_HISTORY_TEXT_COLUMNS)
)


def code_suffix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all official codes in the history table have a ``.0`` suffix from being parsed as floats."""
    return quality.check_code_suffixes(inputs.history(spark, data_dir))


CODE_SUFFIX_CHECK_SQL = r"""
SELECT coalesce(CAST(source_year AS VARCHAR), 'total') AS periodo, count(dpa_parroq) AS codes,
       count(*) FILTER (dpa_parroq LIKE '%.0') AS with_suffix, codes = with_suffix AS all_have_suffix,
       count(*) FILTER (length(regexp_replace(dpa_parroq, '\.0$', '')) < 6) AS short_codes
FROM incident_history GROUP BY ROLLUP (source_year)
"""


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each source file in the history table."""
    return quality.summarize_source_files(inputs.history(spark, data_dir))


SOURCE_FILE_SUMMARY_SQL = """
SELECT source_year, archivo_origen, count(*) AS cantidad, count(*) FILTER (fecha IS NULL) AS sin_fecha,
       min(fecha) AS fecha_min, max(fecha) AS fecha_max
FROM incident_history GROUP BY ALL
"""


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect years that were loaded twice because a union read its own output."""
    return duplicates.double_count_audit(inputs.history(spark, data_dir))


DOUBLE_COUNT_AUDIT_SQL = """
SELECT source_year, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS records,
       count(*) FILTER (n % 2 = 1) AS odd_records, odd_records = 0 AS looks_doubled,
       CASE WHEN looks_doubled THEN total_rows // 2 ELSE 0 END AS surplus_rows,
       CAST(sum(yearly) AS BIGINT) AS rows_from_yearly_file
FROM (SELECT source_year, count(*) AS n,
             count(*) FILTER (ends_with(archivo_origen, '_completo_georreferenciado.csv')) AS yearly
      FROM incident_history
      GROUP BY source_year, fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo)
GROUP BY source_year
"""


def undo_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table without the duplicate copy of any year confirmed to have been loaded twice."""
    return duplicates.drop_double_loaded_rows(inputs.history(spark, data_dir))


UNDO_DOUBLE_LOADS_SQL = """
WITH tagged AS (SELECT *, ends_with(archivo_origen, '_completo_georreferenciado.csv') AS yearly FROM incident_history),
records AS (SELECT * EXCLUDE (archivo_origen) FROM tagged)
SELECT * EXCLUDE (yearly) FROM tagged
WHERE NOT yearly OR source_year IN (
    SELECT source_year FROM (FROM records EXCEPT ALL SELECT * REPLACE (NOT yearly AS yearly) FROM records))
"""
