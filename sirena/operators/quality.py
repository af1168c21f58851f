"""Data quality checks for raw incidents and the legacy all-years table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    upper,
    when,
    year,
)

from sirena.functions.codes import CODE_WIDTH
from sirena.functions.dates import (
    month_key,
    month_index,
    month_start,
    parse_incident_date,
)
from sirena.functions.measures import total
from sirena.functions.text import (
    UNDELIMITED_PLACEHOLDER,
    ZERO_PLACEHOLDER,
    is_usable_name,
    normalize_name,
)
from sirena.operators.profiling import null_count
from sirena.operators.summaries import aggregate_by_year_and_overall, value_counts
from sirena.schema import FILE_KEY, INCIDENT_FIELDS
from sirena.storage import materialize


def _invalid_province_reason() -> Column:
    """Return the reason the stored, untrimmed province is invalid, or null if it is valid."""
    province = col("provincia")
    # Check the length first: upper-casing accented text is slow, and only a string of the same length can match.
    is_undelimited = (length(province) == len(UNDELIMITED_PLACEHOLDER)) & (
        upper(province) == UNDELIMITED_PLACEHOLDER.upper()
    )
    return (
        when(province.isNull(), "missing")
        .when(province == ZERO_PLACEHOLDER, "zero")
        .when(is_undelimited, "undelimited")
    )


def find_invalid_province_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose untrimmed province is null or a placeholder, with the ``reason``."""
    return raw.withColumn("reason", _invalid_province_reason()).filter(
        col("reason").isNotNull()
    )


def diagnose_files(raw: DataFrame, extra_column: str = "unnamed_7") -> DataFrame:
    """Count the values in ``extra_column``, invalid provinces by reason, and distinct raw codes in each raw file."""
    flagged = raw.withColumn("fault", _invalid_province_reason())
    reason = col("fault")
    return flagged.groupBy(*FILE_KEY).agg(
        count("*").alias("total_rows"),
        count(extra_column).alias("stray_values"),
        count_if(reason == "zero").alias("province_zero"),
        count_if(reason == "undelimited").alias("province_undelimited"),
        count_if(reason == "missing").alias("province_null"),
        count(reason).alias("rows_to_drop"),
        count_distinct("cod_parroquia").alias("distinct_codes"),
    )


def profile_nulls_by_stage(raw: DataFrame) -> DataFrame:
    """Profile nulls in the incident fields at the ``raw`` and ``clean`` stages, in a single scan."""
    # In the rows that cleaning keeps, the date is the only field that can become null.
    annotated = raw.withColumns(
        {"kept": is_usable_name("provincia"), "parsed": parse_incident_date("fecha")}
    )
    raw_fields = {field: ("string", col(field)) for field in INCIDENT_FIELDS}
    cleaned_fields = raw_fields | {"fecha": ("timestamp_ntz", col("parsed"))}
    profiles = [
        struct(lit(stage).alias("stage"), *null_count(field, dtype, value, row_filter))
        for stage, fields, row_filter in (
            ("raw", raw_fields, None),
            ("clean", cleaned_fields, col("kept")),
        )
        for field, (dtype, value) in fields.items()
    ]
    return annotated.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def province_domain_violations(cleaned: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the cleaned rows whose province is not a valid ``province_name`` in ``provinces``."""
    valid_names = provinces.select(
        normalize_name("province_name").alias("valid_name")
    ).distinct()
    # An anti join would be pushed down below the cleaning step, where it would normalize each province several times.
    joined = cleaned.join(valid_names, col("provincia") == col("valid_name"), "left")
    return joined.filter(col("valid_name").isNull()).drop("valid_name")


def find_misfiled_incidents(cleaned: DataFrame) -> DataFrame:
    """Return the rows dated outside their file's month, defined as the most frequent month in the file."""
    dated = materialize(cleaned.select("row_id", *FILE_KEY, "fecha")).dropna(
        subset="fecha"
    )
    month_counts = value_counts(dated, *FILE_KEY, month_start("fecha").alias("month"))
    file_months = month_counts.groupBy(*FILE_KEY).agg(
        F.max(struct("cantidad", "month"))["month"].alias("month")
    )
    with_file_month = dated.join(materialize(file_months), list(FILE_KEY)).select(
        *dated.columns,
        month_key("month").alias("file_month"),
        (month_index("month") - month_index("fecha")).alias("months_late"),
        (year("fecha") != col("source_year")).alias("other_year"),
    )
    return with_file_month.filter(col("months_late") != 0)


def check_code_suffixes(history: DataFrame) -> DataFrame:
    """Count official codes corrupted by being read as decimals (".0" suffix, lost leading zeros), per year and overall."""
    code = col("dpa_parroq")
    has_suffix = code.endswith(".0")
    is_short = length(code) - when(has_suffix, 2).otherwise(0) < CODE_WIDTH
    return aggregate_by_year_and_overall(
        value_counts(history, "source_year", "dpa_parroq"),
        total(where=code.isNotNull()).alias("codes"),
        total(where=has_suffix).alias("with_suffix"),
        (total(where=~has_suffix) == 0).alias("all_have_suffix"),
        total(where=is_short).alias("short_codes"),
    )


def summarize_source_files(incidents: DataFrame) -> DataFrame:
    """Return the row count, null date count and date range of each source file."""
    return incidents.groupBy(*FILE_KEY).agg(
        count("*").alias("cantidad"),
        (count("*") - count("fecha")).alias("sin_fecha"),
        F.min("fecha").alias("fecha_min"),
        F.max("fecha").alias("fecha_max"),
    )
