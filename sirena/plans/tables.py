"""Import the year folders into the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    get,
    lit,
    lpad,
    make_dt_interval,
    struct,
    unix_seconds,
    upper,
    when,
)

from sirena.functions.codes import LEVEL_WIDTHS, code_as_integer, trim_white_space
from sirena.functions.dates import epoch
from sirena.functions.fields import written_headers
from sirena.functions.text import PLACEHOLDERS
from sirena.operators.cleaning import with_catalog_name_columns
from sirena.operators.matching import georeference
from sirena.plans.consolidate import union_monthly_outputs
from sirena.plans.ingest import (
    RAW_COLUMNS,
    RawFiles,
    load_catalog,
    raw_headers,
    warn_if_none,
)
from sirena.schema import (
    CATALOG_FIELDS,
    FILE_KEY,
    INCIDENT_FIELDS,
    OUTPUT_FIELDS,
    header,
)
from sirena.session import run_concurrently
from sirena.sources.manifest import list_files
from sirena.sources.outputs import OutputFolder
from sirena.sources.workbooks import read_workbooks
from sirena.storage import scratch_scope


def _build_province_lookup(catalog: DataFrame) -> DataFrame:
    """Map each province code to its name in the latest edition that lists it, breaking ties alphabetically."""
    code = trim_white_space("dpa_provin")
    valid = catalog.filter(
        code.rlike(r"^[0-9]{1,2}\z") & ~col("prov_norm").isin("", *PLACEHOLDERS)
    )
    latest_name = F.min(
        struct((-col("catalog_year")).alias("age"), "prov_norm")
    ).prov_norm
    padded_code = lpad(code, LEVEL_WIDTHS["provincia"], "0").alias("province_code")
    return valid.groupBy(padded_code).agg(upper(latest_name).alias("province_name"))


def _build_raw_incidents(raw_files: RawFiles, time_zone: str) -> DataFrame:
    modified_at_utc = epoch() + make_dt_interval(secs=unix_seconds("modified_at"))
    files = raw_files.status.select(
        *FILE_KEY,
        convert_timezone(lit("UTC"), lit(time_zone), modified_at_utc).alias(
            "received_at"
        ),
        (get(written_headers("header_line", "separator"), 7) == "").alias(
            "has_stray_column"
        ),
    )
    rows = raw_files.accepted.numbered_rows(
        {**RAW_COLUMNS, "unnamed_7": header("unnamed_7")}
    ).join(files, list(FILE_KEY))
    unnamed_column = when(col("has_stray_column"), col("unnamed_7")).alias("unnamed_7")
    return rows.select(
        "row_id", *FILE_KEY, "received_at", *INCIDENT_FIELDS, unnamed_column
    )


def import_folders(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    time_zone: str = "UTC",
    history_from_raw: bool = False,
) -> DataFrame:
    """Build the tables for the built-in queries from the year folders, overwriting any previous import.

    Writes ``incidents_raw``, ``incident_history``, ``catalog_workbooks``, ``parish_catalog`` and ``provinces``.
    A file's ``received_at`` is its modification time in ``time_zone``. The history is the union of the monthly
    outputs in the folders or, with ``history_from_raw``, is rebuilt by matching the raw rows. Rejected input
    is recorded in the ``import`` subfolder. Returns each raw file's status.
    """
    output = OutputFolder.at(spark, data_dir)
    audit_output = output.subfolder("import")
    files = list_files(spark, input_dir)

    def import_catalog() -> DataFrame:
        catalog, _ = load_catalog(
            output.write_table("catalog_workbooks.parquet", read_workbooks(files)),
            audit_output,
        )
        unnamed_column = lit(None).cast("string").alias("unnamed_0")
        output.write_table(
            "parish_catalog.parquet",
            catalog.select("catalog_year", unnamed_column, *CATALOG_FIELDS),
        )
        output.write_table("provinces.parquet", _build_province_lookup(catalog))
        return catalog

    def import_raw() -> tuple[DataFrame, DataFrame]:
        raw_files = RawFiles.check(raw_headers(files, input_dir))
        warn_if_none(raw_files.accepted, input_dir)
        raw = output.write_table(
            "incidents_raw.parquet", _build_raw_incidents(raw_files, time_zone)
        )
        return raw, raw_files.record(audit_output)

    with scratch_scope(spark):
        catalog, (raw, status) = run_concurrently(spark, import_catalog, import_raw)
        if history_from_raw:
            history = with_catalog_name_columns(georeference(raw, catalog))
        else:
            history = union_monthly_outputs(spark, input_dir, audit_output)
        typed_history = history.withColumn(
            "cod_parroquia", code_as_integer("cod_parroquia")
        )
        output.write_table(
            "incident_history.parquet", typed_history.select(*FILE_KEY, *OUTPUT_FIELDS)
        )
    return status
