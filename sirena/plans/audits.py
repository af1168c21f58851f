"""Data quality audits and exports that write tables for manual review."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when

from sirena.operators import duplicates, quality
from sirena.operators.ordering import add_row_number, smallest_n_per_group
from sirena.operators.profiling import profile_nulls
from sirena.operators.summaries import value_counts
from sirena.schema import EVENT_KEY, FILE_KEY, INCIDENT_FIELDS, PLACE_FIELDS
from sirena.session import run_concurrently
from sirena.sources.outputs import OutputFolder
from sirena.storage import checkpoint, materialized, scratch_scope

EXAMPLES_PER_FILE = 20


def diagnose_raw_incidents(raw: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the per-file ``diagnosis``; also write ``province_values`` and ``examples`` of invalid rows."""
    invalid = quality.find_invalid_province_rows(raw).select(
        *FILE_KEY, "row_id", *PLACE_FIELDS, "cod_parroquia", "reason"
    )
    with scratch_scope(output.spark):
        diagnosis, *_ = run_concurrently(
            output.spark,
            lambda: output.write_table("diagnosis", quality.diagnose_files(raw)),
            lambda: output.write_table(
                "province_values", value_counts(raw, "provincia")
            ),
            lambda: output.write_table(
                "examples",
                smallest_n_per_group(invalid, FILE_KEY, "row_id", EXAMPLES_PER_FILE),
            ),
        )
    return diagnosis


def report_duplicate_events(cleaned: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the ``duplicate_events`` table, and report its row count."""
    with scratch_scope(output.spark):
        duplicate_rows = duplicates.duplicate_events(
            cleaned.select("row_id", *INCIDENT_FIELDS)
        )
        written = output.write_table("duplicate_events", duplicate_rows)
    output.report("duplicate_events", {"duplicate_rows": written.count()})
    return written


def export_sorted(cleaned: DataFrame, output: OutputFolder) -> DataFrame:
    """Write all incidents as CSV part files, globally sorted by event key, and return them with row numbers."""
    # A global sort reads its input twice (first to sample range boundaries), so materialize to clean rows only once.
    with materialized(cleaned.select("row_id", *INCIDENT_FIELDS)) as df:
        numbered = add_row_number(df, [*EVENT_KEY, "row_id"]).select(
            "posicion", *df.columns
        )
    output.write_csv("incidentes_ordenados.csv", numbered)
    return numbered


def drop_incomplete_catalog_columns(
    catalog: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write each edition as ``catalog_<year>`` without columns that contain nulls, and return each column's status."""
    null_counts = profile_nulls(catalog, by=["catalog_year"]).drop("data_type")
    column_status = checkpoint(null_counts.withColumn("kept", col("null_rows") == 0))
    columns_by_year = column_status.groupBy("catalog_year").agg(
        collect_set(when(col("kept"), col("column_name")))
    )

    def write_edition(year: int, complete_columns: list[str]) -> None:
        columns = [
            column
            for column in catalog.columns
            if column == "catalog_year" or column in complete_columns
        ]
        output.write_table(
            f"catalog_{year}",
            catalog.filter(col("catalog_year") == year).select(columns),
        )

    run_concurrently(
        output.spark,
        *(
            partial(write_edition, year, names)
            for year, names in columns_by_year.collect()
        ),
    )
    return column_status
