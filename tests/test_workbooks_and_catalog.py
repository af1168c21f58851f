from pyspark.sql.functions import col

from sirena.operators.catalog import list_edition_years
from sirena.operators.catalog_history import merge_edition, parish_versions
from sirena.plans.incremental import update_parish_versions
from sirena.queries import catalog, files, inputs
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    fetch_sql_rows,
    get_file_mtimes,
)


def test_sample_workbook_parishes_match_sample_catalog(spark):
    data_dir = get_data_dir("sf0.001")
    loaded_df = catalog.load_catalog_workbooks(spark, data_dir)
    valid_df = catalog.validate_catalog_workbooks(spark, data_dir).filter(
        col("status") == "ok"
    )
    assert_rows_equal(
        loaded_df.groupBy("catalog_year").count(),
        valid_df.select("catalog_year", "sheet_rows"),
    )
    workbook_keys = set(
        loaded_df.select("catalog_year", col("dpa_parroq").cast("double")).collect()
    )
    catalog_keys = set(
        fetch_sql_rows(
            "SELECT catalog_year, dpa_parroq::DOUBLE FROM parish_catalog", data_dir
        )
    )
    # Allow a small mismatch: the sources are separate copies of the catalog, each with a few errors of its own.
    assert len(workbook_keys & catalog_keys) > 0.99 * len(workbook_keys | catalog_keys)


def test_ingest_status_reports_first_failure_reason(spark, awkward_dir):
    required_columns = ["Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia"]
    expected = [
        (2021, "emergencias_a +[1]%20.csv", "ok", [], 2, 1),
        (2021, "incidentes_b.csv", "ok", [], 2, 1),
        (2021, "incidentes_c.csv", "missing_columns", required_columns, 2, 1),
        (2022, "incidentes_b.csv", "ok", [], 1, 1),
        (2022, "incidentes_empty.csv", "empty_file", required_columns, 1, 1),
        (2023, "incidentes_b.csv", "no_catalog", [], 0, 1),
    ]
    assert_rows_equal(files.ingest_status(spark, awkward_dir), expected)


def test_each_edition_is_written_with_only_its_complete_columns(
    spark, awkward_dir, output
):
    column_report = catalog.drop_incomplete_catalog_columns(
        spark, awkward_dir, output.root
    ).collect()
    for year, row_count in {
        (row.catalog_year, row.total_rows) for row in column_report
    }:
        written_df = spark.read.parquet(output.path(f"catalog_{year}"))
        complete_columns = [
            row.column_name
            for row in column_report
            if row.catalog_year == year and row.kept
        ]
        assert (written_df.columns, written_df.count()) == (
            ["catalog_year", *complete_columns],
            row_count,
        )


def test_incremental_edition_merge_matches_full_rebuild(spark, awkward_dir, output):
    editions_df = inputs.catalog(spark, awkward_dir)
    update_parish_versions(editions_df.filter(col("catalog_year") == 2020), output)
    merged_df = update_parish_versions(editions_df, output)
    assert_rows_equal(
        merged_df, parish_versions(editions_df, list_edition_years(editions_df))
    )

    assert_rows_equal(merge_edition(merged_df, editions_df, 2025, 2024), merged_df)
    mtimes_before = get_file_mtimes(output.root)
    update_parish_versions(editions_df, output)
    assert get_file_mtimes(output.root) == mtimes_before
