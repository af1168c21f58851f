"""Queries that load, prepare and compare editions of the parish catalog."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import catalog_history
from sirena.plans import audits, incremental, ingest
from sirena.queries import inputs, sql
from sirena.sources import workbooks
from sirena.sources.outputs import OutputFolder
from sirena.sources.tables import read_table


def validate_catalog_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each yearly workbook is readable and has the six catalog columns."""
    return workbooks.workbook_status(
        workbooks.open_workbooks(read_table(spark, data_dir, "catalog_workbooks"))
    )


def load_catalog_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid yearly workbooks into one catalog table with normalized names."""
    raw_workbooks = read_table(spark, data_dir, "catalog_workbooks")
    catalog, _ = ingest.load_catalog(raw_workbooks, OutputFolder.at(spark, output_dir))
    return catalog.drop("parish_code")


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the catalog for matching: required columns, normalized names and a parish code join key."""
    return inputs.catalog(spark, data_dir)


PREPARE_CATALOG_SQL = f"SELECT * FROM {sql.CATALOG}"


def drop_incomplete_catalog_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the columns that contain nulls from each edition, and report which were dropped."""
    catalog = read_table(spark, data_dir, "parish_catalog")
    return audits.drop_incomplete_catalog_columns(
        catalog, OutputFolder.at(spark, output_dir)
    )


DROP_INCOMPLETE_CATALOG_COLUMNS_SQL = """
SELECT catalog_year, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows, null_rows = 0 AS kept
FROM parish_catalog UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (unnamed_0, dpa_provin, dpa_despro, dpa_canton, dpa_descan, dpa_parroq, dpa_despar))
GROUP BY catalog_year, column_name
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parishes added, removed or renamed between consecutive editions."""
    return catalog_history.catalog_changes(inputs.catalog(spark, data_dir))


CATALOG_CHANGES_SQL = f"""
WITH named AS (SELECT catalog_year, parish_code, min(parr_norm) AS name FROM {sql.PARISHES} GROUP BY ALL),
editions AS (
    SELECT catalog_year, lag(catalog_year) OVER (ORDER BY catalog_year) AS previous
    FROM (SELECT DISTINCT catalog_year FROM named)),
earlier AS (SELECT e.catalog_year, parish_code, name FROM named n JOIN editions e ON n.catalog_year = e.previous),
later AS (SELECT * FROM named WHERE catalog_year > (SELECT min(catalog_year) FROM named))
SELECT catalog_year, parish_code,
       CASE WHEN earlier.parish_code IS NULL THEN 'added' WHEN later.parish_code IS NULL THEN 'removed'
            WHEN earlier.name <> later.name THEN 'renamed' END AS change,
       earlier.name AS old_name, later.name AS new_name
FROM earlier FULL JOIN later USING (catalog_year, parish_code)
WHERE change IS NOT NULL
"""


def merge_catalog_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the editions into a stored parish table with validity periods (SCD Type 2)."""
    return incremental.update_parish_versions(
        inputs.catalog(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


MERGE_CATALOG_VERSIONS_SQL = f"""
WITH entries AS (
    SELECT *, dense_rank() OVER (ORDER BY catalog_year) AS edition FROM {sql.PARISHES}
    QUALIFY row_number() OVER (PARTITION BY catalog_year, parish_code ORDER BY parr_norm, canton_norm, prov_norm) = 1),
runs AS (
    SELECT *, edition - row_number() OVER (
        PARTITION BY parish_code, prov_norm, canton_norm, parr_norm ORDER BY edition) AS run
    FROM entries)
SELECT parish_code, min(catalog_year) AS valid_from, max(catalog_year) AS valid_to, prov_norm, canton_norm, parr_norm,
       max(catalog_year) = (SELECT max(catalog_year) FROM entries) AS is_current
FROM runs GROUP BY parish_code, prov_norm, canton_norm, parr_norm, run
"""
