"""Queries that validate source files using the tables of archived headers and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirena.operators import layouts
from sirena.queries import inputs, sql
from sirena.sources.outputs import OutputFolder
from sirena.sources.tables import read_table
from sirena.sources.workbooks import open_workbooks
from sirena.storage import checkpoint


def ingest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each raw file can be ingested, with any failure reason and the totals for its year."""
    raw_files = layouts.with_layout(
        inputs.source_files(spark, data_dir).filter(col("kind") == "raw")
    )
    workbooks = open_workbooks(read_table(spark, data_dir, "catalog_workbooks"))
    file_statuses = checkpoint(layouts.with_ingest_status(raw_files, workbooks))
    return OutputFolder.at(spark, output_dir).write_table(
        "file_status", layouts.status_report(file_statuses)
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines whose field count differs from the header's, with their path and line number for repair."""
    lines = read_table(spark, data_dir, "source_lines")
    malformed = layouts.malformed_lines(inputs.source_files(spark, data_dir), lines)
    return OutputFolder.at(spark, output_dir).write_table(
        "quarantine", malformed, ["problem"]
    )


QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT file_path, line_no,
       CASE WHEN len(fields) > len(header) THEN 'too_many_fields' ELSE 'too_few_fields' END AS problem,
       CAST(len(header) AS INTEGER) AS header_fields, CAST(len(fields) AS INTEGER) AS line_fields, line_text
FROM {sql.LINES} WHERE len(fields) <> len(header)
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per file kind: each column's file count, positions and non-empty value count."""
    return layouts.schema_drift(
        inputs.source_files(spark, data_dir),
        read_table(spark, data_dir, "source_lines"),
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH files AS (
    SELECT file_id, kind, count(*) OVER (PARTITION BY kind) AS files_of_kind,
           list_transform(header, lambda name, i: if(trim(name, ' ') = '', 'Unnamed: ' || (i - 1), name)) AS names
    FROM {sql.FILES} WHERE kind <> 'ignored' AND header_line IS NOT NULL),
placed AS (
    SELECT file_id, kind, files_of_kind, column_name, list_position(names, column_name) AS place
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM files))
SELECT p.kind, column_name, count(DISTINCT p.file_id) AS files_with, files_with = max(files_of_kind) AS is_common,
       list_sort(list(DISTINCT place - 1)) AS positions, count(*) FILTER (fields[place] <> '') AS filled_values
FROM placed p LEFT JOIN {sql.LINES} l ON l.file_id = p.file_id AND len(fields) <= len(header)
GROUP BY p.kind, column_name
"""
