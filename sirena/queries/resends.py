"""Queries for incremental loading and auditing of resent monthly files."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import deliveries
from sirena.plans.incremental import (
    MatchedIncidentStore,
    MonthlyCountStore,
    diff_monthly_counts,
)
from sirena.queries import inputs, sql
from sirena.sources.outputs import OutputFolder
from sirena.sources.tables import read_table


def _load_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.to_deliveries(
        read_table(spark, data_dir, "incident_resends"), resent=True
    )


def upsert_resent_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the initial load, then upsert the resends, keeping only the latest delivery of each file."""
    store = MatchedIncidentStore(
        OutputFolder.at(spark, output_dir), inputs.catalog(spark, data_dir)
    )
    store.upsert(deliveries.to_deliveries(inputs.raw(spark, data_dir), resent=False))
    resends = _load_resends(spark, data_dir)
    store.upsert(resends)
    if store.upsert(resends):
        raise RuntimeError(
            "Applying the resends again changed the store; is another job writing to it?"
        )
    return store.incidents()


_LATEST_DELIVERIES = """(
    SELECT * FROM (
        SELECT *, false AS resent FROM incidents_raw UNION ALL BY NAME SELECT *, true AS resent FROM incident_resends)
    QUALIFY rank() OVER (PARTITION BY source_year, archivo_origen ORDER BY received_at DESC, resent DESC) = 1)"""

UPSERT_RESENT_FILES_SQL = f"""
SELECT source_year, archivo_origen, received_at, resent, fecha, provincia, canton, cod_parroquia, parroquia,
       servicio, subtipo, dpa_parroq
FROM {sql.georeferenced(_LATEST_DELIVERIES)}
"""


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored counts by month and province from resent files, and return the diff."""
    store = MonthlyCountStore(
        OutputFolder.at(spark, output_dir), inputs.catalog(spark, data_dir)
    )
    store.load(deliveries.to_deliveries(inputs.raw(spark, data_dir), resent=False))
    previous_counts = store.counts()
    store.refresh(_load_resends(spark, data_dir))
    return diff_monthly_counts(previous_counts, store.counts())


REFRESH_MONTHLY_COUNTS_SQL = f"""
SELECT strftime(fecha, '%Y-%m') AS anio_mes, provincia,
       count(*) FILTER (resent IS NULL) AS cantidad_antes, count(resent) AS cantidad,
       CASE WHEN cantidad_antes = 0 THEN 'inserted' WHEN cantidad = 0 THEN 'deleted'
            WHEN cantidad_antes = cantidad THEN 'unchanged' ELSE 'updated' END AS change
FROM ({sql.GEOREFERENCED} UNION ALL BY NAME ({UPSERT_RESENT_FILES_SQL}))
WHERE dpa_parroq IS NOT NULL AND fecha IS NOT NULL GROUP BY anio_mes, provincia
"""


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows in each resent file relative to its original delivery."""
    return deliveries.diff_resends(
        inputs.raw(spark, data_dir), _load_resends(spark, data_dir)
    )


RESEND_DIFFERENCES_SQL = """
WITH original AS (
    SELECT source_year, archivo_origen,
           [fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo] AS content,
           row_number() OVER (PARTITION BY source_year, archivo_origen, content) AS occurrence, row_id
    FROM incidents_raw),
resent AS (
    SELECT source_year, archivo_origen, received_at,
           [fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo] AS content,
           row_number() OVER (PARTITION BY source_year, archivo_origen, received_at, content) AS occurrence
    FROM incident_resends)
SELECT source_year, archivo_origen, received_at, count(row_id) AS kept_rows, count(*) - kept_rows AS added_rows,
       coalesce(max(n), 0) - kept_rows AS removed_rows,
       CASE WHEN max(n) IS NULL THEN 'new_file' WHEN added_rows = 0 AND removed_rows = 0 THEN 'identical'
            ELSE 'changed' END AS verdict
FROM resent LEFT JOIN original USING (source_year, archivo_origen, content, occurrence)
LEFT JOIN (SELECT source_year, archivo_origen, count(*) AS n FROM incidents_raw GROUP BY ALL)
     USING (source_year, archivo_origen)
GROUP BY source_year, archivo_origen, received_at
"""


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's place, service and subtype drift from all earlier files, to flag partial or recoded files."""
    return deliveries.compute_delivery_drift(inputs.raw(spark, data_dir))


DELIVERY_DRIFT_REPORT_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT source_year, archivo_origen, arrival, column_name, value, count(*) AS n
    FROM (SELECT *, unnest({list(deliveries.DRIFT_FIELDS)}) AS column_name,
                 unnest([{", ".join(deliveries.DRIFT_FIELDS)}]) AS value
          FROM (SELECT *, min(received_at) OVER (PARTITION BY source_year, archivo_origen) AS arrival
                FROM {sql.CLEANED}))
    GROUP BY ALL),
sides AS (
    SELECT f.source_year, f.archivo_origen, column_name, value,
           sum(if(c.arrival = f.arrival, n, 0)) AS own, sum(if(c.arrival < f.arrival, n, 0)) AS past
    FROM (SELECT DISTINCT source_year, archivo_origen, arrival FROM counts) f
    JOIN counts c ON c.arrival < f.arrival OR (c.source_year = f.source_year AND c.archivo_origen = f.archivo_origen)
    GROUP BY ALL)
SELECT source_year, archivo_origen, column_name, file_rows, past_rows, count(*) FILTER (past = 0) AS new_values,
       CAST(sum(if(past = 0, own, 0)) AS BIGINT) AS new_rows,
       sum(abs(own * past_rows - past * file_rows)) / nullif(2 * file_rows * past_rows, 0) AS distance
FROM (SELECT *, CAST(sum(own) OVER w AS BIGINT) AS file_rows, CAST(sum(past) OVER w AS BIGINT) AS past_rows
      FROM sides WINDOW w AS (PARTITION BY source_year, archivo_origen, column_name))
GROUP BY source_year, archivo_origen, column_name, file_rows, past_rows
"""
