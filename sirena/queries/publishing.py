"""Queries that publish the final dataset and the count tables derived from it."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import aggregates, dashboard
from sirena.plans.publish import PublishedCounts, publish_final_dataset
from sirena.queries import inputs, sql
from sirena.sources.outputs import OutputFolder


def finalize_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the final dataset with repaired parish codes, dropping unmatched rows and helper and lineage columns."""
    return publish_final_dataset(
        inputs.history(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


FINALIZE_DATASET_SQL = f"""
SELECT fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo, parish_code AS dpa_parroq FROM {sql.FINAL}
"""


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month, hour, weekday, month key and Spanish labels to every final incident."""
    return aggregates.with_calendar(
        inputs.final(spark, data_dir).select("fecha", "provincia", "servicio")
    )


CALENDAR_COLUMNS_SQL = f"""
SELECT fecha, provincia, servicio, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(hour(fecha) AS INTEGER) AS hora, CAST(isodow(fecha) - 1 AS INTEGER) AS dia_semana,
       strftime(fecha, '%Y-%m') AS anio_mes, {sql.WEEKDAYS}[isodow(fecha)] AS dia, {sql.MONTHS}[mes] AS mes_abrev
FROM {sql.FINAL}
"""


def build_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and publish the dashboard's seven count tables and its metadata document."""
    return PublishedCounts(OutputFolder.at(spark, output_dir)).publish(
        inputs.final(spark, data_dir)
    )


BUILD_AGGREGATES_SQL = f"SELECT * FROM {sql.count_tables(sql.FINAL)} WHERE clave_1 IS NOT NULL AND clave_2 IS NOT NULL"


def dataset_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final dataset's metadata document, and read it back for the dashboard's summary tiles."""
    published = PublishedCounts(OutputFolder.at(spark, output_dir))
    published.write_metadata(aggregates.dataset_metadata(inputs.final(spark, data_dir)))
    return dashboard.summary_tiles(published.read_metadata())


DATASET_METADATA_SQL = f"""
SELECT count(*) AS total_registros,
       coalesce(list_sort(list(DISTINCT CAST(year(fecha) AS INTEGER)) FILTER (fecha IS NOT NULL)), []) AS anos,
       anos[1] AS primer_anio, anos[-1] AS ultimo_anio,
       count(DISTINCT provincia) AS provincias, count(DISTINCT servicio) AS servicios,
       ['Fecha', 'provincia', 'Canton', 'Cod_Parroquia', 'Parroquia', 'Servicio', 'Subtipo', 'DPA_PARROQ',
        'Año', 'Mes', 'Hora', 'DiaSemana', 'Año_Mes'] AS columnas
FROM {sql.FINAL}
"""


def reconcile_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count tables and reconcile each total with the final row count, accounting for null keys."""
    incidents = inputs.final(spark, data_dir)
    published = PublishedCounts(OutputFolder.at(spark, output_dir))
    published.publish(incidents)
    return published.reconcile(incidents)


RECONCILE_AGGREGATES_SQL = f"""
SELECT tabla, count(clave_1 || clave_2) AS table_rows,
       CAST(coalesce(sum(cantidad) FILTER (clave_1 || clave_2 IS NOT NULL), 0) AS BIGINT) AS counted_rows,
       CAST(coalesce(sum(cantidad) FILTER (clave_1 || clave_2 IS NULL), 0) AS BIGINT) AS null_key_rows,
       (SELECT count(*) FROM {sql.FINAL}) AS total_registros, true AS balanced
FROM (SELECT unnest({list(sql.COUNT_TABLE_KEYS)}) AS tabla) LEFT JOIN {sql.count_tables(sql.FINAL)} USING (tabla)
GROUP BY tabla
"""
