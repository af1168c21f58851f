"""Read-only queries that each return one count table, with typed keys and in its published sort order."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import aggregates
from sirena.queries import inputs, sql


def _compute_count_table(
    table: aggregates.CountTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    return table.in_order(table.count(inputs.final(spark, data_dir)))


def _counts_sql(**key_exprs: str) -> str:
    return f"""
        SELECT {", ".join(f"{expr} AS {alias}" for alias, expr in key_exprs.items())}, count(*) AS cantidad
        FROM {sql.FINAL} WHERE {" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs.values())} GROUP BY ALL"""


def count_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by year and month."""
    return _compute_count_table(aggregates.BY_YEAR_MONTH, spark, data_dir)


COUNT_YEAR_MONTH_SQL = _counts_sql(
    anio="year(fecha)::INTEGER", mes="month(fecha)::INTEGER"
)


def count_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by weekday (Monday = 0)."""
    return _compute_count_table(aggregates.BY_WEEKDAY, spark, data_dir)


COUNT_WEEKDAY_SQL = _counts_sql(dia_semana="(isodow(fecha) - 1)::INTEGER")


def count_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by province, sorted by descending count."""
    return _compute_count_table(aggregates.BY_PROVINCE, spark, data_dir)


COUNT_PROVINCE_SQL = _counts_sql(provincia="provincia")


def count_month_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by month and province."""
    return _compute_count_table(aggregates.BY_MONTH_PROVINCE, spark, data_dir)


COUNT_MONTH_PROVINCE_SQL = _counts_sql(
    anio_mes="strftime(fecha, '%Y-%m')", provincia="provincia"
)


def count_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by canton and province, since canton names are not unique across provinces."""
    return _compute_count_table(aggregates.BY_CANTON, spark, data_dir)


COUNT_CANTON_SQL = _counts_sql(canton="canton", provincia="provincia")


def count_year_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by year and responding service."""
    return _compute_count_table(aggregates.BY_YEAR_SERVICE, spark, data_dir)


COUNT_YEAR_SERVICE_SQL = _counts_sql(anio="year(fecha)::INTEGER", servicio="servicio")


def parish_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final incidents by parish name and province, sorted by descending count."""
    return _compute_count_table(aggregates.BY_PARISH, spark, data_dir)


PARISH_RANKING_SQL = _counts_sql(parroquia="parroquia", provincia="provincia")
