"""The seven aggregate count tables and the dataset metadata that back all dashboard queries."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    month,
    sort_array,
    struct,
    weekday,
    when,
    year,
)

from sirena.functions.dates import (
    calendar_parts,
    month_abbreviation,
    month_key,
    month_start,
    weekday_name,
)
from sirena.functions.measures import total
from sirena.operators.ordering import sort_rows
from sirena.operators.summaries import count_by, value_counts
from sirena.schema import FINAL_FIELDS, header

_NUMERIC_KEYS = ("anio", "mes", "dia_semana")

DATASET_HEADERS = [
    header(column)
    for column in (*FINAL_FIELDS, "anio", "mes", "hora", "dia_semana", "anio_mes")
]
METADATA_SCHEMA = "total_registros bigint, anos array<int>, provincias bigint, servicios bigint, columnas array<string>"


@dataclass(frozen=True)
class CountTable:
    """A published table of incident counts. Rows with a null key are excluded."""

    name: str
    keys: tuple[str, ...]
    largest_first: bool = False
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def key_types(self) -> dict[str, str]:
        """The Spark type of each key."""
        return {key: "int" if key in _NUMERIC_KEYS else "string" for key in self.keys}

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return (
            ", ".join(f"{key} {dtype}" for key, dtype in self.key_types.items())
            + ", cantidad bigint"
        )

    def count(self, incidents: DataFrame) -> DataFrame:
        """Compute this table directly from the incidents."""
        return count_by(incidents.withColumns(calendar_parts("fecha")), *self.keys)

    def select_from(self, stacked: DataFrame) -> DataFrame:
        """Extract this table from the output of ``stacked_counts``."""
        indexed_keys = enumerate(self.key_types.items(), 1)
        keys = [
            col(f"clave_{index}").try_cast(dtype).alias(key)
            for index, (key, dtype) in indexed_keys
        ]
        return (
            stacked.filter(col("tabla") == self.name).dropna().select(*keys, "cantidad")
        )

    def in_order(self, counts: DataFrame) -> DataFrame:
        """Sort the counts into the table's published order."""
        return sort_rows(
            counts,
            ["cantidad", *self.keys] if self.largest_first else self.keys,
            descending=["cantidad"],
        )


BY_YEAR_MONTH = CountTable("conteos_ano_mes", ("anio", "mes"))
BY_WEEKDAY = CountTable("conteos_dia_semana", ("dia_semana",))
BY_PROVINCE = CountTable(
    "conteos_provincia",
    ("provincia",),
    largest_first=True,
    headers={"provincia": "Provincia"},
)
BY_MONTH_PROVINCE = CountTable("evolucion_provincia", ("anio_mes", "provincia"))
BY_CANTON = CountTable("conteos_canton", ("canton", "provincia"))
BY_YEAR_SERVICE = CountTable("conteos_ano_servicio", ("anio", "servicio"))
BY_PARISH = CountTable(
    "ranking_parroquias", ("parroquia", "provincia"), largest_first=True
)
COUNT_TABLES = (
    BY_YEAR_MONTH,
    BY_WEEKDAY,
    BY_PROVINCE,
    BY_MONTH_PROVINCE,
    BY_CANTON,
    BY_YEAR_SERVICE,
    BY_PARISH,
)


def with_calendar(incidents: DataFrame) -> DataFrame:
    """Add year, month, hour, weekday, month key and Spanish label columns. All are null if the date is null."""
    calendar_df = incidents.withColumns(calendar_parts("fecha"))
    return calendar_df.withColumns(
        {"dia": weekday_name("dia_semana"), "mes_abrev": month_abbreviation("mes")}
    )


def stacked_counts(incidents: DataFrame) -> DataFrame:
    """Return all count tables in long format (``tabla``, ``clave_1``, ``clave_2``, ``cantidad``), including null keys.

    A single scan pre-aggregates the incidents at two grains, time and place, which are then rolled up into
    the seven tables. This hashes each incident twice instead of seven times, and both grains are coarse
    enough for map-side aggregation to reduce the data before the shuffle.
    """
    time_keys = ["month", "dia_semana", "provincia", "servicio"]
    place_keys = ["provincia", "canton", "parroquia"]
    preaggregated = (
        incidents.withColumns(
            {"month": month_start("fecha"), "dia_semana": weekday("fecha")}
        )
        .groupingSets([time_keys, place_keys], *time_keys, "canton", "parroquia")
        .agg(
            F.count("*").alias("cantidad"), (grouping("canton") == 0).alias("by_place")
        )
        .withColumns(
            {
                "anio": year("month"),
                "mes": month("month"),
                "anio_mes": month_key("month"),
            }
        )
    )

    def group_labels(is_place_grain: bool) -> Column:
        tables = [
            table
            for table in COUNT_TABLES
            if (set(table.keys) <= set(place_keys)) == is_place_grain
        ]
        return array(*map(_group_label, tables))

    labelled = preaggregated.select(
        inline(
            when(col("by_place"), group_labels(True)).otherwise(group_labels(False))
        ),
        "cantidad",
    )
    return labelled.groupBy("tabla", "clave_1", "clave_2").agg(
        F.sum("cantidad").alias("cantidad")
    )


def _group_label(table: CountTable) -> Column:
    first_key, second_key, *_ = [col(key).cast("string") for key in table.keys] + [
        lit("")
    ]
    return struct(
        lit(table.name).alias("tabla"),
        first_key.alias("clave_1"),
        second_key.alias("clave_2"),
    )


def _metadata(counts: DataFrame) -> DataFrame:
    return counts.agg(
        total().alias("total_registros"),
        sort_array(collect_set("anio")).alias("anos"),
        count_distinct("provincia").alias("provincias"),
        count_distinct("servicio").alias("servicios"),
        lit(DATASET_HEADERS).alias("columnas"),
    )


def dataset_metadata(incidents: DataFrame) -> DataFrame:
    """Summarize the final dataset in one row: row count, years, province and service counts, and column names."""
    return _metadata(
        value_counts(incidents, year("fecha").alias("anio"), "provincia", "servicio")
    )


def metadata_from_counts(stacked: DataFrame) -> DataFrame:
    """Derive the ``dataset_metadata`` row from ``stacked_counts`` without rescanning the incidents."""

    def table_column(table: CountTable, column: str) -> Column:
        return when(col("tabla") == table.name, col(column))

    return _metadata(
        stacked.select(
            table_column(BY_YEAR_SERVICE, "clave_1").cast("int").alias("anio"),
            table_column(BY_YEAR_SERVICE, "clave_2").alias("servicio"),
            table_column(BY_PROVINCE, "clave_1").alias("provincia"),
            table_column(BY_PROVINCE, "cantidad").alias("cantidad"),
        )
    )


def null_key_counts(incidents: DataFrame) -> DataFrame:
    """Count the incidents excluded from each count table by a null key, alongside the total incident count."""

    def count_null_keys(table: CountTable) -> Column:
        has_null_key = array_contains(
            array(*(col(key).isNull() for key in table.keys)), True
        )
        return struct(
            lit(table.name).alias("tabla"),
            count_if(has_null_key).alias("null_key_rows"),
        )

    counts = incidents.withColumns(calendar_parts("fecha")).agg(
        array(*map(count_null_keys, COUNT_TABLES)).alias("tables"),
        F.count("*").alias("total_registros"),
    )
    return counts.select(inline("tables"), "total_registros")
