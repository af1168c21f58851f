"""Operators for resent files. A delivery is the set of rows of one file with the same ``received_at``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from sirena.functions.codes import repair_code
from sirena.functions.dates import month_key, month_start, parse_incident_date
from sirena.functions.measures import total
from sirena.functions.text import is_usable_name, normalize_name
from sirena.operators.cleaning import filter_valid_province
from sirena.operators.matching import clean_and_match, is_matched
from sirena.operators.summaries import rollup_counts, value_counts
from sirena.schema import FILE_KEY, INCIDENT_FIELDS
from sirena.storage import materialize

# ``resent`` distinguishes a resend from an initial load. When arrival times tie, the resend counts as the latest.
DELIVERY_KEY = (*FILE_KEY, "received_at", "resent")
DRIFT_FIELDS = ("provincia", "cod_parroquia", "servicio", "subtipo")


def to_deliveries(raw: DataFrame, resent: bool) -> DataFrame:
    """Project raw rows to the delivery key columns and the incident fields."""
    return raw.withColumn("resent", lit(resent)).select(*DELIVERY_KEY, *INCIDENT_FIELDS)


def get_latest_deliveries(df: DataFrame) -> DataFrame:
    """Return the key of the latest delivery of each file."""
    deliveries = df.select(*DELIVERY_KEY).distinct()
    latest = F.max(struct("received_at", "resent")).alias("newest")
    return deliveries.groupBy(*FILE_KEY).agg(latest).select(*FILE_KEY, "newest.*")


def get_pending_deliveries(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the incoming deliveries that are the latest for their file and have not been applied yet."""
    latest = get_latest_deliveries(
        incoming.select(*DELIVERY_KEY).union(applied.select(*DELIVERY_KEY))
    )
    return materialize(latest.join(applied, list(DELIVERY_KEY), "left_anti"))


def monthly_contributions(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each delivery's contribution to the counts by month and province.

    Rows excluded from the counts are kept under a null month, so that every delivery is recorded.
    """
    month = month_start(parse_incident_date("fecha")).alias("month")
    raw_counts = value_counts(
        deliveries, *DELIVERY_KEY, "provincia", "cod_parroquia", month
    )
    counts = clean_and_match(
        raw_counts.withColumn("kept", is_usable_name("provincia")), catalog
    )
    counted_month = when(col("kept") & is_matched(), month_key("month")).alias(
        "anio_mes"
    )
    return rollup_counts(counts, *DELIVERY_KEY, counted_month, "provincia")


def diff_resends(raw: DataFrame, resends: DataFrame) -> DataFrame:
    """Count the rows each resend keeps, adds and removes relative to the initial load of its file.

    Incidents have no id, so the two are compared as multisets of rows, exactly as stored.
    """
    record = struct(*INCIDENT_FIELDS).alias("record")
    originals = raw.join(
        materialize(resends.select(*FILE_KEY).distinct()), list(FILE_KEY), "left_semi"
    )
    original_counts = originals.groupBy(*FILE_KEY, record).agg(count("*").alias("had"))
    resend_counts = resends.groupBy(*FILE_KEY, "received_at", record).agg(
        count("*").alias("sent")
    )
    compared = (
        resend_counts.join(original_counts, [*FILE_KEY, "record"], "left")
        .groupBy(*FILE_KEY, "received_at")
        .agg(
            total(least("sent", coalesce("had", lit(0)))).alias("kept_rows"),
            total("sent").alias("sent"),
        )
        .join(
            originals.groupBy(*FILE_KEY).agg(count("*").alias("original")),
            list(FILE_KEY),
            "left",
        )
        .fillna({"original": 0})
    )
    added = col("sent") - col("kept_rows")
    removed = col("original") - col("kept_rows")
    status = (
        when(col("original") == 0, "new_file")
        .when(added + removed == 0, "identical")
        .otherwise("changed")
    )
    return compared.select(
        *FILE_KEY,
        "received_at",
        "kept_rows",
        added.alias("added_rows"),
        removed.alias("removed_rows"),
        status.alias("verdict"),
    )


def _sum_over_earlier_files(value_column: str, *partition_by: str) -> Column:
    """Sum over strictly earlier files. Window partitions hold one row per file, so the file count bounds their size."""
    window = Window.partitionBy(*partition_by).orderBy("arrival")
    return F.sum(value_column).over(window) - F.sum(value_column).over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )


def compute_delivery_drift(raw: DataFrame) -> DataFrame:
    """Measure how each file's cleaned values drift from those of all earlier files, for each of ``DRIFT_FIELDS``.

    ``distance`` is the total variation distance between the two distributions: 0 if identical and 1 if disjoint. It is
    the sum of the positive differences from the historical shares, so values absent from a file need not be joined to it.
    """
    unpivoted = filter_valid_province(raw).unpivot(
        [*FILE_KEY, "received_at"], list(DRIFT_FIELDS), "column_name", "value"
    )
    measures = F.sum("cantidad").alias("cantidad"), F.min("received_at").alias(
        "received_at"
    )
    counts = (
        unpivoted.withColumn("cantidad", lit(1))
        .groupBy(*FILE_KEY, "column_name", "value")
        .agg(*measures)
    )
    cleaned = when(
        col("column_name") == "cod_parroquia", repair_code("value")
    ).otherwise(normalize_name("value"))
    counts = materialize(
        counts.groupBy(*FILE_KEY, "column_name", cleaned.alias("value")).agg(*measures)
    )

    file_totals = counts.groupBy(*FILE_KEY, "column_name").agg(
        total().alias("file_rows"), F.min("received_at").alias("arrival")
    )
    file_totals = file_totals.withColumn(
        "past_rows", _sum_over_earlier_files("file_rows", "column_name")
    )
    compared = counts.join(file_totals, [*FILE_KEY, "column_name"]).withColumn(
        "past", _sum_over_earlier_files("cantidad", "column_name", "value")
    )

    def decimal_product(a: str, b: str) -> Column:
        return col(a).cast("decimal(18)") * col(b).cast("decimal(18)")

    excess = F.sum(
        greatest(
            decimal_product("cantidad", "past_rows")
            - decimal_product("past", "file_rows"),
            lit(0),
        )
    )
    return compared.groupBy(*FILE_KEY, "column_name", "file_rows", "past_rows").agg(
        count_if(col("past") == 0).alias("new_values"),
        total(where=col("past") == 0).alias("new_rows"),
        try_divide(
            excess.cast("double"),
            decimal_product("file_rows", "past_rows").cast("double"),
        ).alias("distance"),
    )
