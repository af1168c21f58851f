"""Tables maintained incrementally from a stream of raw incidents.

No job uses a watermark: files arrive months late and out of order, and late rows must not be dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sirena.functions.dates import to_calendar_date, month_key
from sirena.operators import bursts
from sirena.operators.cleaning import clean_incidents
from sirena.operators.duplicates import repeated_events
from sirena.operators.matching import MATCHED_COLUMNS, georeference, is_matched
from sirena.operators.summaries import count_by
from sirena.schema import EVENT_KEY, FILE_KEY
from sirena.sources.outputs import OutputFolder
from sirena.sources.stores import DailyTable, VersionedTable
from sirena.storage import materialized
from sirena.streaming.job import StreamJob

# Large tables store one delta per micro-batch and compact the deltas into a snapshot at this interval.
_BATCHES_PER_SNAPSHOT = 20

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def _create_versioned_table(
    output: OutputFolder, name: str, schema: StructType, keys: Sequence[str]
) -> VersionedTable:
    return VersionedTable(
        output.subfolder(name), schema, keys, _BATCHES_PER_SNAPSHOT, expire=True
    )


def _create_update_writer(
    agg_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return agg_df.writeStream.outputMode("update").foreachBatch(process_batch)


def matched_incidents(
    raw: DataFrame, catalog: DataFrame, output: OutputFolder
) -> StreamJob:
    """Clean and match incidents, and append each exactly once to ``matched``, partitioned by source year."""
    incidents_df = georeference(raw, catalog).select(*MATCHED_COLUMNS)
    writer = (
        incidents_df.writeStream.format("parquet")
        .partitionBy("source_year")
        .option("path", output.path("matched"))
    )
    return StreamJob(
        writer, output, lambda: output.read_table("matched", incidents_df.schema)
    )


def monthly_counts(
    raw: DataFrame, catalog: DataFrame, output: OutputFolder
) -> StreamJob:
    """Count matched incidents by month, province and service. Late rows update their event month."""
    keys = ("anio_mes", "provincia", "servicio")
    matched_df = (
        georeference(raw, catalog)
        .filter(is_matched())
        .withColumn("anio_mes", month_key("fecha"))
    )
    counts_df = count_by(matched_df, *keys)
    table = _create_versioned_table(output, "monthly_counts", counts_df.schema, keys)
    return StreamJob(_create_update_writer(counts_df, table.upsert), output, table.read)


def duplicate_events(raw: DataFrame, output: OutputFolder) -> StreamJob:
    """Track duplicate events, regardless of how far apart the duplicates arrive.

    This requires one state entry per distinct event, so state is stored in RocksDB rather than on the heap.
    """
    duplicates_df = repeated_events(clean_incidents(raw))
    table = _create_versioned_table(
        output, "repeated_events", duplicates_df.schema, EVENT_KEY
    )
    return StreamJob(
        _create_update_writer(duplicates_df, table.upsert),
        output,
        table.read,
        _ROCKSDB_STATE_SETTINGS,
    )


def _aggregate_code_registry(per_file_df: DataFrame) -> DataFrame:
    return per_file_df.groupBy("cod_parroquia").agg(
        F.sum("cantidad").alias("cantidad"),
        count("*").alias("files"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def unmatched_codes(
    raw: DataFrame, catalog: DataFrame, output: OutputFolder
) -> StreamJob:
    """Maintain a registry of unmatched codes with row count, file count, and first and last received times.

    Streaming aggregations don't support distinct counts, so the job keeps one row per code and file.
    Each micro-batch uses those rows to recompute the registry entries for the affected codes.
    """
    unmatched_df = georeference(raw.dropna(subset="cod_parroquia"), catalog).filter(
        ~is_matched()
    )
    per_file_df = unmatched_df.groupBy("cod_parroquia", *FILE_KEY).agg(
        count("*").alias("cantidad"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    per_file_table = _create_versioned_table(
        output, "code_sightings", per_file_df.schema, ("cod_parroquia", *FILE_KEY)
    )
    registry = _create_versioned_table(
        output,
        "unmatched_codes",
        _aggregate_code_registry(per_file_df).schema,
        ("cod_parroquia",),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as changes_df:
            per_file_table.upsert(changes_df, batch_id)
            affected_df = per_file_table.read(
                batch_id + 1,
                lambda df: df.join(changes_df, "cod_parroquia", "left_semi"),
            )
            registry.upsert(_aggregate_code_registry(affected_df), batch_id)

    return StreamJob(
        _create_update_writer(per_file_df, process_batch), output, registry.read
    )


def parish_bursts(
    raw: DataFrame,
    catalog: DataFrame,
    output: OutputFolder,
    max_gap_minutes: int = bursts.MAX_GAP_MINUTES,
    min_calls: int = bursts.MIN_BURST_CALLS,
) -> StreamJob:
    """Detect bursts of calls per parish and service.

    Runs of every length are stored, partitioned by day, since a late call can extend one or merge two. Each
    micro-batch reads and rewrites only the affected days. Runs that cross midnight are merged on read.
    """
    runs_table = DailyTable(output.subfolder("call_runs"), bursts.RUN_SCHEMA)
    day = to_calendar_date("started_at").alias("day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            bursts.build_call_spans(batch_df, max_gap_minutes)
        ) as spans_df:
            days = [row.day for row in spans_df.select(day).distinct().collect()]
            # A day has at most one run per parish, service and gap interval, regardless of call volume.
            num_partitions = output.spark.sparkContext.defaultParallelism
            combined_df = (
                runs_table.read(batch_id, days)
                .unionByName(spans_df)
                .select("*", day)
                .repartition(num_partitions, "day")
            )
            runs_table.replace_days(
                bursts.merge_spans(combined_df, max_gap_minutes, within=["day"]),
                days,
                batch_id,
            )

    def read_bursts() -> DataFrame:
        return bursts.find_bursts_in_daily_runs(
            runs_table.read(), max_gap_minutes, min_calls
        )

    calls_df = georeference(raw, catalog).select(*bursts.RUN_GROUP_KEYS, "fecha")
    return StreamJob(
        calls_df.writeStream.foreachBatch(process_batch), output, read_bursts
    )
