"""Common streaming utilities: file sources and checkpointed query execution."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from sirena.schema import RAW_SCHEMA
from sirena.session import settings_applied
from sirena.sources.outputs import OutputFolder
from sirena.storage import literal_path


def watch(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively, regardless of their modification time."""
    # By default Spark silently skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="100000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_incident_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw incidents from the Parquet files that arrive in a landing folder."""
    return (
        watch(spark, files_per_batch)
        .schema(RAW_SCHEMA)
        .parquet(literal_path(landing_dir))
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and the stored table that it maintains.

    The checkpoint is stored in the output folder. Every sink is idempotent when a micro-batch is replayed,
    so a job can be stopped at any point and restarted without losing or duplicating rows.
    """

    writer: DataStreamWriter
    output: OutputFolder
    table: Callable[[], DataFrame]
    # Session settings for this query only; Spark copies them when the query starts.
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", self.output.path("progress"))
        with settings_applied(self.output.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
