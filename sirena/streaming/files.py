"""Incrementally ingest raw files as they arrive in the year folders."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirena import storage
from sirena.plans.ingest import INGESTED, RawFiles, ingest_files, raw_headers
from sirena.schema import INCIDENT_FIELDS
from sirena.sources.manifest import create_listing_df, classify_listing
from sirena.sources.outputs import OutputFolder
from sirena.streaming.job import StreamJob, watch

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
_INGESTED_SCHEMA = "source_year int, archivo_origen string, " + ", ".join(
    f"{name} string" for name in INCIDENT_FIELDS
)
# Written last, so it also serves as the micro-batch's commit marker.
_EMPTY_FILES_MANIFEST = "empty_files.json"


def ingest_new_files(
    spark: SparkSession,
    input_dir: str,
    output: OutputFolder,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Ingest each new raw file once, using the same rules as batch ingestion. Files must arrive atomically.

    The stream carries only file metadata. Each micro-batch reads its files with the batch ingestion logic
    and writes rows, file status and quarantined records to its own folder under ``batches``. Scratch tables
    are cleaned up, and the job's table includes only committed micro-batches.
    """
    storage.require_filename_encoding(spark, input_dir)
    reader = watch(spark, files_per_batch).format("binaryFile").schema(_LISTING_SCHEMA)
    listing_df = reader.load(storage.literal_path(input_dir))
    new_files_df = listing_df.select(
        col("_metadata.file_path").alias("uri"), "length", "modificationTime"
    )

    def get_batch_folder(batch_id: int) -> OutputFolder:
        return output.subfolder(f"batches/{batch_id:010d}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A zero-byte file triggers a micro-batch but produces no row, so list such files separately.
        empty_files = [
            file for file in storage.walk(spark, input_dir) if not file.length
        ]
        seen = json.loads(
            storage.read_text(
                spark, get_batch_folder(batch_id - 1).path(_EMPTY_FILES_MANIFEST)
            )
            or "{}"
        )
        new_empty_df = create_listing_df(
            batch_df.sparkSession,
            [file for file in empty_files if file.uri not in seen],
        )
        files_df = classify_listing(
            batch_df.filter("length > 0").union(new_empty_df),
            storage.qualify_path(spark, input_dir),
        )
        with storage.scratch_scope(spark):
            ingest_files(
                RawFiles.check(raw_headers(files_df, input_dir)),
                get_batch_folder(batch_id),
            )
        get_batch_folder(batch_id).write_document(
            _EMPTY_FILES_MANIFEST,
            {file.uri: seen.get(file.uri, batch_id) for file in empty_files},
        )

    def read_committed_batches() -> DataFrame:
        markers = storage.glob_paths(
            spark, output.root, f"batches/*/{_EMPTY_FILES_MANIFEST}"
        )
        folders = [
            storage.literal_path(marker.removesuffix(_EMPTY_FILES_MANIFEST) + INGESTED)
            for marker in markers
        ]
        return spark.read.schema(_INGESTED_SCHEMA).parquet(*folders)

    return StreamJob(
        new_files_df.writeStream.foreachBatch(process_batch),
        output,
        read_committed_batches,
    )
