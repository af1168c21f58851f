"""Read and write WARC archives as DataFrames of record chunks.

A record of any size is represented by rows that share a ``record_id``, ordered by ``chunk_no``. Each row holds a
size-limited slice of the payload in ``data``, plus the record's ``headers``. Rows read from an archive also carry
a running SHA-256 of the payload, so the last chunk has the full digest without any task buffering the whole record.

Tasks stream archives through Arrow file systems, such as local mounts, HDFS and S3.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_values,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirena import storage
from sirena.llm.warc_records import DIGEST_PREFIX, RecordWriter, read_chunks
from sirena.operators.columns import with_pushdown_barrier
from sirena.operators.skew import (
    salt_bitmask_agg,
    compute_salt,
    decode_salt_bitmask,
    with_group_stats,
)
from sirena.sources.task_files import open_file_system

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28
MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "WARC-Page-ID"

_CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
_READ_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, headers map<string, string>, http_head binary, data binary, "
    "archive string, record_no long, bytes_so_far long, digest_so_far string"
)
_MANIFEST_SCHEMA = "archive string, records long, size_bytes long"
_BYTES_PER_BATCH = 2**22
_BYTES_PER_ROW = 2**10
# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _with_record_ids(pages: DataFrame) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    with_digests = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return with_pushdown_barrier(with_digests, ["digest"]).withColumn(
        "record_id", record_id
    )


def build_page_chunks(
    pages: DataFrame, fetched_at: datetime | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build one chunked WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), with the HTML as payload.

    Payloads of at least 100 bytes are deduplicated: the page with the lowest ID (nulls last) becomes the response
    record, and the others become revisit records with no payload. Duplicate rows produce identical records. Null
    HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    Extra columns are ignored. Duplicate payloads are joined to their response on a salted key to avoid skew.
    """
    records = _with_record_ids(pages).withColumn("salt", compute_salt("record_id"))
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id")).record_id
    originals = (
        records.where(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(
            original_id.alias("original"),
            F.count("*").alias("copies"),
            salt_bitmask_agg("salt").alias("salts"),
        )
        .where("copies > 1")
        .select(
            "digest", "original", explode(decode_salt_bitmask("salts")).alias("salt")
        )
    )
    with_originals = records.join(
        storage.materialize(originals), ["digest", "salt"], "left"
    )
    is_revisit = col("original") != col("record_id")
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    blocks = with_originals.withColumns(
        {
            "http_head": format_string(http_head_template, length("payload")).cast(
                "binary"
            ),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    escaped_url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(
            f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit(DIGEST_PREFIX), "digest"),
        "WARC-Refers-To": when(is_revisit, col("original")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length("http_head").cast("long") + length("payload")).cast(
            "string"
        ),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values())).alias(
        "headers"
    )
    chunk_offsets = sequence(
        lit(0), greatest(length("payload") - 1, lit(0)), lit(chunk_bytes)
    )
    exploded = blocks.select("record_id", headers, "http_head", "payload").select(
        "*", posexplode(chunk_offsets)
    )
    return exploded.select(
        "record_id",
        col("pos").cast("long").alias("chunk_no"),
        (length("payload") - col("col") <= chunk_bytes).alias("is_last"),
        "headers",
        "http_head",
        substr("payload", col("col") + 1, lit(chunk_bytes)).alias("data"),
    )


def _write(
    folder: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = open_file_system(folder, {})
    row_batches = (
        batch.slice(start, 64).to_pylist()
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    chunks = chain.from_iterable(row_batches)
    for file_index, first_chunk in zip(count(), chunks):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        writer = None
        num_records = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BYTES_PER_BATCH
        ) as file:
            for chunk in chain([first_chunk], chunks):
                writer = writer or RecordWriter(chunk, level)
                file.write(writer.add(chunk))
                if chunk["is_last"]:
                    writer, num_records = None, num_records + 1
                    if file.tell() >= archive_bytes:
                        break
            size = file.tell()
        if writer:
            raise ValueError(f"The last chunk of {writer.record_id} is missing")
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{file_name}"],
                "records": [num_records],
                "size_bytes": [size],
            }
        )


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Stream chunks into new ``.warc.gz`` files of about ``archive_bytes`` each, and return the saved manifest.

    A record's chunks must be contiguous and in order, as produced by ``build_page_chunks`` or ``read_archives``;
    after a shuffle, repartition by ``record_id`` and sort within partitions. Each file is written to a temporary
    path and renamed when complete, so a retried task just overwrites its own output. Empty input produces no
    archives. ``folder`` must not already exist.
    """
    spark = chunks.sparkSession
    if storage.exists(spark, folder := storage.qualify_path(spark, folder)):
        raise FileExistsError(f"{folder} exists already")
    write_partition = partial(_write, folder, archive_bytes, compression_level)
    chunks.select(*_CHUNK_COLUMNS).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.literal_path(f"{folder}/manifest")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the WARC files under ``folder``, returning their paths in the ``archive`` column."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(storage.literal_path(folder)).select(
        col("path").alias("archive")
    )


def _read(
    schema: pa.Schema, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system_cache = {}
    rows = []
    buffered_bytes = 0
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        file_system, path = open_file_system(archive, file_system_cache)
        with file_system.open_input_stream(path, compression=None) as file:
            try:
                for chunk in read_chunks(file, chunk_bytes):
                    rows.append(chunk | {"archive": archive})
                    buffered_bytes += len(chunk["data"]) + _BYTES_PER_ROW
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{archive} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read each listed ``archive`` into chunks, one task per file. A corrupt file raises an error with its path."""
    paths = archives.select("archive").dropna()
    schema = StructType.fromDDL(_READ_SCHEMA)
    read_partition = partial(_read, to_arrow_schema(schema), chunk_bytes)
    return paths.repartition(max(1, paths.count())).mapInArrow(read_partition, schema)


def header(name: str) -> Column:
    """Look up a chunk's WARC header by case-insensitive name, returning null if it is missing."""
    return get(
        map_values(map_filter("headers", lambda key, _: lower(key) == name.lower())), 0
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per record read, including its ``payload_bytes`` and ``payload_digest``.

    A revisit takes both values from the referenced record, whose ``page_id`` is returned as ``refers_to``. All
    three are null if that record is missing from ``chunks``. Any number of revisits may reference the same record.
    """
    payload_info = struct(
        header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    is_revisit = col("record_type") == "revisit"
    last_chunks = chunks.where("is_last").withColumn("record_type", header("WARC-Type"))
    payload_record_id = when(is_revisit, header("WARC-Refers-To")).otherwise(
        col("record_id")
    )
    records = last_chunks.select(
        "record_id",
        "record_type",
        header("WARC-Target-URI").alias("url"),
        (col("chunk_no") + 1).alias("n_chunks"),
        payload_info.alias("own"),
        coalesce(payload_record_id, concat_ws("#", "archive", "record_no")).alias(
            "holder"
        ),
    )
    stats = {"held": F.min(when(is_revisit, None).otherwise(col("own")))}
    return with_group_stats(
        storage.materialize(records), ["holder"], stats, spread_by="record_id"
    ).select(
        "own.page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        when(is_revisit, col("held.page_id")).alias("refers_to"),
        "record_id",
        "url",
        "n_chunks",
    )
