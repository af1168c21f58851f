"""Tests for reading and writing WARC archives. All pages, URLs and corrupt files are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, spark_partition_id

from sirena.llm import warc
from sirena.llm.warc_records import read_chunks
from sirena.session import settings_applied
from tests.llm.corpus import random_text, with_colliding_columns
from tests.made_up import write_files
from tests.support import assert_rows_equal

FAKE_RECORD_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def record(block, record_type="resource", more=""):
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\nwarc-record-id: <urn:{record_type}>\r\n{more}content-length: {len(block)}"
    return headers.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_100_bytes = "ñ" * 50
    long_html = random_text(30_000, 1)
    rows_with_original_id = [
        (5, "http://a.example/", html_100_bytes, 2),
        (2, "http://a.example/x\r\nWARC-Type: forged", html_100_bytes, None),
        (None, None, html_100_bytes, 2),
        (3, "", "x" * 99, None),
        (4, "", "x" * 99, None),
        (6, "http://b.example/", None, None),
        (7, "http://b.example/", "", None),
        (8, "http://b.example/ñ", FAKE_RECORD_PAYLOAD, None),
        (9, "http://c.example/", long_html, None),
        (9, "http://c.example/", long_html, None),
        (10, "http://c.example/", long_html, 9),
    ]
    pages_df = with_colliding_columns(
        pages(spark, [row[:3] for row in rows_with_original_id])
    )
    archives = warc.write_archives(
        warc.build_page_chunks(pages_df, chunk_bytes=50),
        str(tmp_path / "a b"),
        archive_bytes=900,
    )
    assert archives.count() > 3
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in rows_with_original_id
        for payload in [(html or "").encode()]
    ]
    chunks = warc.read_archives(
        warc.find_archives(spark, str(tmp_path)), chunk_bytes=1000
    )
    assert_rows_equal(
        [row[:5] for row in warc.build_record_index(chunks).collect()], expected
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path / "a b"))


def test_heavily_duplicated_page_does_not_skew_partitions(spark):
    duplicate_pages = spark.range(3000).selectExpr(
        "id AS page_id", "'http://a.example/' AS url", "repeat('gone ', 40) AS html"
    )
    with settings_applied(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        chunks = warc.build_page_chunks(duplicate_pages)
        partition_ids, record_types = zip(
            *chunks.select(spark_partition_id(), warc.header("WARC-Type")).collect()
        )
    assert Counter(record_types) == {"response": 1, "revisit": 2999}
    assert max(Counter(partition_ids).values()) < 1000


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages_df = pages(
        spark, [(1, "http://a.example/", "<p>ñ"), (2, None, None)]
    ).coalesce(1)
    chunks = warc.build_page_chunks(
        pages_df, datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC), chunk_bytes=2
    )
    archive = warc.write_archives(chunks, str(tmp_path / "out")).first().archive
    member = zlib.decompressobj(31).decompress(
        Path(archive.removeprefix("file:")).read_bytes()
    )
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 5\r\n\r\n<p>ñ"
    assert member.decode().split("\r\n", 10) == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {chunks.first().record_id}",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://a.example/",
        "WARC-Page-ID: 1",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256('<p>ñ'.encode()).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block.encode())}",
        "",
        f"{block}\r\n\r\n",
    ]


def test_third_party_archives_are_read_in_chunks_and_can_be_copied(spark, tmp_path):
    payload = random.Random(5).randbytes(2500)
    content = record(payload, more="Note: folded\r\n  line\r\n")
    content += record(b"", "revisit", "WARC-Refers-To: <urn:gone>\r\n")
    chunks = warc.read_archives(
        warc.find_archives(spark, write_files(tmp_path / "in", {"a.warc": content})),
        1000,
    )
    actual = chunks.filter("record_no = 0").select(
        "chunk_no", "is_last", "data", "digest_so_far", warc.header("NOTE")
    )
    assert actual.collect() == [
        (
            n,
            n == 2,
            payload[1000 * n :][:1000],
            hashlib.sha256(payload[: 1000 * n + 1000]).hexdigest(),
            "folded line",
        )
        for n in range(3)
    ]
    copied_index = warc.build_record_index(
        warc.read_archives(warc.write_archives(chunks, str(tmp_path / "copy")))
    )
    assert_rows_equal(
        copied_index.select("record_type", "payload_bytes"),
        [("resource", 2500), ("revisit", None)],
    )


def test_oversized_record_is_streamed_with_bounded_memory():
    archive = io.BytesIO(gzip.compress(record(bytes(2**26)), 1))
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"]) for chunk in read_chunks(archive, warc.CHUNK_BYTES)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 2**26 and peak_memory < 2**21


@pytest.mark.parametrize(
    "content",
    [record(b"payload")[:-7], gzip.compress(record(b"payload"))[:-12], b"<html>"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(PythonException, match="bad.warc is damaged"):
        warc.read_archives(
            warc.find_archives(spark, write_files(tmp_path, {"bad.warc": content}))
        ).collect()


def test_write_rejects_missing_or_corrupt_chunks(spark, tmp_path):
    chunks = warc.build_page_chunks(
        pages(spark, [(1, None, "abcdef")]), chunk_bytes=2
    ).coalesce(1)
    invalid_chunks_by_error = {
        "out of order": chunks.filter("chunk_no != 1"),
        "last chunk": chunks.filter("NOT is_last"),
        "Payload-Digest": chunks.withColumn("data", lit(b"xx")),
    }
    for message, invalid_chunks in invalid_chunks_by_error.items():
        with pytest.raises(PythonException, match=message):
            warc.write_archives(invalid_chunks, str(tmp_path / message))
    assert not list(tmp_path.rglob("*.warc.gz"))


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives = warc.write_archives(
        warc.build_page_chunks(pages(spark, [])), str(tmp_path / "out")
    )
    assert (
        archives.collect()
        == warc.build_record_index(warc.read_archives(archives)).collect()
        == []
    )
