"""Check that each streaming job produces the same table as its batch equivalent, across restarts and replays."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, substring

from sirena import storage
from sirena.operators import bursts, duplicates
from sirena.operators.matching import MATCHED_COLUMNS
from sirena.queries import inputs
from sirena.sources.stores import DailyTable, VersionedTable
from sirena.streaming import files, incidents
from sirena.streaming.job import read_incident_stream
from tests import made_up
from tests.support import assert_rows_equal, get_file_mtimes


def monthly_counts(rows):
    valid_df = rows.dropna(subset=["dpa_parroq", "fecha", "servicio"])
    return valid_df.groupBy(
        substring(col("fecha").cast("string"), 1, 7), "provincia", "servicio"
    ).count()


def unmatched_codes(rows):
    unmatched_by_code = rows.filter(
        "dpa_parroq IS NULL AND cod_parroquia IS NOT NULL"
    ).groupBy("cod_parroquia")
    file_count = count_distinct("source_year", "archivo_origen")
    return unmatched_by_code.agg(
        count("*"), file_count, F.min("received_at"), F.max("received_at")
    )


STREAMS = {
    "matched": (
        incidents.matched_incidents,
        lambda rows: rows.select(*MATCHED_COLUMNS),
    ),
    "monthly_counts": (incidents.monthly_counts, monthly_counts),
    "unmatched_codes": (incidents.unmatched_codes, unmatched_codes),
    "duplicates": (
        lambda raw_df, _, output: incidents.duplicate_events(raw_df, output),
        duplicates.repeated_events,
    ),
    "bursts": (incidents.parish_bursts, bursts.parish_bursts),
}


def fail_before_checkpoint(function):
    """Wrap a function to raise after it completes, so the stream fails before committing its checkpoint."""

    def call_then_fail(*args):
        function(*args)
        raise InterruptedError("made-up failure")

    return call_then_fail


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_result_matches_batch_result(
    spark, awkward_dir, tmp_path, output, monkeypatch, name
):
    stream_fn, batch_fn = STREAMS[name]
    raw_df = inputs.raw(spark, awkward_dir)
    landing_dir = str(tmp_path / "landing")

    def create_job():
        return stream_fn(
            read_incident_stream(spark, landing_dir, files_per_batch=1),
            inputs.catalog(spark, awkward_dir),
            output,
        )

    raw_df.filter("row_id % 2 = 0").write.parquet(landing_dir)
    create_job().catch_up()
    raw_df.filter("row_id % 2 != 0").repartition(2).write.mode("append").parquet(
        landing_dir
    )
    if name != "matched":
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                VersionedTable, "upsert", fail_before_checkpoint(VersionedTable.upsert)
            )
            patch.setattr(
                DailyTable,
                "replace_days",
                fail_before_checkpoint(DailyTable.replace_days),
            )
            create_job().catch_up()
    create_job().catch_up()
    create_job().catch_up()
    expected = batch_fn(inputs.georeferenced(spark, awkward_dir)).collect()
    assert expected
    assert_rows_equal(create_job().table(), expected)


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path, output):
    landing_dir = str(tmp_path / "landing")

    def ingest_calls(*event_times):
        made_up.incidents(spark, *({"fecha": time} for time in event_times)).write.mode(
            "append"
        ).parquet(landing_dir)
        job = incidents.parish_bursts(
            read_incident_stream(spark, landing_dir),
            made_up.catalog(spark),
            output,
            min_calls=2,
        )
        job.catch_up()
        return job.table().select("started_at", "ended_at", "cantidad").collect()

    assert (
        len(
            ingest_calls(
                *["3/3/2022 23:20", "4/3/2022 0:20"] * 2,
                "4/3/2022 0:00",
                "4/3/2022 0:50:01"
            )
        )
        == 2
    )
    assert ingest_calls("3/3/2022 23:50") == [
        (datetime(2022, 3, 3, 23, 20), datetime(2022, 3, 4, 0, 20), 5)
    ]


def test_file_stream_records_malformed_files_once_and_cleans_up_scratch(
    spark, tmp_path, output
):
    inbox = made_up.write_files(tmp_path / "inbox", made_up.MALFORMED_FILES)
    job = files.ingest_new_files(spark, inbox, output)
    initial_scratch_paths = storage.glob_paths(
        spark, storage.get_shared_folder(spark), "*/*"
    )
    job.catch_up()
    made_up.write_files(Path(inbox), {"2022/incidentes_later.csv": b""})
    job.catch_up()
    assert job.table().select("provincia").collect() == [("CAÑADA",)]
    status_df = spark.read.parquet(output.path("batches/*/file_status")).select(
        "archivo_origen", "status"
    )
    assert_rows_equal(
        status_df,
        [
            *made_up.MALFORMED_FILE_STATUSES.items(),
            ("incidentes_later.csv", "empty_file"),
        ],
    )
    assert set(
        storage.glob_paths(spark, storage.get_shared_folder(spark), "*/*")
    ) <= set(initial_scratch_paths)


def test_micro_batch_accesses_only_its_day_partition_and_expires_old_versions(
    spark, tmp_path, output
):
    landing_dir = str(tmp_path / "landing")

    def ingest_calls(*event_times):
        made_up.incidents(spark, *({"fecha": time} for time in event_times)).write.mode(
            "append"
        ).parquet(landing_dir)
        incidents.parish_bursts(
            read_incident_stream(spark, landing_dir), made_up.catalog(spark), output
        ).catch_up()

    ingest_calls("1/3/2022 9:00", "9/3/2022 9:00")
    other_partition = output.path("call_runs/rows/day=2022-03-01")
    for part_file in Path(other_partition).rglob("part-*"):
        part_file.write_bytes(b"made-up damage, on which any read would fail")
    mtimes_before = get_file_mtimes(other_partition)
    for _ in range(3):
        ingest_calls("9/3/2022 9:10")
    assert get_file_mtimes(other_partition) == mtimes_before
    assert_rows_equal(
        spark.read.parquet(output.path("call_runs/rows/day=2022-03-09")).select(
            "cantidad"
        ),
        [(3,), (4,)],
    )
