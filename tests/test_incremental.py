from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from sirena.operators.deliveries import to_deliveries
from sirena.plans.incremental import (
    MatchedIncidentStore,
    MonthlyCountStore,
    diff_monthly_counts,
)
from sirena.sources.stores import FileStore, VersionedTable
from tests import made_up
from tests.support import assert_rows_equal, get_file_mtimes


def create_incident_batch(spark, *rows, resent):
    """Build a batch from (file name, day received, overrides for the default incident) tuples."""
    records = [
        {"archivo_origen": name, "received_at": datetime(2022, 4, day), **overrides}
        for name, day, overrides in rows
    ]
    return to_deliveries(made_up.incidents(spark, *records), resent)


@pytest.fixture
def first_load(spark):
    rows = [(name, 5, {}) for name in ("kept", "shorter", "shorter", "tied")]
    return create_incident_batch(
        spark, *rows, ("emptied", 5, {"fecha": "1/1/2022"}), resent=False
    )


@pytest.fixture
def resends(spark):
    return [
        create_incident_batch(
            spark,
            ("shorter", 9, {"subtipo": "newest"}),
            ("kept", 4, {}),
            ("kept", 4, {}),
            resent=True,
        ),
        create_incident_batch(
            spark,
            ("shorter", 7, {}),
            ("tied", 5, {}),
            ("emptied", 6, {"provincia": "0"}),
            ("new", 1, {"fecha": "1/2/2022"}),
            resent=True,
        ),
    ]


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("order", [1, -1])
def test_upsert_keeps_latest_delivery_regardless_of_order(
    spark, output, first_load, resends, order
):
    store = MatchedIncidentStore(output, made_up.catalog(spark))
    store.upsert(first_load)
    unchanged_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output.root).items()
        if "=kept" in path
    }
    assert all([store.upsert(resend) for resend in resends[::order]])
    assert_rows_equal(
        store.incidents().select("archivo_origen", "resent", "subtipo"),
        [
            ("kept", False, "caida"),
            ("shorter", True, "newest"),
            ("tied", True, "caida"),
            ("new", True, "caida"),
        ],
    )
    mtimes = get_file_mtimes(output.root)
    assert unchanged_mtimes and unchanged_mtimes.items() <= mtimes.items()
    assert not store.upsert(resends[0].union(resends[1]).union(first_load))
    assert get_file_mtimes(output.root) == mtimes


def test_resume_overwrites_only_incomplete_outputs(
    spark, output, first_load, monkeypatch
):
    store = MatchedIncidentStore(output, made_up.catalog(spark))
    store.resume(first_load.filter("archivo_origen = 'kept'"), run=1)
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output.root).items()
        if "=kept" in path
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "mark_complete", stop)
        store.resume(first_load.filter("archivo_origen = 'shorter'").limit(1), run=1)

    restarted_store = MatchedIncidentStore(output, made_up.catalog(spark))
    restarted_store.resume(first_load, run=2)
    assert_rows_equal(restarted_store.incidents(), store.stored_form(first_load))
    runs_df = restarted_store.finished_files().drop("source_year")
    assert_rows_equal(
        runs_df, [("kept", 1), ("shorter", 2), ("tied", 2), ("emptied", 2)]
    )
    assert completed_mtimes.items() <= get_file_mtimes(output.root).items()


def test_interrupted_run_preserves_completed_years(spark, output, monkeypatch):
    batch_df = create_incident_batch(
        spark,
        *(("a.csv", 5, {"source_year": year}) for year in (2021, 2022)),
        resent=False
    )
    store = MatchedIncidentStore(output, made_up.catalog(spark))
    mark_complete = FileStore.mark_complete
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            FileStore, "mark_complete", lambda *args: stop(mark_complete(*args))
        )
        store.resume(batch_df, run=1)
    store.resume(batch_df, run=2)
    assert_rows_equal(store.finished_files(), [(2021, "a.csv", 1), (2022, "a.csv", 2)])


def test_monthly_counts_reflect_resends_after_interrupted_refresh(
    spark, output, first_load, resends, monkeypatch
):
    store = MonthlyCountStore(output, made_up.catalog(spark))
    store.load(first_load)
    initial_counts_df = store.counts()
    original_replace = VersionedTable.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            VersionedTable, "replace", lambda *args: stop(original_replace(*args))
        )
        store.refresh(resends[1])
    assert_rows_equal(store.counts(), initial_counts_df)

    for resend in resends:
        store.refresh(resend)
    assert_rows_equal(
        store.counts(), [("2022-02", "altamar", 1), ("2022-03", "altamar", 3)]
    )
    assert_rows_equal(
        diff_monthly_counts(initial_counts_df, store.counts()).select(
            "anio_mes", "change"
        ),
        [("2022-01", "deleted"), ("2022-02", "inserted"), ("2022-03", "updated")],
    )
    mtimes = get_file_mtimes(output.root)
    store.load(first_load)
    store.refresh(resends[1])
    assert get_file_mtimes(output.root) == mtimes


def test_versioned_table_merges_changes_idempotently(spark, output, tmp_path):
    table = VersionedTable(
        output, StructType.fromDDL("key string, value int"), ["key"], full_copy_every=3
    )
    assert table.read().collect() == []
    expected = {}
    for version, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {"a": None, None: 3}, {"b": None}, {"a": 5}]
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(rows, "key string, value int, deleted boolean"),
                version,
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows_equal(table.read(), list(expected.items()))

    # Simulate a partial file left by an interrupted write.
    made_up.write_files(
        tmp_path / "out", {"0000000005.changes/part-0.parquet": b"cut off"}
    )
    assert table.next_version() == 5
    assert_rows_equal(table.read(), list(expected.items()))
    assert_rows_equal(table.read(before=2), [("a", 1), ("b", 2), (None, 1)])
    with pytest.raises(ValueError, match="already past"):
        table.upsert(table.read(), 0)


def test_versioned_table_expires_versions_not_needed_for_replay(
    spark, output, tmp_path
):
    table = VersionedTable(
        output,
        StructType.fromDDL("key long, value long"),
        ["key"],
        full_copy_every=2,
        expire=True,
    )
    for version in (0, 1, 2, 3, 4, 4):
        table.upsert(
            spark.range(version, version + 1).selectExpr("id AS key", "id AS value"),
            version,
        )
    assert sorted(int(path.stem) for path in (tmp_path / "out").iterdir()) == [2, 3, 4]
    assert_rows_equal(table.read(), [(n, n) for n in range(5)])
