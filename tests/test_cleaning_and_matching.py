from datetime import datetime

import pytest
from sirena.operators.catalog import prepare_catalog
from sirena.operators.cleaning import clean_incidents
from sirena.operators.columns import MissingColumnsError
from sirena.operators.duplicates import duplicate_events
from sirena.operators.matching import georeference
from sirena.plans import audits
from sirena.schema import INCIDENT_FIELDS, header
from sirena.session import settings_applied
from tests import made_up
from tests.support import assert_rows_equal, read_csv_rows, read_json


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="fecha, parroquia"):
        clean_incidents(made_up.incidents(spark, {}).drop("fecha", "parroquia"))
    with pytest.raises(MissingColumnsError, match="dpa_canton, dpa_despar"):
        prepare_catalog(
            made_up.table(spark, "parish_catalog", []).drop("dpa_despar", "dpa_canton")
        )


def test_cleaning_accepts_file_headers_and_missing_optional_columns(spark):
    raw = made_up.incidents(spark, {}).select(*INCIDENT_FIELDS[:5])
    cleaned = clean_incidents(raw.toDF(*map(header, raw.columns)))
    assert cleaned.select(*INCIDENT_FIELDS).collect() == [
        (
            datetime(2022, 3, 3, 10),
            "altamar",
            "rio verde",
            "010150",
            "la pena",
            None,
            None,
        )
    ]


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_georeference_joins_on_source_year_without_fan_out(spark, broadcast_threshold):
    duplicate_and_null_entries = [
        (2022, "10150", "A"),
        (2022, "010150", "B"),
        (2022, None, "C"),
    ]
    catalog = made_up.catalog(spark, *duplicate_and_null_entries, (2023, "20250", "D"))
    raw = made_up.incidents(
        spark,
        {},
        {"cod_parroquia": "10150.0 "},
        {"cod_parroquia": None},
        {"source_year": 2023},
        {"source_year": 2030},
    )
    with settings_applied(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        matched = georeference(raw, catalog).select("row_id", "dpa_parroq").collect()
    assert_rows_equal(
        matched, [(1, "010150"), (2, "010150"), (3, None), (4, None), (5, None)]
    )


def test_duplicate_detection_ignores_formatting_and_missing_key_columns(spark, output):
    duplicate_incident = {
        "fecha": "2022-03-03 10:00:00",
        "parroquia": " la  pena",
        "provincia": "OTRA",
        "servicio": None,
    }
    cleaned = clean_incidents(
        made_up.incidents(spark, {"servicio": None}, duplicate_incident, {})
    )
    assert_rows_equal(
        audits.report_duplicate_events(cleaned, output).select("row_id", "copies"),
        [(1, 2), (2, 2)],
    )
    assert read_json(output.path("reports/duplicate_events.json")) == {
        "duplicate_rows": 2
    }
    assert duplicate_events(cleaned.drop("servicio")).count() == 3


def test_sorted_export_is_ordered_across_part_files(spark, output):
    raw = made_up.incidents(
        spark, *({"fecha": f"{n * 7 % 40}/1/2022"} for n in range(200))
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        audits.export_sorted(clean_incidents(raw), output)
    _, *rows = read_csv_rows(output.path("incidentes_ordenados.csv"))
    assert [int(row[0]) for row in rows] == list(range(1, 201))
    assert rows == sorted(rows, key=lambda row: (row[2] or "undated", int(row[1])))


def test_diagnostics_keep_at_most_twenty_examples_per_file(spark, output):
    raw = made_up.incidents(
        spark,
        *[{"provincia": "0"}] * 25,
        {"provincia": None, "archivo_origen": "b.csv"},
        {},
    )
    audits.diagnose_raw_incidents(raw, output)
    assert_rows_equal(
        spark.read.parquet(output.path("examples")).select("row_id"),
        [(n,) for n in (*range(1, 21), 26)],
    )
    assert_rows_equal(
        spark.read.parquet(output.path("province_values")),
        [("0", 25), (None, 1), ("ALTAMAR", 1)],
    )
