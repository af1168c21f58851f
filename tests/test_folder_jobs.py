"""Tests for the batch jobs that read year folders, mostly run through the CLI."""

import json
import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from sirena import cli
from sirena.plans import tables
from sirena.queries import available_queries
from sirena.storage import CHECKPOINT_SETTING
from tests.made_up import RAW_HEADER, workbook, write_files
from tests.support import assert_rows_equal, get_data_dir


@pytest.fixture
def inbox(tmp_path):
    """Create year folders with synthetic calls and deliberate data quality issues."""
    call_row = '5/9/2021 0:30;ALTAMAR;RÍO VERDE;10150.0;LA PEÑA;Atención Médica;"Caída; ""grave"", en casa"'
    files = {
        "2021/CODIFICACIÓN_2021.xlsx": workbook("010150", "10150"),
        "2021/emergencias_a +ñ.csv": [
            RAW_HEADER,
            call_row,
            call_row,
            call_row.replace("10150", "20250"),
            call_row + ";surplus",
        ],
        "2021/emergencias_a_georreferenciado.csv": [RAW_HEADER, call_row],
        "2021/emergencias_sin zona=ñ.csv": [
            RAW_HEADER,
            call_row.replace("ALTAMAR", "0"),
        ],
        "2022/CODIFICACIÓN_2022.xlsx": workbook("020250"),
        "2022/incidentes_b.csv": [
            "provincia;Canton;Parroquia;Cod_Parroquia;Fecha",
            "CAÑADA;ORO; ;20250;31/12/2021",
        ],
        "2022/incidentes_c.csv": ["provincia;Canton", "CAÑADA;ORO"],
        "2023/incidentes_d.csv": [RAW_HEADER, call_row],
    }
    return write_files(tmp_path / "inbox", files)


EXPECTED_CSV_OUTPUTS = {
    "conteos_ano_mes.csv": "Año,Mes,Cantidad\n2021,9,2\n2021,12,1\n",
    "conteos_dia_semana.csv": "DiaSemana,Cantidad\n4,1\n6,2\n",
    "conteos_provincia.csv": "Provincia,Cantidad\naltamar,2\ncanada,1\n",
    "evolucion_provincia.csv": "Año_Mes,provincia,Cantidad\n2021-09,altamar,2\n2021-12,canada,1\n",
    "conteos_canton.csv": "Canton,provincia,Cantidad\noro,canada,1\nrio verde,altamar,2\n",
    "conteos_ano_servicio.csv": "Año,Servicio,Cantidad\n2021,atencion medica,2\n",
    "ranking_parroquias.csv": 'Parroquia,provincia,Cantidad\nla pena,altamar,2\n"",canada,1\n',
}


def published(output_dir):
    part_files = Path(output_dir, "published").glob("*.csv/part-*")
    return {
        part_file.parent.name: part_file.read_text(encoding="utf-8")
        for part_file in part_files
    }


def test_manifest_and_watch_commands(spark, inbox, output, capsys):
    cli.main(["manifest", inbox], spark)
    files_section, columns_section = (
        capsys.readouterr().out.replace(" ", "").split("Columns")
    )
    assert files_section.count("|raw|") == 5 and "|raw|Servicio|3|" in columns_section
    for _ in range(2):
        cli.main(["watch", inbox, output.root], spark)
        assert capsys.readouterr().out.count("LA PEÑA") == 5


def test_imported_folders_can_be_queried(spark, inbox, output, capsys):
    cli.main(["import", inbox, output.root, "--history-from-raw"], spark)
    queries = available_queries()
    assert (
        queries["top_parishes"](spark, output.root).first().etiqueta
        == "la pena (altamar)"
    )
    assert (
        queries["duplicate_events"](spark, output.root)
        .select("row_id")
        .distinct()
        .count()
        == 3
    )
    assert_rows_equal(
        queries["province_domain_violations"](spark, output.root).select("provincia"),
        [("canada",)],
    )
    assert_rows_equal(
        queries["count_province"](spark, output.root), [("altamar", 2), ("canada", 1)]
    )
    cli.main(
        ["lookup", output.root, "--parroquia", "peña", "--fragments", "PEÑ"], spark
    )
    stdout = capsys.readouterr().out
    assert "loose" in stdout and "similar" in stdout


def test_query_command_defaults_to_top_parishes(spark, output):
    cli.main(
        [
            "query",
            get_data_dir("sf0.001"),
            "--option",
            "n=20",
            "--output-dir",
            output.root,
        ],
        spark,
    )
    assert spark.read.parquet(output.path("results/top_parishes")).count() == 20
    with pytest.raises(ValueError, match="10 to 30"):
        cli.main(["query", get_data_dir("sf0.001"), "--option", "n=31"], spark)


def test_import_builds_each_table_from_its_source_files(spark, tmp_path, output):
    files = {
        "2021/CODIFICACIÓN_2021.xlsx": workbook("010150"),
        "2026/incidentes_a.csv": [
            f"{RAW_HEADER};",
            "z;p;c;1;n;s;t;stray",
            "a;p;c;1;n;s;t;NA",
        ],
        "2021/incidentes_a_georreferenciado.csv": [
            "Fecha,Cod_Parroquia,DPA_PARROQ",
            "2021-07-01,10150.0,10150.0",
        ],
    }
    input_dir = write_files(tmp_path / "in", files)
    os.utime(f"{input_dir}/2026/incidentes_a.csv", (1e9, 1e9 + 0.9))
    for _ in range(2):
        tables.import_folders(
            spark, input_dir, output.root, time_zone="America/Guayaquil"
        )

    def read_table(name):
        return spark.read.parquet(output.path(f"{name}.parquet"))

    received_at = datetime(2001, 9, 8, 20, 46, 40)
    raw_df = (
        read_table("incidents_raw")
        .orderBy("row_id")
        .select("received_at", "fecha", "unnamed_7")
    )
    assert raw_df.collect() == [(received_at, "z", "stray"), (received_at, "a", None)]
    history_df = read_table("incident_history").select(
        "fecha", "cod_parroquia", "dpa_parroq"
    )
    assert history_df.collect() == [(datetime(2021, 7, 1), 10150, "010150")]
    assert read_table("provinces").collect() == [("01", "ALTAMAR")]
