"""Tests for the single-file and flat-folder job. All calls and locations are synthetic."""

from datetime import datetime

import pytest

from sirena import cli
from tests.made_up import RAW_HEADER, workbook, write_files
from tests.support import read_csv_rows, get_file_mtimes

DATE_PARSING_CASES = {
    "7/25/2023": datetime(2023, 7, 25),
    "5/3/22": datetime(2022, 3, 5),
    " 5/9/21 0:30 ": datetime(2021, 9, 5, 0, 30),
    "3/4/2023": datetime(2023, 4, 3),
    "7-25-2023": None,
    "7/25/2023 24:00": None,
}


@pytest.fixture
def folder(tmp_path):
    files = {
        "parishes.xlsx": workbook("010150"),
        "broken.xlsx": workbook("010150", header=["DPA_PROVIN"]),
        "incidentes_dates.csv": [
            RAW_HEADER,
            *(f"{text};ALTAMAR;ORO;10150;SOL;;" for text in DATE_PARSING_CASES),
        ],
        "incidentes_extras.csv": [
            f"Nota.1;{RAW_HEADER};;DPA_PARROQ",
            ' Sí ;;ALTAMAR;ORO;9;LUNA;;;"a,b";NA',
        ],
        "incidentes_none.csv": [f"{RAW_HEADER};Nota"],
        "incidentes_bad.csv": ["Fecha"],
        "incidentes_old_georreferenciado.csv": [RAW_HEADER, ";ALTAMAR;ORO;10150;SOL;;"],
        "2021/incidentes_nested.csv": [RAW_HEADER, ";ALTAMAR;ORO;10150;SOL;;"],
        "calls.csv": [RAW_HEADER, ";ALTAMAR;ORO;10150;SOL;;"],
        "_hidden.csv": [RAW_HEADER, ";ALTAMAR;ORO;10150;SOL;;"],
    }
    return write_files(tmp_path / "in", files)


def written(output, stem):
    return output.path(f"outputs/archivo_salida={stem}_georreferenciado.csv")


def test_single_file_run_accepts_any_name_and_overwrites_only_its_partition(
    spark, folder, output
):
    def run_job(file_name):
        cli.main(
            [
                "georeference-flat",
                f"{folder}/{file_name}",
                f"{folder}/parishes.xlsx",
                output.root,
            ],
            spark,
        )

    run_job("incidentes_extras.csv")
    mtimes_before = get_file_mtimes(written(output, "incidentes_extras"))
    run_job("calls.csv")
    run_job("calls.csv")
    assert get_file_mtimes(written(output, "incidentes_extras")) == mtimes_before
    for stem in ("incidentes_extras", "calls"):
        assert list(map(len, read_csv_rows(written(output, stem)))) == [11, 11]
