"""Tests for discovering and reading delimited text files. All malformed lines are synthetic."""

import pytest

from sirena import storage
from sirena.sources.manifest import list_files
from tests.made_up import MALFORMED_FILES, MALFORMED_FILE_STATUSES, write_files
from tests.support import assert_rows_equal


def test_output_files_are_not_classified_as_inputs(spark, tmp_path):
    expected_kinds = {
        "2021/emergencias_a +b%20[1].csv": "raw",
        "2021/incidentes_.csv": "raw",
        "2021/emergencias_a_georreferenciado.csv": "monthly",
        "2021/incidentes_a_completo_georreferenciado.csv": "monthly",
        "2021/emergencias_a_completo_georreferenciado.csv": "yearly",
        "2022/eventos_2022_completo_georreferenciado.csv/part-00000.csv": "ignored",
        "2021/_copia.csv": "ignored",
        "_old/incidentes_a.csv": "ignored",
        "2021/.notes": "ignored",
        "2021/incidentes_10:30.csv": "raw",
        "2021/emergencias_georreferenciado.csv": "ignored",
        "2021/Emergencias_a.csv": "ignored",
        "2021/emergencias_a.csv.bak": "ignored",
        "2021/copy/emergencias_a.csv": "ignored",
        "emergencias_a.csv": "ignored",
    }
    root_dir = write_files(
        tmp_path / "in {ñ}",
        {path: b"x" * size for size, path in enumerate(expected_kinds)},
    )
    actual = list_files(spark, root_dir).select("file_path", "kind", "size_bytes")
    assert_rows_equal(
        actual,
        [
            (path, kind, size)
            for size, (path, kind) in enumerate(expected_kinds.items())
        ],
    )


def test_non_ascii_file_names_raise_under_ascii_jvm_encoding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_name_encoding", lambda spark: "ascii")
    assert (
        list_files(spark, write_files(tmp_path, {"2021/incidentes_a.csv": []})).count()
        == 1
    )
    with pytest.raises(RuntimeError, match="UTF-8 locale"):
        list_files(spark, write_files(tmp_path, {"2021/incidentes_ñ.csv": []}))
