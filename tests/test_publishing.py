from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from sirena import cli
from sirena.queries.dashboard import top_province_series
from tests.made_up import write_files
from tests.support import read_json


def test_write_table_overwrites_only_previous_outputs(spark, output):
    write_files(
        Path(output.root), {"catalog/precious.txt": ["not written by this library"]}
    )
    with pytest.raises(FileExistsError):
        output.write_table("catalog", spark.range(1))
    assert Path(output.path("catalog/precious.txt")).exists()
    assert [
        output.write_table("own", spark.range(row_count)).count()
        for row_count in (3, 2)
    ] == [3, 2]


def test_top_province_series_filters_to_given_provinces(spark, awkward_dir):
    series_df = top_province_series(spark, awkward_dir, ["canada", "nowhere"])
    assert {row.provincia for row in series_df.collect()} == {"canada"}


@pytest.mark.parametrize("broken", ['"two\nlines",010150', 't,"0101\n50"'])
def test_multiline_csv_values_require_line_breaks_flag(spark, tmp_path, output, broken):
    header = (
        "Fecha,provincia,Canton,Cod_Parroquia,Parroquia,Servicio,Subtipo,DPA_PARROQ"
    )
    write_files(
        tmp_path,
        {
            "final.csv": [
                header,
                *(
                    f"2021-07-01,p,c,1,n,s,{suffix}"
                    for suffix in ("t,1", broken, "t,1")
                ),
            ]
        },
    )
    command = ["aggregate", str(tmp_path / "final.csv"), output.root]
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        cli.main(command, spark)
    cli.main([*command, "--line-breaks"], spark)
    assert read_json(output.path("published/metadatos.json"))["total_registros"] == 3
