"""Builders for small test inputs. All places, emergency calls and malformed values are synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sirena.operators.catalog import prepare_catalog
from sirena.schema import (
    CATALOG_FIELDS,
    INCIDENT_FIELDS,
    NORM_PLACE_FIELDS,
    PLACE_FIELDS,
)

RAW_HEADER = "Fecha;provincia;Canton;Cod_Parroquia;Parroquia;Servicio;Subtipo"
CATALOG_HEADER = [field.upper() for field in CATALOG_FIELDS]

# One valid raw file, one with a name that Hadoop can't open, one encoded as Latin-1 and one zero-byte file.
MALFORMED_FILES = {
    "2021/incidentes_sound.csv": [RAW_HEADER, "d;CAÑADA;c;1;n;s;t"],
    "2021/incidentes_10:30.csv": [RAW_HEADER, "d;p;c;1;n;s;t"],
    "2021/incidentes_latin.csv": f"{RAW_HEADER}\nd;p;c;1;n;s;t\n\nd;CAÑADA;c;1;n;s;t\nñ\n".encode(
        "latin-1"
    ),
    "2021/incidentes_pending.csv": b"",
}
MALFORMED_FILE_STATUSES = {
    "incidentes_sound.csv": "ok",
    "incidentes_10:30.csv": "unreadable",
    "incidentes_latin.csv": "bad_encoding",
    "incidentes_pending.csv": "empty_file",
}

_TIMESTAMP_TYPE = pa.timestamp("us")
_SOURCE_FILE_FIELDS = {"source_year": pa.int32(), "archivo_origen": pa.string()}


def _string_fields(*names):
    return dict.fromkeys(names, pa.string())


SCHEMAS = {
    "incidents_raw": {
        "row_id": pa.int64(),
        **_SOURCE_FILE_FIELDS,
        "received_at": _TIMESTAMP_TYPE,
        **_string_fields(*INCIDENT_FIELDS, "unnamed_7"),
    },
    "incident_resends": {
        "resend_row_id": pa.int64(),
        **_SOURCE_FILE_FIELDS,
        "received_at": _TIMESTAMP_TYPE,
        **_string_fields(*INCIDENT_FIELDS),
    },
    "incident_history": {
        **_SOURCE_FILE_FIELDS,
        **_string_fields(*INCIDENT_FIELDS, *NORM_PLACE_FIELDS, "dpa_parroq"),
    }
    | {"fecha": _TIMESTAMP_TYPE, "cod_parroquia": pa.int64()},
    "source_files": {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "header_line": pa.string(),
    },
    "source_lines": {
        "line_id": pa.int64(),
        "file_id": pa.int64(),
        "line_text": pa.string(),
    },
    "catalog_workbooks": {"file_path": pa.string(), "xlsx_bytes": pa.binary()},
    "parish_catalog": {
        "catalog_year": pa.int32(),
        **_string_fields("unnamed_0", *CATALOG_FIELDS),
    },
    "provinces": _string_fields("province_code", "province_name"),
    "place_searches": {
        "search_id": pa.int64(),
        **_string_fields(*PLACE_FIELDS),
        "fragments": pa.list_(pa.string()),
    },
}


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_files(root_dir: Path, files: dict[str, list[str] | bytes]) -> str:
    """Write files under ``root_dir``, each given as a list of lines or as raw bytes."""
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        data = (
            content
            if isinstance(content, bytes)
            else "".join(f"{line}\n" for line in content).encode()
        )
        (root_dir / name).write_bytes(data)
    return str(root_dir)


def incidents(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw incident per dict of overrides, starting from defaults that match ``catalog``."""
    defaults = {
        "source_year": 2022,
        "archivo_origen": "incidentes_marzo.csv",
        "received_at": datetime(2022, 4, 5),
        "fecha": "3/3/2022 10:00",
        "provincia": "ALTAMAR",
        "canton": "RÍO VERDE",
        "cod_parroquia": "10150.0",
        "parroquia": "LA PEÑA",
        "servicio": "Atención Médica",
        "subtipo": "Caída",
    }
    return table(
        spark,
        "incidents_raw",
        [
            {"row_id": n, **defaults, **override}
            for n, override in enumerate(overrides, 1)
        ],
    )


def catalog(spark: SparkSession, *entries: tuple[int, str, str]) -> DataFrame:
    """Create a prepared catalog from (year, code, parish name) entries, or from the default incident's parish."""
    rows = [
        {
            "catalog_year": year,
            **dict(
                zip(CATALOG_FIELDS, ["01", "ALTAMAR", "0101", "RÍO VERDE", code, name])
            ),
        }
        for year, code, name in entries or [(2022, "010150", "LA PEÑA")]
    ]
    return prepare_catalog(table(spark, "parish_catalog", rows))


def build_workbook_from_xml(
    sheet_rows: str, shared_strings: str | None = None
) -> bytes:
    """Build an XLSX workbook whose first sheet, stored as ``sheet2.xml``, contains the given row elements."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*relationships):
        elements = [
            f'<Relationship Id="r{index}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(relationships)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "s.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>'
            '<sheet name="list" r:id="r1"/><sheet name="notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>7</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>",
    }
    if shared_strings:
        parts["xl/s.xml"] = f"<sst {main_xmlns}>{shared_strings}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(*codes: str, header: list[str] = CATALOG_HEADER) -> bytes:
    """Build a catalog workbook with a title row, a header row and one parish row per code."""
    rows = [
        ["Parishes"],
        header,
        *(["01", "ALTAMAR", "0101", "RÍO VERDE", code, "LA PEÑA"] for code in codes),
    ]
    cells = (
        "".join(
            f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>' for value in row
        )
        for row in rows
    )
    return build_workbook_from_xml("".join(f"<row>{row}</row>" for row in cells))


_PROVINCES = [
    "ALTAMAR",
    " altamar\t",
    "CAÑADA",
    "Can\u0303ada",
    "CANYADA",
    "0",
    " 0 ",
    "00",
    "Zona  No Delimitada",
    "ZONA NO DELIMITADA",
    "",
    "\xa0",
    None,
]
_CANTONS = ["RÍO VERDE", "rio\xa0verde", "EL ORO", "0", " ", None]
_PARISHES = [
    "LA PEÑA",
    "la pena",
    "LA PENAS",
    "LA PINAS",
    "LAS PINAS",
    "GRAL. “Æ” (1º)",
    "O",
    "OX",
    "Straße",
    "",
    None,
]
_PARISH_CODES = [
    "010150",
    "10150",
    "10150.0",
    "10150.0 ",
    "10150.00",
    " 10151\xa0",
    "020250",
    "20251.0",
    "030350",
    "1234567",
    "ab1",
    "-5",
    "+10150",
    "10150.7",
    "9" * 20,
    "0",
    " ",
    None,
]
_DATES = [
    "1/7/2021",
    "01-07-2021 0:00",
    "2021-07-01",
    "2021-07-01T00:00:00",
    " 5/9/2021 0:30 ",
    "31/12/2021 23:59:59",
    "29/2/2024 9:05",
    "29/2/2023",
    "1/7-2021",
    "1/7/21",
    "2021-7-1",
    "1/1/1970",
    "3/3/2022 24:00",
    "never",
    "",
    None,
]
_SERVICES = ["Atención Médica", "ATENCION  MEDICA", "Orden Público", " ", None]
_SUBTYPES = ["Caída", 'Ruido; "alto", fuerte', "Riña", "", None]
_SOURCE_FILES = [
    (2021, "a.csv"),
    (2021, "b +ñ%20=.csv"),
    (2022, "a.csv"),
    (2023, "c.csv"),
    (2025, "d.csv"),
    (2026, ""),
]


def _generate_edge_case_incidents(
    rng: random.Random, id_column: str, num_rows: int, source_files: list[tuple]
) -> list[dict]:
    def generate_incident(index: int) -> dict:
        year, file_name = rng.choice(source_files)
        pools = (
            _DATES,
            _PROVINCES,
            _CANTONS,
            _PARISH_CODES,
            _PARISHES,
            _SERVICES,
            _SUBTYPES,
        )
        # Create a hot key: a third of the rows share one location and have timestamps close together.
        fields = dict(
            zip(
                INCIDENT_FIELDS,
                (pool[0] if index % 3 == 0 else rng.choice(pool) for pool in pools),
            )
        )
        if index % 3 == 0:
            fields["fecha"] = (
                f"5/9/2021 {rng.choice([0, 1, 5, 6, 23])}:{rng.choice(['00', '30', '31'])}"
            )
        received_at = datetime(year + 1, 1, rng.choice([1, 1, 2]), microsecond=500_000)
        unnamed_value = (
            rng.choice([None, "", "x", "X", str(rng.randrange(20))])
            if year == 2021
            else None
        )
        file_metadata = {
            "source_year": year,
            "archivo_origen": file_name,
            "received_at": received_at,
        }
        return {
            id_column: index * 7 - 50,
            **file_metadata,
            **fields,
            "unnamed_7": unnamed_value,
        }

    return rng.sample([generate_incident(index) for index in range(num_rows)], num_rows)


def _generate_edge_case_history(rng: random.Random) -> list[dict]:
    days = [
        datetime(*day)
        for day in (
            (2021, 9, 5),
            (2021, 9, 6),
            (2022, 9, 11),
            (2024, 3, 31),
            (2025, 3, 1),
        )
    ]
    names = ["altamar", "canada", 'a "b", c', " padded ", "line\nbreak", "NA", "", None]
    rows = [
        {
            "source_year": rng.choice([2021, 2022, 2024]),
            "archivo_origen": rng.choice(["a.csv", "b.csv"]),
            "fecha": rng.choice(
                [
                    None,
                    *(
                        day + timedelta(minutes=rng.choice([0, 30, 700]))
                        for day in days
                    ),
                ]
            ),
            "cod_parroquia": rng.choice([None, -3, 0, 10150, 20250, 2**40]),
            "dpa_parroq": rng.choice(
                [
                    None,
                    "10150.0",
                    "10150",
                    "010150",
                    "020250.0",
                    "030350 ",
                    "1234567",
                    "",
                ]
            ),
            **{
                field: rng.choice(names)
                for field in (
                    *PLACE_FIELDS,
                    "servicio",
                    "subtipo",
                    "prov_norm",
                    "canton_norm",
                )
            },
        }
        for _ in range(400)
    ]
    yearly_source = {"archivo_origen": "eventos_2021_completo_georreferenciado.csv"}
    duplicated_rows = [
        row | yearly_source for row in rows if row["source_year"] == 2021
    ]
    return [*rows, *duplicated_rows, rows[0] | yearly_source | {"source_year": 2022}]


def _generate_edge_case_catalog(rng: random.Random) -> list[dict]:
    codes = [
        "010150",
        "10150.0",
        "10151",
        "020250 ",
        "020251",
        "030350",
        "030351",
        "030352",
        "ab1",
        None,
    ]
    return [
        {
            "catalog_year": year,
            "dpa_provin": "01",
            "dpa_despro": rng.choice(
                ["ALTAMAR", "Altamar ", "ALTAMAR", "CAÑADA", None]
            ),
            "dpa_descan": rng.choice(["RÍO VERDE", "RÍO VERDE", "EL ORO", "", None]),
            "dpa_parroq": code,
            "dpa_despar": rng.choice(["LA PEÑA"] * 6 + _PARISHES),
        }
        for year in (2020, 2021, 2022, 2024, 2025)
        for code in ["010150", *rng.choices(codes, k=7)]
    ] + [{"catalog_year": 2023, "dpa_despro": "* Only a footnote"}]


def _generate_edge_case_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    monthly_header = (
        RAW_HEADER.replace(";", ",") + ",prov_norm,canton_norm,parr_norm,DPA_PARROQ"
    )
    headers = {
        "2021/emergencias_a +[1]%20.csv": "\ufeff" + RAW_HEADER,
        "2021/incidentes_b.csv": '"Parroquia";"Fecha";provincia;Cod_Parroquia;Canton;;Fecha',
        "2021/incidentes_c.csv": RAW_HEADER.upper(),
        "2022/incidentes_b.csv": RAW_HEADER + ";",
        "2022/incidentes_empty.csv": None,
        "2022/incidentes_georreferenciado.csv": RAW_HEADER,
        "2022/old/incidentes_b.csv": RAW_HEADER,
        "2023/incidentes_b.csv": RAW_HEADER,
        "notes.txt": "Hello",
        "2021/incidentes_a_georreferenciado.csv": monthly_header,
        "2021/incidentes_b_georreferenciado.csv": "DPA_PARROQ,FECHA,a.b,provincia,Canton,Cod_Canton,Parroquia,",
        "2022/emergencias_a_georreferenciado.csv": "Fecha,Cod_Parroquia,Unnamed: 7",
        "2021/eventos_2021_completo_georreferenciado.csv": monthly_header
        + ",archivo_origen",
        "2022/eventos_2022_completo_georreferenciado.csv": "Cod_Parroquia,Fecha,provincia,DPA_PARROQ,Cod_Canton",
    }
    values = [
        "2021-09-05 00:30:00",
        "2021-02-30",
        "5/9/2021",
        "10150",
        "10150.0",
        "000nan",
        "NA",
        '"NA"',
        " NA",
        "",
        '""',
        "ALTAMAR",
        "Peña ",
        '"a;b,c"',
        '"say ""hi"""',
        'in"side',
        '"closed"tail',
    ]
    files, lines = [], []
    for file_id, (path, header) in enumerate(headers.items()):
        modified_at = datetime(2021 + file_id % 5, 6, 1)
        files.append(
            {
                "file_id": file_id,
                "file_path": path,
                "modified_at": modified_at,
                "header_line": header,
            }
        )
        if header:
            separator = ";" if ";" in header else ","
            field_counts = [
                header.count(separator) + 1 + rng.choice([0, 0, 0, 0, -1, 1])
                for _ in range(60)
            ]
            data_lines = [
                separator.join(rng.choices(values, k=field_count))
                for field_count in field_counts
            ]
            edge_case_lines = [
                "",
                "  ",
                header.lstrip("\ufeff"),
                data_lines[0],
                f'x{separator}"open{separator}quote',
            ]
            lines += [
                {"file_id": file_id, "line_text": text}
                for text in data_lines + edge_case_lines
            ]
    lines.append({"file_id": 99, "line_text": "of no listed file"})
    return files, [
        line | {"line_id": line_id}
        for line, line_id in zip(lines, rng.sample(range(-9, 10**6), len(lines)))
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all input tables with nulls, blanks, ties, duplicates, a hot key and unusual text."""
    rng = random.Random(seed)
    files, lines = _generate_edge_case_files(rng)
    fragments = [
        ["pe", "LA"],
        ["la", "PEÑA"],
        ["gral.", "(1"],
        [None, "x"],
        ["a", "a", "a"],
        [""],
        ["zzz"],
    ]
    fragments += [[None], [], None]
    searches = [
        dict(
            zip(
                PLACE_FIELDS,
                (rng.choice(pool) for pool in (_PROVINCES, _CANTONS, _PARISHES)),
            )
        )
        for _ in fragments
    ]
    searches[0] = {
        "provincia": "altamar",
        "canton": "río verde",
        "parroquia": "La Peña",
    }
    return {
        "incidents_raw": _generate_edge_case_incidents(
            rng, "row_id", 900, _SOURCE_FILES
        ),
        "incident_resends": _generate_edge_case_incidents(
            rng, "resend_row_id", 150, [*_SOURCE_FILES[:3], (2022, "new.csv")]
        ),
        "incident_history": _generate_edge_case_history(rng),
        "parish_catalog": _generate_edge_case_catalog(rng),
        "provinces": [
            dict(zip(SCHEMAS["provinces"], row))
            for row in (("01", "ALTAMAR"), ("02", "CANADA"))
        ],
        "place_searches": [
            {"search_id": n, **search, "fragments": fragments[n]}
            for n, search in enumerate(searches)
        ],
        "source_files": files,
        "source_lines": lines,
        "catalog_workbooks": [
            {
                "file_path": "2021/CODIFICACIÓN_2021.xlsx",
                "xlsx_bytes": workbook("010150", "10150"),
            },
            {
                "file_path": "2022/CODIFICACIÓN_2022.xlsx",
                "xlsx_bytes": workbook("10150"),
            },
            {
                "file_path": "2023/CODIFICACIÓN_2023.xlsx",
                "xlsx_bytes": workbook("10150")[:200],
            },
        ],
    }
