"""Helpers for loading test data and comparing results."""

import csv
import io
import json
import os
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    """Return the path of the named directory of Parquet tables under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, **extra_tables
) -> None:
    """Assert that ``result`` has the schema and rows of ``sql`` run in DuckDB on ``data_dir`` and any extra tables."""

    def to_spark_type(type_name: str) -> str:
        return (
            f"array<{to_spark_type(type_name[:-2])}>"
            if type_name.endswith("[]")
            else _SPARK_TYPES.get(type_name, type_name.lower())
        )

    with connect(data_dir) as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, to_spark_type(str(duckdb_type)))
            for name, duckdb_type in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_rows_equal(result, expected.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def read_json(path: str):
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def read_csv_rows(path: str) -> list[list[str]]:
    """Return the header and data rows of a CSV file, or of a directory's part files in name order."""
    rows = []
    for part_file in sorted(Path(path).glob("part-*")) or [Path(path)]:
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert rows[:1] in ([], [header])
        rows += data_rows if rows else [header, *data_rows]
    return rows


def get_file_mtimes(root_dir: str) -> dict[str, int]:
    """Return the modification time of every file under ``root_dir``, for detecting rewritten files."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
