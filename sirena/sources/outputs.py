"""Read and write the Parquet tables, CSV exports and JSON documents in a job's output folder."""

import csv
import io
import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sirena import storage
from sirena.functions.expressions import named, quoted
from sirena.operators.columns import require_columns
from sirena.schema import header
from sirena.session import run_concurrently

log = logging.getLogger(__name__)

# Hidden directory with one marker file for each dataset that the output folder owns.
_OWNERSHIP_MARKER_DIR = "_sirena"

# Embedded quotes are doubled and values are never trimmed. Null is written as an empty field, an empty string as "".
_CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default Spark also reads "" as null. With a sentinel that never occurs in the data, only unquoted empty
# fields are null.
_UNUSED_NULL_MARKER = "\uffff"
# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_DIALECT,
        header=True,
        multiLine=line_breaks,
        nullValue=_UNUSED_NULL_MARKER,
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, line_breaks: bool = False
) -> DataFrame:
    """Read the columns in ``schema`` from a CSV file or a folder of part files, cast to their declared types.

    Columns are resolved by header name, case-insensitively. A value that can't be cast becomes null, but a record
    that doesn't match the header is an error. So is a line break inside a quoted value, unless ``line_breaks``
    is set; multiline files can't be split across tasks.
    """
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    raw_df = (
        _csv_reader(spark, line_breaks)
        .options(**strict_options)
        .csv(storage.literal_path(path))
    )
    fields = StructType.fromDDL(schema).fields
    require_columns(raw_df, [header(field.name) for field in fields], path)
    return raw_df.select(
        [named(header(f.name)).try_cast(f.dataType).alias(f.name) for f in fields]
    )


def header_line(headers: Sequence[str]) -> str:
    """Format column names as a CSV header line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(headers)
    return buffer.getvalue()


def partition_path(**values: object) -> str:
    """Return the relative Hive-style partition path for the given column values."""

    def escape_value(value: object) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )

    return "/".join(
        f"{column}={escape_value(value)}" for column, value in values.items()
    )


def _format_for_csv(df: DataFrame, headers: Mapping[str, str] | None) -> DataFrame:
    headers = headers or {}
    string_df = df.selectExpr(*(f"string({quoted(column)})" for column in df.columns))
    return string_df.toDF(
        *(headers.get(column, header(column)) for column in df.columns)
    )


@dataclass(frozen=True)
class OutputFolder:
    """Writes named outputs under ``root``. Each write overwrites only the output with that name."""

    spark: SparkSession
    root: str
    is_scratch: bool = False

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "OutputFolder":
        """Return an output folder at ``root`` or, if None, a scratch folder that is deleted on application exit."""
        return (
            cls(spark, root.rstrip("/"))
            if root
            else cls(spark, storage.create_scratch_folder(spark), is_scratch=True)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an output folder nested in this one."""
        return OutputFolder(self.spark, self.path(name), self.is_scratch)

    def writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites dataset ``name``. Raise if the path exists without an ownership marker."""
        marker_path = self.path(f"{_OWNERSHIP_MARKER_DIR}/{quote(name, safe='')}")
        if not self.is_scratch and not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is not an earlier output; choose another output folder"
                )
            storage.write_text(self.spark, marker_path, "")
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        return writer.options(partitionOverwriteMode="static", path=self.path(name))

    def _save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partition_values: Sequence | None,
        **options: Any,
    ) -> None:
        writer = self.writer(name, df).partitionBy(*partition_by)
        if partition_values is not None:
            first_column, *other_columns = partition_by

            def truncate_partition(value: object) -> None:
                partition_dir = self.path(
                    f"{name}/{partition_path(**{first_column: value})}"
                )
                truncate_writer = self.writer(
                    name, df.drop(first_column).filter(lit(False))
                ).option("path", partition_dir)
                truncate_writer.partitionBy(*other_columns).save(**options)

            run_concurrently(
                self.spark,
                *(
                    partial(truncate_partition, value)
                    for value in set(partition_values)
                ),
            )
            writer = writer.mode("append")
        writer.save(**options)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        partition_values: Sequence | None = None,
    ) -> DataFrame:
        """Write a Parquet table and return the full stored table.

        ``partition_values`` limits the overwrite to those values of the first partition column, such as specific
        years; ``df`` must contain only those values. All other partitions are left unchanged.
        """
        self._save(name, df, partition_by, partition_values, format="parquet")
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table. The explicit schema preserves the types and order of partition columns."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.read.schema(schema)
            .parquet(storage.literal_path(self.path(name)))
            .select(schema.names)
        )

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        partition_values: Sequence | None = None,
    ) -> None:
        """Write a folder of CSV part files, each with a header. Reading them in name order preserves row order."""
        self._save(
            name,
            _format_for_csv(df, headers),
            partition_by,
            partition_values,
            format="csv",
            header=True,
            **_CSV_DIALECT,
        )

    def replace_csv_partitions(
        self, name: str, df: DataFrame, headers: Mapping[str, str], column: str
    ) -> None:
        """Overwrite the CSV partitions for the values of ``column`` in ``df``, leaving other partitions unchanged."""
        writer = self.writer(name, _format_for_csv(df, headers)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(column).save(format="csv", header=True, **_CSV_DIALECT)

    def read_own_csv(self, name: str, schema: str) -> DataFrame:
        """Read a ``write_csv`` output with exactly this schema. An incomplete write or schema mismatch is an error."""
        if not storage.exists(self.spark, self.path(f"{name}/_SUCCESS")):
            raise FileNotFoundError(f"{self.path(name)} is missing or unfinished")
        reader = _csv_reader(self.spark, line_breaks=True).schema(schema)
        return reader.csv(storage.literal_path(self.path(name)), mode="FAILFAST")

    def export_csv_file(
        self, name: str, df: DataFrame, headers: Mapping[str, str] | None = None
    ) -> None:
        """Write a single CSV file for consumers that can't read part files. All bytes pass through the driver."""
        csv_df = _format_for_csv(df, headers)
        with storage.scratch_scope(self.spark):
            parts_dir = f"{storage.create_scratch_folder(self.spark)}/parts"
            csv_df.write.options(**_CSV_DIALECT, compression="none").csv(parts_dir)
            part_files = storage.glob_paths(self.spark, parts_dir, "part-*")
            storage.write_bytes(
                self.spark,
                self.path(name),
                header_line(csv_df.columns).encode(),
                part_files,
            )

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Write an indented UTF-8 JSON document."""
        text = json.dumps(document, ensure_ascii=False, indent=2, default=str)
        storage.write_text(self.spark, self.path(name), text + "\n")

    def read_document(self, name: str, schema: str) -> DataFrame:
        """Read a JSON document as a single-row DataFrame."""
        reader = self.spark.read.schema(schema).options(multiLine=True, mode="FAILFAST")
        return reader.json(storage.literal_path(self.path(name)))

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log a job's metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, dict(metrics))
        self.write_document(f"reports/{name}.json", metrics)
