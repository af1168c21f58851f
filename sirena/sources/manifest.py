"""List the files in the year folders and classify them as raw inputs or generated outputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from sirena import storage
from sirena.functions.expressions import as_column
from sirena.schema import MONTHLY_SUFFIX, YEARLY_SUFFIX

# File name patterns by kind. The first match wins, so an output is never misclassified as an input.
_FILE_KIND_PATTERNS = (
    ("yearly", r"(emergencias|eventos)_.*_completo_georreferenciado\.csv"),
    ("monthly", r"(emergencias|incidentes)_.*_georreferenciado\.csv"),
    ("ignored", r".*_georreferenciado\.csv"),
    ("raw", r"(emergencias|incidentes)_.*\.csv"),
)

# Matches a part file of a CSV output that this library wrote as a folder.
_OUTPUT_PART_PATTERN = r"^(?:source_year=)?([0-9]{4})/(?:archivo_salida=)?([^/]+_georreferenciado\.csv)/part-[^/]+\z"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"uri": pa.string(), "length": pa.int64(), "modified_millis": pa.int64()}
)

UNKNOWN_YEAR = 0


def monthly_output_name(raw_name: Column | str) -> Column:
    """Return the file name of a raw file's matched output."""
    return concat(regexp_replace(raw_name, r"\.csv\z", ""), lit(MONTHLY_SUFFIX))


def yearly_output_name(year: int | str) -> str:
    """Return the file name of a year's consolidated output."""
    return f"eventos_{year}{YEARLY_SUFFIX}"


def _classify_file_name(file_name: Column) -> Column:
    cases = [
        when(file_name.rlike(rf"(?s)^{pattern}\z"), kind)
        for kind, pattern in _FILE_KIND_PATTERNS
    ]
    return coalesce(*cases, lit("ignored"))


def classify_files(files_df: DataFrame, path: Column | str = "file_path") -> DataFrame:
    """Add ``source_year``, ``archivo_origen`` and ``kind`` to a DataFrame of relative paths.

    Only files directly in a four-digit year folder are ``raw``, ``monthly`` or ``yearly``; all others
    are ``ignored``.
    """
    path = as_column(path)
    year = when(path.rlike(r"^[0-9]{4}/[^/]+\z"), substring(path, 1, 4).cast("int"))
    file_name = substring_index(path, "/", -1)
    kind = when(year.isNull(), "ignored").otherwise(_classify_file_name(file_name))
    return files_df.withColumns(
        {"source_year": year, "archivo_origen": file_name, "kind": kind}
    )


def create_listing_df(
    spark: SparkSession, files: Iterable[storage.ListedFile]
) -> DataFrame:
    """Create a DataFrame of ``uri``, ``length`` and ``modificationTime``, matching a file stream's listing."""
    listing_df = spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], _LISTING_ARROW_SCHEMA)
    )
    return listing_df.select(
        "uri", "length", timestamp_millis("modified_millis").alias("modificationTime")
    )


def list_files(
    spark: SparkSession, root: str, years: Sequence[int] | None = None
) -> DataFrame:
    """List and classify the files under ``root``, optionally limited to ``years``; see ``classify_listing``.

    File contents are not read. Empty files and names that start with ``_`` or ``.`` are included.
    """
    storage.require_filename_encoding(spark, root)
    folders = [root]
    if years is not None:
        folders = [
            folder
            for year in set(years)
            if storage.exists(spark, folder := f"{root}/{year:04d}")
        ]
    files = [file for folder in folders for file in storage.walk(spark, folder)]
    return classify_listing(
        create_listing_df(spark, files), storage.qualify_path(spark, root)
    )


def list_flat_files(spark: SparkSession, path: str) -> DataFrame:
    """List a folder non-recursively and classify its files by name alone.

    If ``path`` is a single file, it is classified as raw unless it is an output. This layout has no year
    folders, so ``source_year`` is always ``UNKNOWN_YEAR``.
    """
    storage.require_filename_encoding(spark, path)
    root = storage.qualify_path(spark, path)
    name = substring_index("location", "/", -1)
    files_df = classify_listing(
        create_listing_df(spark, storage.walk(spark, path, recursive=False)), root
    )
    kind = when(
        (col("location") == root) & ~name.endswith(MONTHLY_SUFFIX), "raw"
    ).otherwise(_classify_file_name(name))
    return files_df.withColumns(
        {
            "file_path": name,
            "source_year": lit(UNKNOWN_YEAR),
            "archivo_origen": name,
            "kind": kind,
        }
    )


def classify_listing(listing_df: DataFrame, qualified_root: str) -> DataFrame:
    """Classify a file listing (``uri``, ``length``, ``modificationTime``).

    ``uri`` is the percent-encoded URI that Spark scans report, ``location`` is the decoded path used to
    open the file, and ``file_path`` is the path relative to the root.
    """
    location = url_decode(replace("uri", lit("+"), lit("%2B")))
    files_df = listing_df.select(
        "uri",
        location.alias("location"),
        substr(location, lit(len(qualified_root.rstrip("/")) + 2)).alias("file_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )
    return classify_files(files_df)


def is_output_part() -> Column:
    """Return a predicate for the part files of monthly or yearly outputs that this library wrote as folders."""
    return col("file_path").rlike(_OUTPUT_PART_PATTERN)


def classify_output_parts(files_df: DataFrame) -> DataFrame:
    """Classify output part files by their parent folder's name, for jobs that read outputs."""
    return classify_files(
        files_df, regexp_replace("file_path", _OUTPUT_PART_PATTERN, "$1/$2")
    )


def build_size_report(files_df: DataFrame) -> DataFrame:
    """Return each file's size along with the total size of all files of its kind."""
    totals_df = files_df.groupBy("kind").agg(F.sum("size_bytes").alias("kind_bytes"))
    return files_df.join(totals_df, "kind").select(
        "file_path", "source_year", "archivo_origen", "kind", "size_bytes", "kind_bytes"
    )


def fingerprint(files_df: DataFrame) -> str:
    """Return a fingerprint that changes whenever a file is added, removed or modified."""
    file_hash = xxhash64("uri", "size_bytes", "modified_at")
    count, digest = files_df.agg(F.count("*"), bit_xor(file_hash)).first()
    return f"{count}:{digest}"
