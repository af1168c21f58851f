"""Loaders that build the queries' input DataFrames from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sirena.operators.catalog import prepare_catalog
from sirena.operators.cleaning import clean_incidents
from sirena.operators.matching import select_final_incidents, georeference
from sirena.sources.manifest import classify_files
from sirena.sources.tables import read_table

# Default catalog edition for jobs that use a single edition.
FIRST_EDITION = 2021


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incidents table."""
    return read_table(spark, data_dir, "incidents_raw")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw incidents."""
    return clean_incidents(raw(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare all editions of the parish catalog."""
    return prepare_catalog(read_table(spark, data_dir, "parish_catalog"))


def georeferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned incidents, matched to the catalog edition for their source year."""
    return georeference(raw(spark, data_dir), catalog(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy incident history table, which covers all years."""
    return read_table(spark, data_dir, "incident_history")


def final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched rows of the incident history table."""
    return select_final_incidents(history(spark, data_dir))


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of archived text files and their headers, and classify each file."""
    return classify_files(read_table(spark, data_dir, "source_files"))
