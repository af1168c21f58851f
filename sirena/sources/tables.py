"""Read Parquet tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from sirena.storage import literal_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a single file or a folder of part files."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))
