"""Read and write GeoJSON map layers, with geometries stored as JSON strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    to_json,
    translate,
)

from sirena import storage
from sirena.sources.outputs import OutputFolder


def read_boundaries(
    spark: SparkSession, path: str, code_property: str = "DPA_PARROQ"
) -> DataFrame:
    """Read GeoJSON features into a DataFrame with ``dpa_parroq`` and ``geometry`` columns.

    A ``.geojsonl`` path is read as one feature per line and can be any size. Otherwise each file is read as
    a single FeatureCollection, which must fit in one task's memory.
    """
    feature_schema = f"properties struct<`{code_property}` string>, geometry string"
    reader = spark.read.option("mode", "FAILFAST")
    input_path = storage.literal_path(path)
    if path.rstrip("/").endswith(".geojsonl"):
        features = reader.schema(feature_schema).json(input_path)
    else:
        collections = reader.schema(f"features array<struct<{feature_schema}>>").json(
            input_path, multiLine=True
        )
        features = collections.select(inline("features"))
    return features.select(
        col("properties")[code_property].alias("dpa_parroq"), "geometry"
    )


def write_features(
    output: OutputFolder, name: str, layer: DataFrame, properties: Sequence[str]
) -> None:
    """Write a layer as newline-delimited GeoJSON, which mapping tools can read incrementally."""
    feature_json = concat(
        lit('{"type":"Feature","properties":'),
        to_json(struct(*properties), {"ignoreNullFields": "false"}),
        lit(',"geometry":'),
        coalesce(translate("geometry", "\r\n", "  "), lit("null")),
        lit("}"),
    )
    output.writer(name, layer.select(feature_json)).save(format="text")
