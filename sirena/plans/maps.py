"""Map layers of incident counts joined to parish boundaries."""

from pyspark.sql import DataFrame

from sirena.operators.geography import build_boundary_layer
from sirena.schema import PLACE_FIELDS
from sirena.sources.geojson import write_features
from sirena.sources.outputs import OutputFolder


def publish_boundary_layer(
    incidents: DataFrame,
    catalog: DataFrame,
    boundaries: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Write the boundary layer as the ``parish_layer`` table and as GeoJSON features, and return the table."""
    layer = output.write_table(
        "parish_layer", build_boundary_layer(incidents, catalog, boundaries)
    )
    write_features(
        output,
        "parish_layer.geojsonl",
        layer,
        ["parish_code", *PLACE_FIELDS, "cantidad"],
    )
    return layer
