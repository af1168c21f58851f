"""Prediction of the responding service from the incident subtype."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
)

from sirena.functions.measures import most_frequent
from sirena.operators.summaries import rollup_counts
from sirena.sources.outputs import OutputFolder

_WEIGHTS_SCHEMA = "evidence string, value string, servicio string, share double"


def _explode_subtype_words() -> Column:
    return explode(array_distinct(regexp_extract_all("subtipo", lit(r"(\p{L}+)"))))


@dataclass(frozen=True)
class ServiceModel:
    """A classifier based on each service's share of incidents per ``subtype``, per ``word``, and ``overall``.

    A known subtype gets its most frequent service. An unseen one, such as a free-text note, is classified by a
    weighted vote of its words. Each weight is the squared share, so discriminative words outweigh common ones.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> "ServiceModel":
        """Fit to cleaned ``subtipo`` and ``servicio`` values, weighted by ``cantidad``."""

        def select_feature(feature_type: str, value: Column) -> DataFrame:
            return counts.select(
                lit(feature_type).alias("evidence"),
                value.alias("value"),
                "servicio",
                "cantidad",
            )

        features = select_feature("subtype", col("subtipo")).union(
            select_feature("word", _explode_subtype_words())
        )
        feature_counts = rollup_counts(
            features.union(select_feature("overall", lit(""))).dropna(),
            "evidence",
            "value",
            "servicio",
        )
        share = col("cantidad") / F.sum("cantidad").over(
            Window.partitionBy("evidence", "value")
        )
        return cls(feature_counts.withColumn("share", share).drop("cantidad"))

    def save(self, output: OutputFolder, name: str) -> None:
        """Save the model as a table."""
        output.write_table(name, self.weights)

    @classmethod
    def load(cls, output: OutputFolder, name: str) -> "ServiceModel":
        """Load a saved model."""
        return cls(output.read_table(name, _WEIGHTS_SCHEMA))

    def _evidence(self, feature_type: str, alias: str) -> DataFrame:
        return self.weights.filter(col("evidence") == feature_type).select(
            col("value").alias(alias), "servicio", "share"
        )

    def predict(self, incidents: DataFrame) -> DataFrame:
        """Return ``predicted_servicio`` and ``baseline_servicio`` (no word voting) for each distinct ``subtipo``."""
        top_service = most_frequent("servicio", "share")
        known_subtypes = (
            self._evidence("subtype", "subtipo")
            .groupBy("subtipo")
            .agg(top_service.alias("known"))
        )
        subtypes = (
            incidents.select("subtipo")
            .distinct()
            .join(known_subtypes, "subtipo", "left")
        )
        votes = (
            subtypes.filter(col("known").isNull())
            .select("subtipo", _explode_subtype_words().alias("word"))
            .join(self._evidence("word", "word"), "word")
            .groupBy("subtipo", "servicio")
            # Sum as decimals so near-ties resolve the same way regardless of row order.
            .agg(F.sum(F.pow("share", 2).cast("decimal(10, 9)")).alias("share"))
        )
        default_service = self._evidence("overall", "any").agg(top_service).scalar()
        return subtypes.join(
            votes.groupBy("subtipo").agg(top_service.alias("voted")), "subtipo", "left"
        ).select(
            "subtipo",
            coalesce("known", "voted", default_service).alias("predicted_servicio"),
            coalesce("known", default_service).alias("baseline_servicio"),
        )
