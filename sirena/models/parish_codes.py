"""Prediction of official parish codes from reported place names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, posexplode, struct, when

from sirena.functions.measures import most_frequent
from sirena.operators.similarity import edit_distance_join
from sirena.operators.summaries import rollup_counts
from sirena.schema import PLACE_FIELDS

MAX_MISSPELLING_DISTANCE = 2

# Column combinations used to look up a place, from most to least specific.
_LOOKUP_KEYS = (PLACE_FIELDS, ("provincia", "parroquia"), ("canton", "parroquia"))


def _explode_lookup_keys(places: DataFrame) -> DataFrame:
    """Explode each place into one row per lookup key (``level``, ``names``). Only level 0 allows missing names."""
    exploded_keys = posexplode(
        array(*(array(*columns) for columns in _LOOKUP_KEYS))
    ).alias("level", "names")
    lookups = places.select("*", exploded_keys)
    return lookups.filter((col("level") == 0) | ~array_contains("names", ""))


def _most_frequent_spellings(training: DataFrame) -> DataFrame:
    """Return the most frequent place names for each code."""
    by_code = rollup_counts(
        training, "dpa_parroq", struct(*PLACE_FIELDS).alias("place")
    ).groupBy("dpa_parroq")
    top_spellings = by_code.agg(
        most_frequent("place").alias("place"), F.sum("cantidad").alias("cantidad")
    )
    return top_spellings.select("place.*", "dpa_parroq", "cantidad")


def predict_codes(training: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return a ``predicted_code`` for each distinct place in ``incidents``, or null if nothing matches.

    ``training`` holds matched places weighted by ``cantidad``. A place gets the most frequent code for an
    exact match on all three names, which is also the ``baseline_code``. The fallbacks are an exact match on
    parish name plus province or canton, and then a fuzzy match against the most frequent spelling of each
    parish in the same canton.
    """
    places = incidents.select(*PLACE_FIELDS).distinct()
    code_lookup = rollup_counts(
        _explode_lookup_keys(training), "level", "names", "dpa_parroq"
    )
    code_lookup = code_lookup.groupBy("level", "names").agg(
        most_frequent("dpa_parroq").alias("dpa_parroq")
    )
    exact_matches = (
        _explode_lookup_keys(places)
        .join(code_lookup, ["level", "names"], "left")
        .select(*PLACE_FIELDS, "level", "dpa_parroq")
    )

    has_name = col("parroquia") != ""
    spellings = _most_frequent_spellings(training.filter(has_name)).withColumnRenamed(
        "parroquia", "seen"
    )
    unmatched = exact_matches.filter(
        (col("level") == 0) & col("dpa_parroq").isNull() & has_name
    ).select(*PLACE_FIELDS)
    fuzzy_matches = edit_distance_join(
        unmatched,
        spellings,
        PLACE_FIELDS[:2],
        "parroquia",
        "seen",
        MAX_MISSPELLING_DISTANCE,
    )
    fuzzy_matches = fuzzy_matches.select(
        *PLACE_FIELDS,
        (col("distance") + len(_LOOKUP_KEYS)).alias("level"),
        "dpa_parroq",
        "cantidad"
    )

    candidate = when(
        col("dpa_parroq").isNotNull(), struct("level", -col("cantidad"), "dpa_parroq")
    )
    return (
        exact_matches.unionByName(fuzzy_matches, allowMissingColumns=True)
        .groupBy(*PLACE_FIELDS)
        .agg(
            F.min(candidate)["dpa_parroq"].alias("predicted_code"),
            F.min(when(col("level") == 0, col("dpa_parroq"))).alias("baseline_code"),
        )
    )
