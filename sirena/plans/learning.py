"""Jobs that train a model on earlier years, apply it to the remaining data and evaluate it against a baseline."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from sirena.functions.text import null_if_empty
from sirena.models import parish_profiles
from sirena.models.evaluation import FIRST_TEST_YEAR, accuracy
from sirena.models.forecast import SeasonalModel, forecast_errors, build_seasonal_table
from sirena.models.parish_codes import predict_codes
from sirena.models.services import ServiceModel
from sirena.operators.cleaning import clean_fields, filter_valid_province
from sirena.operators.matching import georeference, count_georeferenced, is_matched
from sirena.operators.summaries import rollup_counts, value_counts
from sirena.operators.trends import count_by_province_month
from sirena.schema import PLACE_FIELDS
from sirena.sources.outputs import OutputFolder
from sirena.storage import checkpoint, materialize

FORECAST_START = date(2025, 3, 1)
FORECAST_MONTHS = 6


def impute_missing_service(
    raw: DataFrame, output: OutputFolder, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict the service of every row not used for training; ``role`` is ``missing`` or ``test``."""
    is_training_year = (col("source_year") < first_test_year).alias("early")
    keyed = raw.withColumn("spelling", struct(is_training_year, "subtipo", "servicio"))
    # Process each distinct raw spelling once, then join the predictions back to the incidents at the end.
    spellings = value_counts(
        filter_valid_province(raw), is_training_year, "subtipo", "servicio"
    )
    spellings = clean_fields(
        spellings.withColumn("spelling", struct("early", "subtipo", "servicio"))
    )
    role = (
        when(null_if_empty("servicio").isNull(), "missing")
        .when(col("early"), "training")
        .otherwise("test")
    )
    counts = checkpoint(spellings.withColumn("role", role))
    is_training = col("role") == "training"

    ServiceModel.fit(counts.filter(is_training)).save(output, "service_model")
    predictions = (
        ServiceModel.load(output, "service_model")
        .predict(counts)
        .withColumnRenamed("subtipo", "kind")
    )
    scored = materialize(
        counts.filter(~is_training).join(
            predictions, col("subtipo").eqNullSafe(col("kind"))
        )
    )

    test_set = scored.filter(col("role") == "test")
    metrics = accuracy(
        test_set,
        "servicio",
        accuracy="predicted_servicio",
        baseline_accuracy="baseline_servicio",
    )
    output.report("service_accuracy", metrics)
    targets = (
        filter_valid_province(keyed)
        .select("row_id", "spelling")
        .join(scored, "spelling")
    )
    return targets.select("row_id", "role", "servicio", "predicted_servicio")


def predict_parish_code(
    raw: DataFrame,
    catalog: DataFrame,
    output: OutputFolder,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Predict a parish code from place names for every non-training row; ``role`` is ``unmatched`` or ``test``."""
    is_training = (col("source_year") < first_test_year) & is_matched()
    spellings = count_georeferenced(raw, catalog, "canton", "parroquia")
    counts = checkpoint(
        rollup_counts(
            spellings, is_training.alias("training"), *PLACE_FIELDS, "dpa_parroq"
        )
    )
    non_training = counts.filter(~col("training"))

    by_place = output.write_table(
        "code_by_place", predict_codes(counts.filter("training"), non_training)
    )
    predictions = by_place.withColumn("place", struct(*PLACE_FIELDS)).drop(
        *PLACE_FIELDS
    )
    join_condition = struct(*PLACE_FIELDS) == col("place")

    test_set = non_training.filter(is_matched()).join(predictions, join_condition)
    metrics = accuracy(
        test_set,
        "dpa_parroq",
        accuracy="predicted_code",
        baseline_accuracy="baseline_code",
    )
    output.report("parish_code_accuracy", metrics)

    role = when(is_matched(), "test").otherwise("unmatched").alias("role")
    targets = georeference(raw, catalog).filter(~is_training)
    return targets.join(predictions, join_condition, "left").select(
        "row_id", role, "dpa_parroq", "predicted_code"
    )


def forecast_province_counts(
    incidents: DataFrame,
    output: OutputFolder,
    start: date = FORECAST_START,
    months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast incident counts per province from the month of ``start``, training only on earlier months."""
    seasonal_table = build_seasonal_table(count_by_province_month(incidents), start)
    model = SeasonalModel.fit(seasonal_table)
    forecasts = model.predict(seasonal_table, start, months)
    output.write_document("forecast_model.json", asdict(model))
    output.report("forecast_errors", forecast_errors(forecasts).first().asDict())
    return forecasts


def cluster_parish_profiles(incidents: DataFrame, output: OutputFolder) -> DataFrame:
    """Cluster parishes by service distribution, and write each cluster's mean profile to ``cluster_profiles``."""
    profiles = parish_profiles.service_profiles(incidents)
    clustered = parish_profiles.cluster_profiles(profiles)
    output.write_table(
        "cluster_profiles", parish_profiles.mean_profiles(profiles, clustered)
    )
    return clustered.select("parish_code", "cantidad", "cluster_id")
