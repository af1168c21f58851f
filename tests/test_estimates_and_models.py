"""Validate approximate queries and ML models against exact counts and held-out data."""

import bisect
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col, lit, when

from sirena.models import parish_profiles
from sirena.models.forecast import SeasonalModel, build_seasonal_table
from sirena.operators.sampling import stratified_sample
from sirena.operators.sketches import find_frequent_hotspots
from sirena.plans import learning as jobs
from sirena.queries import geography, inputs, learning, quality
from tests import made_up
from tests.support import assert_rows_equal, get_data_dir, fetch_sql_rows, read_json


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_data_dir("sf0.01") if request.param == "sample" else awkward_dir


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = fetch_sql_rows(quality.EXACT_DISTINCT_COUNTS_SQL, data_dir)
    for actual, expected in zip(
        sorted(quality.approx_distinct_profile(spark, data_dir).collect()),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    delays = dict(fetch_sql_rows(quality.SORTED_DELAYS_SQL, data_dir))
    actual = quality.approx_reporting_delay(spark, data_dir).collect()
    assert {row.provincia: row.cantidad for row in actual} == {
        name: len(values) for name, values in delays.items()
    }
    for province, count, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            ranks = range(
                bisect.bisect_left(delays[province], estimate),
                bisect.bisect(delays[province], estimate),
            )
            assert any(
                abs(rank + 1 - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_hotspots(actual, exact_counts):
    total_rows = sum(exact_counts.values())
    estimates = {(row.parish_code, row.subtipo): row.estimated_rows for row in actual}
    assert len(estimates) == len(actual) and {row.total_rows for row in actual} == {
        total_rows
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total_rows
    } <= set(estimates)
    assert all(
        exact_counts[pair] >= 0.001 * total_rows >= abs(exact_counts[pair] - estimate)
        for pair, estimate in estimates.items()
    )


def test_hotspot_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = fetch_sql_rows(geography.EXACT_PAIR_COUNTS_SQL, data_dir)
    assert_hotspots(
        geography.approx_frequent_hotspots(spark, data_dir).collect(),
        {row[:2]: row[2] for row in exact_counts},
    )


def test_finds_hotspots_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    repeated_subtype = when(row_id % 500 == 0, "at the limit").when(
        row_id % 1001 == 1, "too rare"
    )
    subtype = repeated_subtype.otherwise(row_id.cast("string"))
    incidents = spark.range(200_000).select(
        lit("010150").alias("dpa_parroq"), subtype.alias("subtipo")
    )
    exact_counts = incidents.groupBy("dpa_parroq", "subtipo").count().collect()
    assert_hotspots(
        find_frequent_hotspots(incidents).collect(),
        {row[:2]: row[2] for row in exact_counts},
    )


def test_review_sample_draws_uniformly_from_each_stratum(spark, data_dir):
    population = fetch_sql_rows(quality.SAMPLING_POPULATION_SQL, data_dir)
    percentile_ranks = {row[:-1]: (row[-1] - 0.5) / row[-2] for row in population}
    sample = quality.review_sample(spark, data_dir).collect()
    strata = {(row[1], row[2], row[7]) for row in population}
    assert len(set(sample)) == len(sample)
    assert_rows_equal(
        [row[1:3] for row in sample],
        [stratum[:2] for stratum in strata for _ in range(min(stratum[2], 100))],
    )
    assert np.mean([percentile_ranks[tuple(row)] for row in sample]) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    population_df = spark.range(5000).withColumn("stratum", when(col("id") > 30, 1))

    def sample_ids(df, seed):
        return sorted(
            row.id
            for row in stratified_sample(df, ["stratum"], 20, "id", seed).collect()
        )

    assert (
        sample_ids(population_df, 1)
        == sample_ids(population_df.repartition(3), 1)
        != sample_ids(population_df, 2)
    )


def test_service_imputation_is_no_worse_than_majority_baseline(spark, data_dir, output):
    baseline_rows = fetch_sql_rows(learning.MAJORITY_SERVICES_SQL, data_dir)
    predictions = learning.impute_missing_service(
        spark, data_dir, output.root
    ).collect()
    assert_rows_equal(
        [row[:3] for row in predictions], [row[:3] for row in baseline_rows]
    )
    assert all(row.predicted_servicio for row in predictions)
    accuracy, baseline_accuracy = (
        np.mean([row[2] == row[3] for row in rows if row[1] == "test"])
        for rows in (predictions, baseline_rows)
    )
    assert accuracy >= baseline_accuracy
    report = read_json(output.path("reports/service_accuracy.json"))
    assert (report["accuracy"], report["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_imputes_service_for_unseen_subtype_by_token_vote(spark, output):
    fire_incident = {"subtipo": "Incendio en casa", "servicio": "Fuego"}
    unlabeled_incidents = [
        {"subtipo": subtype, "servicio": " "}
        for subtype in ("en el parque, gran incendio", "otro", None)
    ]
    held_out_incident = {"source_year": 2025, "subtipo": "otro", "servicio": "Nuevo"}
    raw_df = made_up.incidents(
        spark,
        *unlabeled_incidents,
        held_out_incident,
        fire_incident,
        *[{"subtipo": "Caída en casa"}] * 3,
    )
    predictions_df = jobs.impute_missing_service(raw_df, output)
    assert [row.predicted_servicio for row in sorted(predictions_df.collect())] == [
        "fuego",
        *["atencion medica"] * 3,
    ]


def test_parish_code_prediction_is_no_worse_than_majority_baseline(
    spark, data_dir, output
):
    baseline_rows = fetch_sql_rows(learning.MAJORITY_CODES_SQL, data_dir)
    predictions = learning.predict_parish_code(spark, data_dir, output.root).collect()
    assert_rows_equal(
        [row[:3] for row in predictions], [row[:3] for row in baseline_rows]
    )
    accuracy, baseline_accuracy = (
        np.mean([row[2] == row[3] for row in rows if row[1] == "test"])
        for rows in (predictions, baseline_rows)
    )
    assert accuracy >= baseline_accuracy
    report = read_json(output.path("reports/parish_code_accuracy.json"))
    assert (report["accuracy"], report["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_parish_code_prediction_tolerates_one_mismatched_name(spark, output):
    name_overrides = [
        {"canton": "OTRO"},
        {"provincia": "OTRA"},
        {"parroquia": "LAS PEÑAS"},
        {"parroquia": "EL MIRADOR"},
    ]
    raw_df = made_up.incidents(
        spark, *(override | {"cod_parroquia": None} for override in name_overrides), {}
    )
    predictions_df = jobs.predict_parish_code(raw_df, made_up.catalog(spark), output)
    assert [row.predicted_code for row in sorted(predictions_df.collect())] == [
        "010150",
        "010150",
        "010150",
        None,
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    expected = fetch_sql_rows(learning.HELD_OUT_MONTHS_SQL, get_data_dir(scale))
    forecasts = learning.forecast_province_counts(spark, get_data_dir(scale)).collect()
    assert_rows_equal([row[:4] for row in forecasts], expected)
    assert all(0 <= row.forecast < math.inf for row in forecasts)
    baseline_error = sum(abs(row.baseline - row.cantidad) for row in forecasts)
    assert sum(abs(row.forecast - row.cantidad) for row in forecasts) < baseline_error


@pytest.mark.parametrize(
    "start", [date(2023, 9, 1), date(2024, 3, 1), date(2024, 9, 1)], ids=str
)
def test_forecast_beats_seasonal_naive_baseline_from_earlier_origins(
    spark, output, start
):
    jobs.forecast_province_counts(
        inputs.final(spark, get_data_dir("sf0.1")), output, start
    )
    errors = read_json(output.path("reports/forecast_errors.json"))
    assert errors["forecast_error"] < errors["baseline_error"]


def test_oldest_training_months_affect_forecast(spark, output):
    incidents = inputs.final(spark, get_data_dir("sf0.01"))
    oldest_df = incidents.filter(
        "year(fecha) = 2021 AND month(fecha) = 8 AND provincia < 'm'"
    )
    before, after = (
        {
            row[:2]: row.forecast
            for row in jobs.forecast_province_counts(df, output).collect()
        }
        for df in (incidents, incidents.union(oldest_df))
    )
    assert max(abs(after[key] - before[key]) for key in before) > 0.01


def test_forecast_does_not_leak_future_data(spark, data_dir, output):
    incidents = inputs.final(spark, data_dir)
    with_future_df, without_future_df = (
        jobs.forecast_province_counts(df, output).select(
            "provincia", "anio_mes", "forecast"
        )
        for df in (
            incidents,
            incidents.filter(col("fecha").cast("date") < "2025-03-01"),
        )
    )
    assert_rows_equal(with_future_df, without_future_df)


def test_forecast_preserves_recurring_seasonality_per_province(spark):
    counts = [
        (
            province,
            date(2022 + year, month, 1),
            (100 + 300 * (month == peak_month)) * 2**year,
        )
        for province, peak_month in (("coast", 2), ("hills", 5))
        for year in range(3)
        for month in range(1, 13)
    ]
    history_df = spark.createDataFrame(
        counts, "provincia string, month date, cantidad long"
    )
    seasonal_df = build_seasonal_table(history_df, date(2024, 1, 1))
    forecasts = (
        SeasonalModel.fit(seasonal_df)
        .predict(seasonal_df, date(2024, 1, 1), 12)
        .collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        [row.cantidad for row in forecasts]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_parish_clusters_have_low_within_cluster_variance(spark, scale, output):
    shares = fetch_sql_rows(learning.SERVICE_SHARES_SQL, get_data_dir(scale))
    services = sorted({row[1] for row in shares})
    profiles = defaultdict(lambda: np.zeros(len(services)))
    for parish, service, share, _ in shares:
        profiles[parish][services.index(service)] = share

    assignments = learning.cluster_parish_profiles(
        spark, get_data_dir(scale), output.root
    ).collect()
    assert_rows_equal(
        [row[:2] for row in assignments], list({(row[0], row[3]) for row in shares})
    )
    assert {row.cluster_id for row in assignments} == set(range(5))
    clusters = [
        np.array(
            [profiles[row.parish_code] for row in assignments if row.cluster_id == n]
        )
        for n in range(5)
    ]

    def sum_squared_distances(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(map(sum_squared_distances, clusters)) <= 0.6 * sum_squared_distances(
        np.vstack(clusters)
    )
    for row in spark.read.parquet(output.path("cluster_profiles")).collect():
        assert row.mean_share == pytest.approx(
            clusters[row.cluster_id][:, services.index(row.servicio)].mean()
        )


def test_parish_clusters_are_independent_of_partitioning(spark, output):
    incidents = inputs.final(spark, get_data_dir("sf0.01"))
    assert_rows_equal(
        *(
            jobs.cluster_parish_profiles(df, output)
            for df in (incidents, incidents.repartition(5))
        )
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    calls = [
        (str(parish), "ab"[call < parish % 3])
        for parish in range(9)
        for call in range(10)
    ]
    profiles = parish_profiles.service_profiles(
        spark.createDataFrame(calls, "dpa_parroq string, servicio string")
    )
    assignments = parish_profiles.cluster_profiles(profiles).collect()
    assert len({row.cluster_id for row in assignments}) == 3
    assert len({(int(row.parish_code) % 3, row.cluster_id) for row in assignments}) == 3


def test_fills_empty_kmeans_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        parish_profiles, "KMeans", lambda k, **kwargs: KMeans(k=2, **kwargs)
    )
    calls = [
        (str(parish), "ab"[call < parish % 7])
        for parish in range(14)
        for call in range(10)
    ]
    profiles = parish_profiles.service_profiles(
        spark.createDataFrame(calls, "dpa_parroq string, servicio string")
    )
    assignments = parish_profiles.cluster_profiles(profiles).collect()
    assert {row.cluster_id for row in assignments} == set(range(5))
    assert len({(int(row.parish_code) % 7, row.cluster_id) for row in assignments}) == 7


def test_clusters_sparse_profiles_with_thousands_of_services(spark):
    calls_df = spark.range(6000).selectExpr(
        "string(id % 20) AS dpa_parroq",
        "if(id < 3000, 'rare ' || id, 'usual ' || id % 2) AS servicio",
    )
    assignments = parish_profiles.cluster_profiles(
        parish_profiles.service_profiles(calls_df), groups=2
    ).collect()
    assert (
        len({(int(row.parish_code) % 2, row.cluster_id) for row in assignments})
        == len({row[2] for row in assignments})
        == 2
    )
