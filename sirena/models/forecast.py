"""Forecasts of each province's monthly incidents, up to a year ahead.

A forecast starts from the province's last twelve months and applies national growth and seasonality.
The province's deviations from the national pattern are then added with credibility weighting
(Bühlmann and Straub, 1970): full weight for provinces with many incidents, and almost none where sampling
noise could explain the deviation. Growth, seasonality and deviations are estimated from all training months.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import truediv
from statistics import mean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    when,
)

from sirena.functions.dates import month_key, month_index
from sirena.functions.measures import total
from sirena.storage import checkpoint

MONTHS = 12

# Sampling variance of each deviation, multiplied by n, for a province with n incidents over two years.
# Seasonal deviations have two components: one smoothed across adjacent months, and a per-month residual.
_SAMPLING_VARIANCE = {"own_growth": 4.0, "own_season": 4.5, "own_month": 4.5}
# Cap on growth relative to national growth. Anything beyond this factor is treated as a one-off reporting change.
_MAX_OWN_GROWTH = 1.5
# Typical relative variation of a month within its year, and the z-score at which a month's weight is halved.
_MONTHLY_VARIATION = 0.1
_OUTLIER_SIGMAS = 3
_HISTORY_COLUMNS = ("earlier_years", "earlier")


def _agreement_weight(earlier: float, last: float, ratio: float) -> float:
    """Return a weight near 1 if ``earlier`` is within expected noise of ``ratio * last``, and near 0 for outliers."""
    variance = _MONTHLY_VARIATION**2 + 1 / earlier + 1 / last
    return 1 / (
        1 + (math.log(earlier / last / ratio) ** 2 / variance / _OUTLIER_SIGMAS**2) ** 2
    )


def _blend_factors(national_counts: Mapping[int, int]) -> dict[int, float]:
    """Return a multiplier for each month before the last year, so that the weighted sum forms one typical earlier year.

    ``national_counts`` maps month offsets from the cutoff to national counts. Each earlier year is rescaled to the
    level of the most recent one and down-weighted by age. Outlier months, e.g. after a duplicate load or before
    reporting began, are down-weighted and shrunk towards the level of the other months.
    """
    last_year = {
        offset % MONTHS: count
        for offset, count in national_counts.items()
        if offset >= -MONTHS
    }
    mean_count = mean(last_year.values() or [1])
    levels, weights, scales = {}, {}, {}
    for year, offsets in groupby(
        sorted(offset for offset in national_counts if offset < -MONTHS),
        lambda o: o // MONTHS,
    ):
        pairs = {
            offset: (
                national_counts[offset],
                last_year.get(offset % MONTHS, mean_count),
            )
            for offset in offsets
        }
        candidates = [
            {o: _agreement_weight(*pair, earlier / last) for o, pair in pairs.items()}
            for earlier, last in pairs.values()
        ]
        inlier_weights = max(candidates, key=lambda candidate: sum(candidate.values()))
        levels[year] = truediv(
            *(
                sum(inlier_weights[o] * pair[i] for o, pair in pairs.items())
                for i in (0, 1)
            )
        )
        for offset, (earlier, last) in pairs.items():
            weights[offset] = inlier_weights[offset] / (-year - 1)
            scales[offset] = (levels[year] * last / earlier) ** (
                1 - inlier_weights[offset]
            ) / levels[year]
    step_totals = [
        sum(weight for offset, weight in weights.items() if offset % MONTHS == step)
        for step in range(MONTHS)
    ]
    return {
        o: weights[o] / step_totals[o % MONTHS] * scales[o] * levels[max(levels)]
        for o in weights
    }


def build_seasonal_table(month_counts: DataFrame, cutoff: date) -> DataFrame:
    """Return twelve rows per province seen before ``cutoff``, one for each monthly ``step`` after it.

    ``actual`` is that month's count and ``last`` is the count a year before. ``earlier`` is a weighted blend of
    the same month in all years before the last, so every training month contributes to the fit. ``earlier_years``
    is the same blend with each count multiplied by its lag in years from the last year.
    """
    offset = col("offset")
    counts = checkpoint(
        month_counts.withColumn(
            "offset", month_index("month") - month_index(lit(cutoff))
        )
    )
    factors = _blend_factors(
        dict(counts.filter(offset < 0).groupBy("offset").sum("cantidad").collect())
    )
    factor = from_json(lit(json.dumps(factors)), "map<string, double>")[
        offset.cast("string")
    ]
    spine = (
        counts.filter(offset < 0)
        .select("provincia")
        .distinct()
        .withColumns(
            {"seen": lit(True), "step": explode(sequence(lit(0), lit(MONTHS - 1)))}
        )
    )
    padded = counts.withColumn("step", pmod(offset, lit(MONTHS))).unionByName(
        spine, allowMissingColumns=True
    )

    def weighted_sum(value: Column) -> Column:
        # Sum as decimals so the result doesn't depend on row order.
        return total((factor * value).cast("decimal(28, 9)")).cast("double")

    seasonal_df = padded.groupBy("provincia", "step").agg(
        total(where=offset.between(0, MONTHS - 1)).alias("actual"),
        total(where=offset.between(-MONTHS, -1)).alias("last"),
        weighted_sum(col("cantidad")).alias("earlier"),
        weighted_sum(col("cantidad") * (-floor(offset / MONTHS) - 1)).alias(
            "earlier_years"
        ),
        bool_or("seen").alias("seen"),
    )
    return checkpoint(seasonal_df.filter("seen").drop("seen"))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(1.0))


@dataclass(frozen=True)
class NationalPattern:
    """National yearly growth, monthly seasonal shares, and the steps with data in both the last and earlier years."""

    growth: float
    seasons: list[float]
    comparable_steps: list[int]

    @classmethod
    def fit(cls, seasonal_df: DataFrame) -> "NationalPattern":
        """Fit to the monthly national totals of ``last`` and ``earlier`` from ``build_seasonal_table``."""
        totals = [total(column).alias(column) for column in ("last", "earlier")]
        months = sorted(seasonal_df.groupBy("step").agg(*totals).collect())
        comparable = [month for month in months if month.last and month.earlier]
        growth = (
            sum(month.last for month in comparable)
            / sum(month.earlier for month in comparable)
            if comparable
            else 1.0
        )
        counts = [
            month.last + (month.earlier if month in comparable else month.last / growth)
            for month in months
        ]
        return cls(
            growth,
            [count / (sum(counts) or 1) for count in counts],
            [month.step for month in comparable],
        )

    def with_departures(self, seasonal_df: DataFrame) -> DataFrame:
        """Add the forecast from the national pattern alone, and each province's deviations from that pattern."""
        province_window = Window.partitionBy("provincia")
        step_window = province_window.orderBy("step")
        last, earlier = col("last"), col("earlier")
        is_comparable = col("step").isin(self.comparable_steps)
        imputed = seasonal_df.withColumn(
            "earlier", when(is_comparable, earlier).otherwise(last / self.growth)
        )
        last_year_total = F.sum(last).over(province_window)
        incident_total = F.sum(last + earlier).over(province_window)
        seasonal_share = get(lit(self.seasons).cast("array<double>"), "step")
        growth = _safe_ratio(
            last_year_total, (incident_total - last_year_total) * self.growth
        )
        last_year_share = _safe_ratio(last_year_total, incident_total)
        expected = (last + earlier) * last_year_share
        deviations = imputed.withColumns(
            {
                "incidents": incident_total,
                "years_apart": _safe_ratio(
                    *(
                        F.sum(when(is_comparable, col(c))).over(province_window)
                        for c in _HISTORY_COLUMNS
                    )
                ),
                "national_forecast": last_year_total * self.growth * seasonal_share,
                "own_growth": log(
                    least(
                        greatest(growth, lit(1 / _MAX_OWN_GROWTH)), lit(_MAX_OWN_GROWTH)
                    )
                ),
                "departure": _safe_ratio(
                    last + earlier, incident_total * seasonal_share
                )
                - 1,
                # Squared Pearson residual of the month's split between the two years; averages 1 under sampling noise.
                "noise": try_divide(
                    F.pow(last - expected, 2), expected * (1 - last_year_share)
                ),
            }
        )
        previous, following = (
            coalesce(F.lag("departure", lag).over(step_window), "departure")
            for lag in (1, -1)
        )
        smoothed = (previous + col("departure") * 2 + following) / 4
        return deviations.withColumns(
            {"own_season": smoothed, "own_month": col("departure") - smoothed}
        )


@dataclass(frozen=True)
class SeasonalModel:
    """The national pattern, the dispersion of counts (``noise``), and each deviation's variance net of that noise."""

    national: NationalPattern
    noise: float
    real_variance: dict[str, float]

    @classmethod
    def fit(cls, seasonal_df: DataFrame) -> "SeasonalModel":
        """Fit to the training columns from ``build_seasonal_table``; ``actual`` is never read."""
        national = NationalPattern.fit(seasonal_df)
        mean_squares = [
            avg(F.pow(name, 2) * col("incidents")) for name in _SAMPLING_VARIANCE
        ]
        active = national.with_departures(seasonal_df).filter(col("incidents") > 0)
        # Round to six significant digits so the model doesn't depend on floating-point summation order across tasks.
        noise, mean_incidents, *observed_variances = (
            float(f"{value or 0:.6g}")
            for value in active.agg(
                avg("noise"), avg("incidents"), *mean_squares
            ).first()
        )
        real_variance = {
            name: max(variance - sampling_variance * noise, 0.0) / (mean_incidents or 1)
            for (name, sampling_variance), variance in zip(
                _SAMPLING_VARIANCE.items(), observed_variances
            )
        }
        return cls(national, noise, real_variance)

    def _credible(self, deviation_col: str) -> Column:
        signal = col("incidents") * self.real_variance[deviation_col]
        return col(deviation_col) * _safe_ratio(
            signal, signal + _SAMPLING_VARIANCE[deviation_col] * self.noise
        )

    def predict(self, seasonal_df: DataFrame, cutoff: date, horizon: int) -> DataFrame:
        """Return the ``forecast`` for ``horizon`` months, with the actual count and last year's as ``baseline``."""
        if not 1 <= horizon <= MONTHS:
            raise ValueError(
                f"A forecast reaches 1 to {MONTHS} months ahead, not {horizon}"
            )
        seasonal_factor = 1 + self._credible("own_season") + self._credible("own_month")
        growth_factor = exp(self._credible("own_growth") / col("years_apart"))
        forecast = col("national_forecast") * growth_factor * seasonal_factor
        return (
            self.national.with_departures(seasonal_df)
            .filter(col("step") < horizon)
            .select(
                "provincia",
                month_key(add_months(lit(cutoff), col("step"))).alias("anio_mes"),
                col("actual").alias("cantidad"),
                col("last").alias("baseline"),
                greatest(forecast, lit(0.0)).alias("forecast"),
            )
        )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    errors = [
        F.sum(F.abs(col(name) - col("cantidad"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(*errors)
