"""Model expected daily complaint volume from borough, weekday, temperature and precipitation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.plans.mart import BOROUGH_DAY, CATEGORIES
from civicsky.plans.weather_effects import borough_days
from civicsky.scratch import materialize

FACTORS = ("borough", "weekday", *CATEGORIES)

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200


def fit_expected_volume(mart_df: DataFrame) -> DataFrame:
    """Return `expected` complaints and the actual-to-expected `ratio` for each borough-day with weather data.

    Fits a Poisson log-linear model by maximum likelihood. The expected count is a product of one effect
    per factor, such that expected and actual totals match for every level of every factor.
    """
    measured_df = borough_days(mart_df).dropna(
        subset=["temp_max_c", "precipitation_mm"]
    )
    daily_df = materialize(
        measured_df.withColumn("weekday", F.weekday("complaint_date"))
    )
    # Safe to collect: the fit only needs totals per factor combination, at most 5 * 7 * 5 * 4 rows.
    factor_totals = (
        daily_df.groupBy(*FACTORS)
        .agg(F.count("*").alias("days"), F.sum("complaints").alias("observed"))
        .toArrow()
    )
    rates = factor_totals.select(FACTORS).append_column(
        "expected", pa.array(_fit_daily_rates(factor_totals), pa.float64())
    )
    fitted_df = daily_df.join(
        F.broadcast(mart_df.sparkSession.createDataFrame(rates)), list(FACTORS)
    )
    ratio = F.col("complaints") / F.col("expected")
    return fitted_df.select(
        *BOROUGH_DAY, "complaints", "expected", ratio.alias("ratio")
    )


def _fit_daily_rates(factor_totals: pa.Table) -> np.ndarray:
    """Fit daily rates by Newton's method on the log scale, using least squares to handle collinear factors."""
    if not factor_totals.num_rows:
        return np.empty(0)
    levels = [np.array(factor_totals[factor].to_pylist()) for factor in FACTORS]
    design_matrix = np.hstack(
        [values[:, None] == np.unique(values) for values in levels]
    ).astype(float)
    day_counts, observed = (
        factor_totals[name].to_numpy().astype(float) for name in ("days", "observed")
    )

    def fit_weighted_least_squares(
        values: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        scale = np.sqrt(weights)
        return (
            design_matrix
            @ np.linalg.lstsq(
                design_matrix * scale[:, None], values * scale, rcond=1e-11
            )[0]
        )

    log_rates = fit_weighted_least_squares(np.log(observed / day_counts), observed)
    for _ in range(_MAX_ITERATIONS):
        expected = day_counts * np.exp(log_rates)
        step = fit_weighted_least_squares(observed / expected - 1, expected)
        max_step = np.abs(step).max()
        log_rates += step / max(max_step, 1.0)
        if max_step < _TOLERANCE:
            return np.exp(log_rates)
    raise ArithmeticError(
        f"the volume model has not converged after {_MAX_ITERATIONS} steps"
    )
