"""OLS regression of daily volume per complaint type on temperature, rain and weekends, for all series at once."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import comoment, to_exact_decimal, total
from civicsky.functions.times import is_weekend
from civicsky.plans.mart import BOROUGH_DAY

# Maps each predictor to its coefficient column name.
COEFFICIENTS = {"temp": "per_degree", "rain": "per_mm", "weekend": "weekend_effect"}

# A correlation matrix determinant below this means the predictors are collinear up to rounding error.
_SINGULARITY_TOLERANCE = 1e-13


def fit_type_regressions(mart_df: DataFrame) -> DataFrame:
    """Fit one regression per borough and type, using borough-days with complaints, temperature and rainfall data.

    The normal equations are built from exact decimal sums and solved by Cramer's rule as column
    expressions. Days with no complaints of a type have volume 0 and contribute only to the predictor
    sums, which are computed once per borough. Coefficients are null where the solution is not unique.
    """
    sums_df = _compute_regression_sums(mart_df)
    n = F.col("day_count")
    comoments_df = sums_df.withColumns(
        {
            _product_column_name(a, b): comoment(
                n, F.col(a), F.col(b), F.col(_product_column_name(a, b))
            )
            for a, b in combinations_with_replacement([*COEFFICIENTS, "volume"], 2)
        }
    )

    def determinant(replaced_predictor: str | None = None) -> Column:
        columns = [
            "volume" if name == replaced_predictor else name for name in COEFFICIENTS
        ]
        (a, b, c), (d, e, f), (g, h, i) = (
            [F.col(_product_column_name(row, column)) for column in columns]
            for row in COEFFICIENTS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    is_nonsingular = (
        F.col("determinant")
        > F.col("temp_temp")
        * F.col("rain_rain")
        * F.col("weekend_weekend")
        * _SINGULARITY_TOLERANCE
    )
    slopes_df = comoments_df.withColumn("determinant", determinant()).withColumns(
        {
            slope: F.when(is_nonsingular, determinant(name) / F.col("determinant"))
            for name, slope in COEFFICIENTS.items()
        }
    )
    fitted_sum = sum(F.col(slope) * F.col(name) for name, slope in COEFFICIENTS.items())
    explained_variation = sum(
        F.col(slope) * F.col(_product_column_name(name, "volume"))
        for name, slope in COEFFICIENTS.items()
    )
    return slopes_df.select(
        "borough",
        "complaint_type",
        "day_count",
        F.try_divide(F.col("volume") - fitted_sum, n).alias("intercept"),
        *COEFFICIENTS.values(),
        F.try_divide(explained_variation, "volume_volume").alias("r_squared"),
    )


def _product_column_name(a: str, b: str) -> str:
    return "_".join(sorted((a, b)))


def _compute_regression_sums(mart_df: DataFrame) -> DataFrame:
    """Sum each variable (keeping its name) and each pairwise product (named by `_product_column_name`) per series."""
    variables = {
        "temp": F.col("temp_max_c"),
        "rain": F.col("precipitation_mm"),
        "weekend": to_exact_decimal(is_weekend(F.col("complaint_date"))),
        "volume": to_exact_decimal(F.col("complaint_count")),
    }
    has_weather = variables["temp"].isNotNull() & variables["rain"].isNotNull()
    observations_df = mart_df.filter(F.col("borough") != rules.UNKNOWN_BOROUGH).select(
        *BOROUGH_DAY,
        "complaint_type",
        *(F.when(has_weather, value).alias(name) for name, value in variables.items()),
    )

    def sum_products(a: str, b: str) -> Column:
        return total(F.col(a) * F.col(b)).alias(_product_column_name(a, b))

    borough_sums_df = (
        observations_df.select(*BOROUGH_DAY, *COEFFICIENTS)
        .distinct()
        .groupBy("borough")
        .agg(
            F.count("temp").alias("day_count"),
            *(total(name).alias(name) for name in COEFFICIENTS),
            *(
                sum_products(a, b)
                for a, b in combinations_with_replacement(COEFFICIENTS, 2)
            ),
        )
    )
    series_sums_df = (
        observations_df.filter(F.col("complaint_type").isNotNull())
        .groupBy("borough", "complaint_type")
        .agg(
            total("volume").alias("volume"),
            *(sum_products(name, "volume") for name in variables),
        )
    )
    # Safe to broadcast: there is only one row for each of the five boroughs.
    return series_sums_df.join(F.broadcast(borough_sums_df), "borough")
