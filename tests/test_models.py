"""Tests for the models: comparison with brute-force fits and accuracy on holdout dates."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import inf, log
from statistics import mean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicsky.models import forecast, resolution_time, tone, type_classifier
from civicsky.plans.mart import BOROUGH_DAY
from civicsky.queries import modelling
from civicsky.queries.inputs import Inputs
from tests.compare import assert_same_rows, get_reference_rows
from tests.samples import make_complaint, reading, write_tables

FORECAST_START = date(2025, 5, 19)
HOLDOUT_START = date(2025, 4, 1)


def has_weather_measurements(row: dict) -> bool:
    return None not in (row["temp_max_c"], row["precipitation_mm"])


def fit_least_squares(rows: list[dict]) -> dict:
    coef_names = ("intercept", "per_degree", "per_mm", "weekend_effect")
    x = np.array(
        [
            [
                1,
                r["temp_max_c"],
                r["precipitation_mm"],
                r["complaint_date"].weekday() > 4,
            ]
            for r in rows
        ],
        float,
    )
    y = np.array([row["volume"] for row in rows], float)
    if not rows or np.linalg.matrix_rank(x) < len(coef_names):
        return dict.fromkeys([*coef_names, "r_squared"])
    coefs = np.linalg.lstsq(x, y)[0]
    return dict(
        zip(coef_names, coefs),
        r_squared=1 - np.var(y - x @ coefs) / y.var() if y.var() else None,
    )


def compute_expected_regressions(data_dir: str) -> list[dict]:
    rows_by_group = defaultdict(list)
    for row in get_reference_rows("type_volumes", data_dir):
        rows_by_group[row["borough"], row["complaint_type"]] += (
            [row] if has_weather_measurements(row) else []
        )
    return [
        {
            "borough": borough,
            "complaint_type": complaint_type,
            "day_count": len(rows),
            **fit_least_squares(rows),
        }
        for (borough, complaint_type), rows in rows_by_group.items()
    ]


def test_regression_returns_null_coefficients_for_collinear_predictors(spark, tmp_path):
    raw_rows, readings = [], []
    for day in range(10, 24):
        raw_rows += [
            make_complaint(day * 10 + n, f"{day}/{n}", f"2025-06-{day}T08:00:00")
            for n in range(1 + day % 3)
        ]
        readings += [
            reading(2 * day, f"2025-06-{day}", "TMAX", f"{day * 0.7:.1f}"),
            reading(2 * day + 1, f"2025-06-{day}", "PRCP", f"{day * 0.3 + 0.1:.1f}"),
        ]
    data_dir = write_tables(tmp_path, raw_complaints=raw_rows, raw_weather=readings)
    assert modelling.type_weather_regression(spark, data_dir).collect() == [
        ("Manhattan", "Noise", 14, *[None] * 5)
    ]


def test_forecast_covers_every_borough_and_day(spark, data_dir):
    counts = Counter(
        (row["borough"], row["complaint_date"])
        for row in get_reference_rows("stage_complaints", data_dir)
    )
    train_counts = Counter(
        borough
        for borough, day in counts.elements()
        if day < FORECAST_START and borough != "Unknown"
    )
    expected = [
        {
            "borough": borough,
            "forecast_date": day,
            "actual": counts[borough, day],
            "baseline": train_counts[borough] / 291,
        }
        for borough in train_counts
        for day in (FORECAST_START + timedelta(offset) for offset in range(28))
    ]
    result_df = modelling.volume_forecast(spark, data_dir)
    assert_same_rows(result_df.drop("predicted"), expected)
    assert all(0 <= row.predicted < inf for row in result_df.collect())


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 1.25), ("sf0.1", 0.9)])
def test_forecast_mae_is_within_allowed_ratio_of_baseline(
    spark, given_tables, scale, allowed
):
    rows = modelling.volume_forecast(spark, str(given_tables / scale)).collect()
    mae, baseline_mae = (
        mean(abs(row[column] - row.actual) for row in rows)
        for column in ("predicted", "baseline")
    )
    assert mae <= allowed * baseline_mae


def test_future_complaints_do_not_leak_into_forecast(spark, awkward):
    inputs = Inputs(spark, awkward)
    totals_df = inputs.totals(*BOROUGH_DAY)
    with_future_df, without_future_df = (
        forecast.forecast_volume(df, inputs.daily_weather(), FORECAST_START).drop(
            "actual"
        )
        for df in (
            totals_df,
            totals_df.filter(F.col("complaint_date") < FORECAST_START),
        )
    )
    assert_same_rows(with_future_df, without_future_df)


def test_resolution_time_is_predicted_for_every_holdout_complaint(spark, data_dir):
    result_df = modelling.resolution_time_model(spark, data_dir)
    expected = [
        {"unique_key": row["unique_key"], "actual_hours": row["resolution_hours"]}
        for row in get_reference_rows("stage_complaints", data_dir)
        if row["complaint_date"] >= HOLDOUT_START
    ]
    assert_same_rows(result_df.drop("predicted_hours"), expected)
    assert all(0 < row.predicted_hours < inf for row in result_df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_resolution_time_model_outperforms_median_baseline(spark, given_tables, scale):
    data_dir = str(given_tables / scale)
    train_rows = (
        row
        for row in get_reference_rows("stage_complaints", data_dir)
        if row["complaint_date"] < HOLDOUT_START
    )
    median_hours = median(
        row["resolution_hours"] for row in train_rows if row["resolution_hours"]
    )
    rows = modelling.resolution_time_model(spark, data_dir).dropna().collect()
    mean_abs_log_error = mean(
        abs(log(row.predicted_hours / row.actual_hours)) for row in rows
    )
    assert mean_abs_log_error <= 0.6 * mean(
        abs(log(median_hours / row.actual_hours)) for row in rows
    )


def test_holdout_labels_do_not_leak_into_resolution_time_predictions(spark, awkward):
    inputs = Inputs(spark, awkward)
    staged_df = inputs.staged(resolution_time.STAGED_COLUMNS)
    masked_hours = F.when(
        F.col("complaint_date") < HOLDOUT_START, F.col("resolution_hours")
    )
    unmasked_df, masked_df = (
        resolution_time.predict_resolution_hours(
            df, inputs.daily_weather(), HOLDOUT_START
        ).drop("actual_hours")
        for df in (staged_df, staged_df.withColumn("resolution_hours", masked_hours))
    )
    assert_same_rows(unmasked_df, masked_df)


def test_classifier_predicts_known_type_for_unlabelled_and_holdout_complaints(
    spark, data_dir
):
    train_labels, expected = set(), []
    for row in get_reference_rows("stage_complaints", data_dir):
        if row["complaint_type"] and row["complaint_date"] < HOLDOUT_START:
            train_labels.add(row["complaint_type"])
        else:
            expected.append(
                {
                    "unique_key": row["unique_key"],
                    "actual_type": row["complaint_type"] or None,
                }
            )
    result_df = modelling.fill_missing_type(spark, data_dir)
    assert_same_rows(result_df.drop("predicted_type"), expected)
    assert {row.predicted_type for row in result_df.collect()} <= train_labels


def test_classifier_meets_accuracy_threshold(spark, typical):
    rows = (
        modelling.fill_missing_type(spark, typical)
        .dropna(subset="actual_type")
        .collect()
    )
    assert mean(row.predicted_type == row.actual_type for row in rows) >= 0.65


def test_classifier_uses_full_descriptor_and_handles_unseen_text(spark, tmp_path):
    train_examples = [("leak", "water drips")] * 5 + [("noise", "loud music")] * 9
    raw_rows = [
        make_complaint(
            i,
            str(i),
            "2025-01-01T00:00:00",
            complaint_type=label,
            descriptor=descriptor,
        )
        for i, (label, descriptor) in enumerate(train_examples)
    ]
    raw_rows += [
        make_complaint(
            90, "long", complaint_type=None, descriptor="and so on " * 2_000 + "WATER!"
        ),
        make_complaint(
            91, "unseen", complaint_type="", descriptor="歩道", agency="new"
        ),
        make_complaint(92, "blank", complaint_type=None),
    ]
    staged_df = Inputs(spark, write_tables(tmp_path, raw_complaints=raw_rows)).staged(
        type_classifier.STAGED_COLUMNS
    )
    predictions_df = type_classifier.propose_types(staged_df, HOLDOUT_START).drop(
        "actual_type"
    )
    assert dict(predictions_df.collect()) == {
        "long": "Leak",
        "unseen": "Noise",
        "blank": "Noise",
    }
    untrained_df = type_classifier.propose_types(staged_df, date(2024, 8, 1))
    assert [row.predicted_type for row in untrained_df.collect()] == [None] * len(
        raw_rows
    )


def test_sentiment_score_ranks_texts_from_negative_to_positive(spark):
    # Synthetic descriptors.
    texts = [
        "AWFUL smell, third time asking, nobody ever comes",
        "nobody ever comes",
        "not very helpful",
        "the stillwater road sign is broken",
        "not urgent",
        "thanks for the quick help",
    ]
    rows = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select(tone.score_sentiment(F.col("text")))
        .collect()
    )
    scores = [score for (score,) in rows]
    assert scores == sorted(set(scores))
    assert -1 < scores[0] and scores[3] == 0 and scores[-1] < 1


def test_negation_flips_polarity_of_next_terms_within_clause(spark):
    # Synthetic descriptors.
    negative = [
        "I don't appreciate this",
        "not at all helpful",
        "wasn’t helpful",
        "no good",
        "not fixed again",
    ]
    positive = ["not yet, thanks", "not fast but helpful", "no heat for days so thanks"]
    texts_df = spark.createDataFrame(pa.table({"text": negative + positive}))
    polarity_df = texts_df.select("text", F.signum(tone.score_sentiment(F.col("text"))))
    assert dict(polarity_df.collect()) == dict.fromkeys(negative, -1) | dict.fromkeys(
        positive, 1
    )


def test_sentiment_report_covers_every_complaint_with_descriptor(spark, data_dir):
    valid_rows = (
        row
        for row in get_reference_rows("judged_complaints", data_dir)
        if not row["reason"]
    )
    expected_boroughs = [
        row["clean_borough"]
        for row in valid_rows
        if (row["descriptor"] or "").strip(" ")
    ]
    rows = modelling.descriptor_sentiment(spark, data_dir).collect()
    borough_counts = {
        row.borough: row.complaints
        for row in rows
        if row.temp_category == row.precip_category == "All"
    }
    assert borough_counts == Counter(
        expected_boroughs + ["All"] * len(expected_boroughs)
    )
    assert all(
        -1 < row.mean_tone < 1 and row.negative_share + row.positive_share <= 1
        for row in rows
    )
