"""Tests for the staging layer and the mart against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from civicsky.plans import complaints, mart, quality, weather
from civicsky.queries import staging
from tests.compare import assert_same_rows, to_rows
from tests.samples import NOON, make_complaint, make_df, reading

ONE_HOUR_LATER = NOON + timedelta(hours=1)


def test_deduplication_keeps_latest_record_without_falling_back_to_older_ones(spark):
    raw_rows = [
        make_complaint(2, "later time", borough="MN"),
        make_complaint(1, "later time", borough="BX", at=ONE_HOUR_LATER),
        make_complaint(3, "same time", borough="MN"),
        make_complaint(4, "same time", borough="BK"),
        make_complaint(5, "", borough="QN", at=None),
        make_complaint(6, "", borough="MN", at=ONE_HOUR_LATER),
        make_complaint(7, "now too early"),
        make_complaint(8, "now too early", "2024-07-31T23:59:59.999"),
        make_complaint(9, "now unreadable"),
        make_complaint(10, "now unreadable", "soon"),
        make_complaint(11, "first moment", "2024-08-01T00:00:00", borough="SI"),
        make_complaint(12, None),
    ]
    staged_df = complaints.stage(
        make_df(spark, "raw_complaints", raw_rows), ["unique_key", "borough"]
    )
    expected = {
        "later time": "Bronx",
        "same time": "Brooklyn",
        "": "Queens",
        "first moment": "Staten Island",
    }
    assert dict(staged_df.collect()) == expected


def test_resolution_hours_is_null_unless_closed_after_creation(spark):
    close_times = {"after": "09:30", "same": "08:00", "before": "07:00"}
    raw_rows = [
        make_complaint(i, key, closed_date=f"2025-06-24T{time}:00")
        for i, (key, time) in enumerate(close_times.items())
    ]
    staged_rows = to_rows(complaints.stage(make_df(spark, "raw_complaints", raw_rows)))
    hours_by_key = {row["unique_key"]: row["resolution_hours"] for row in staged_rows}
    assert hours_by_key == {"after": 1.5, "same": None, "before": None}
    assert all(row["closed_at"] for row in staged_rows)


def test_weather_staging_uses_max_reading_and_station_mean_uses_latest(spark):
    raw_df = make_df(
        spark,
        "raw_weather",
        [
            reading(1, "2025-01-10", "TMAX", 1.0, station="Q1", borough="Queens"),
            reading(
                2,
                "2025-01-10",
                "TMAX",
                -3.0,
                ONE_HOUR_LATER,
                station="Q1",
                borough="Queens",
            ),
            reading(3, "2025-01-10", "TMAX", 0.0, station="Q2", borough="Queens"),
            reading(4, "2025-01-10", "TMIN", -5.5, station="Q2", borough="Queens"),
            reading(5, "2025-01-10", "SNWD", 80, station="S1", borough="Staten Island"),
            reading(6, "2025-02-30", "TMAX", 9.0),
        ],
    )
    assert dict(weather.stage(raw_df).select("borough", "temp_avg_c").collect()) == {
        "Queens": Decimal("-2.3"),
        "Brooklyn": Decimal("-2.3"),
        "Staten Island": None,
    }
    means_by_borough = dict(
        weather.stage_station_mean(raw_df).select("borough", "temp_max_c").collect()
    )
    assert means_by_borough == {"Queens": -1.5, "Brooklyn": -1.5, "Staten Island": None}


def test_mart_keeps_complaints_without_matching_weather(spark):
    raw_rows = [
        make_complaint(
            1,
            "a",
            borough="BX",
            complaint_type="NOISE",
            closed_date="2025-06-24T09:00:00",
        ),
        make_complaint(
            2,
            "b",
            borough="Bronx",
            complaint_type=" noise",
            closed_date="2025-06-24T12:00:00",
        ),
        make_complaint(3, "c", borough="bronx"),
        make_complaint(4, "d", borough="?", complaint_type=None),
    ]
    readings = [
        reading(1, "2025-06-24", "TMAX", 32),
        reading(2, "2025-06-24", "PRCP", 5.1),
    ]
    mart_df = mart.build(
        make_df(spark, "raw_complaints", raw_rows),
        make_df(spark, "raw_weather", readings),
    )
    assert set(mart.served(mart_df).drop(*weather.METRICS).collect()) == {
        (
            date(2025, 6, 24),
            "Bronx",
            "Noise",
            3,
            2.5,
            "Extreme Heat (32°C+)",
            "Moderate Rain",
        ),
        (date(2025, 6, 24), "Unknown", None, 1, None, "Cold (below 5°C)", "Dry"),
    }
    assert quality.mart_checks(mart_df).first() == (
        2,
        1,
        Decimal("50.0"),
        False,
        0,
        4,
        Decimal("25.0"),
        False,
    )


def test_staging_and_mart_queries_register_views(spark, awkward):
    for query, view_name in [
        (staging.stage_complaints, "stg_complaints"),
        (staging.stage_weather_daily, "stg_weather_daily"),
        (staging.build_mart, "mart_complaints_weather"),
    ]:
        assert_same_rows(query(spark, awkward), spark.table(view_name))
