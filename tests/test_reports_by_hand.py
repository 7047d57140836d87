"""Tests for the reports against hand-calculated results on a small synthetic dataset.

Complaints fall on Monday 2, Tuesday 3, Thursday 5 and Monday 9 June. Manhattan and Queens tie with
three each, one complaint has a null type and borough, and Manhattan's station has no readings on the 3rd.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from civicsky.queries import analysis, dashboard, health, quality, staging
from tests.samples import make_complaint, reading, write_tables

HOT = "Hot (27–32°C)"
WARM = "Warm (18–27°C)"
COLD = "Cold (below 5°C)"
LOADED_AT = datetime(2025, 6, 10, 8)
KM_PER_TENTH_DEGREE = 11.11949266


def june(day: int) -> date:
    return date(2025, 6, day)


@pytest.fixture(scope="module")
def city(tmp_path_factory) -> str:
    def make_row(ingest_id, key, day, closed_at, borough, raw_type, **overrides):
        closed_at = closed_at and f"2025-06-{closed_at}:00:00"
        fields = {
            "closed_date": closed_at,
            "borough": borough,
            "complaint_type": raw_type,
            "agency": "A",
            **overrides,
        }
        return make_complaint(
            ingest_id, key, f"2025-06-{day}T08:00:00", LOADED_AT, **fields
        )

    return write_tables(
        tmp_path_factory.mktemp("city"),
        raw_complaints=[
            make_row(
                1,
                "a",
                "02",
                "02T10",
                "MN",
                "noise",
                status="Closed",
                incident_zip="10001",
            ),
            make_row(
                2,
                "b",
                "02",
                "03T08",
                "mn",
                "NOISE",
                status="Open",
                latitude="40.6",
                longitude="-74",
            ),
            make_row(3, "c", "02", "02T12", "QN", "leak", status="Closed"),
            make_row(4, "d", "03", "03T09", "MN", "noise", status="Closed"),
            make_row(
                5,
                "d",
                "03",
                None,
                "MN",
                "leak",
                status="Open",
                latitude="40.8",
                longitude="-74",
            ),
            make_row(6, "e", "05", None, "QN", "noise", status="closed"),
            make_row(7, "f", "05", None, None, None, incident_zip="10001", agency=None),
            make_row(
                8,
                "g",
                "09",
                "09T16",
                "QN",
                "rats",
                status="Closed",
                latitude="40.7",
                longitude="-74",
            ),
            make_row(9, None, "09", None, "QN", "rats"),
            make_row(10, "h", "31", None, "QN", "rats"),
        ],
        raw_weather=[
            reading(1, "2025-06-02", "TMAX", 28, LOADED_AT),
            reading(2, "2025-06-02", "PRCP", 6, LOADED_AT),
            reading(3, "2025-06-05", "TMAX", 22, LOADED_AT),
            reading(4, "2025-06-05", "TMAX", 21, LOADED_AT),
            reading(5, "2025-06-02", "TMAX", 27, LOADED_AT, "Q1", "Queens"),
            reading(6, "2025-06-03", "TMAX", 20, LOADED_AT, "Q1", "Queens"),
            reading(7, "2025-06-05", "TMAX", 25, LOADED_AT, "Q1", "Queens"),
        ],
        stations=[
            {"station_id": "M1", "borough": "Manhattan"},
            {"station_id": "Q1", "borough": "Queens"},
        ],
        station_sites=[
            {"site_id": 1, "station_id": "M1", "latitude": 40.8, "longitude": -74.0},
            {"site_id": 2, "station_id": "Q1", "latitude": 40.5, "longitude": -74.0},
        ],
        run_log=[
            {
                "run_id": 1,
                "ran_at": datetime(2025, 6, 8, 7),
                "rows_complaints": 4,
                "rows_weather": None,
            },
            {"run_id": 2, "ran_at": LOADED_AT, "rows_complaints": 6, "rows_weather": 7},
            {"run_id": 3, "ran_at": LOADED_AT, "rows_complaints": 4, "rows_weather": 0},
            {"run_id": 4, "ran_at": None, "rows_complaints": 1, "rows_weather": 1},
        ],
    )


EXPECTED_REPORT_ROWS = {
    dashboard.executive_summary: [(7, june(2), june(9), 4, 1.75, june(2), 3)],
    dashboard.borough_breakdown: [
        ("Manhattan", 3, 3 / 7, 1),
        ("Queens", 3, 3 / 7, 1),
        ("Unknown", 1, 1 / 7, 3),
    ],
    dashboard.calendar_dimension: [
        (june(2), june(2), june(1), "Monday", 1, False, True),
        (june(3), june(2), june(1), "Tuesday", 2, False, True),
        (june(4), june(2), june(1), "Wednesday", 3, False, False),
        (june(5), june(2), june(1), "Thursday", 4, False, True),
        (june(6), june(2), june(1), "Friday", 5, False, False),
        (june(7), june(2), june(1), "Saturday", 6, True, False),
        (june(8), june(2), june(1), "Sunday", 7, True, False),
        (june(9), june(9), june(1), "Monday", 1, False, True),
    ],
    dashboard.daily_trend: list(
        zip(map(june, range(2, 10)), [3, 1, 0, 2, 0, 0, 0, 1], [3, 4, 4, 6, 6, 6, 6, 7])
    ),
    dashboard.rolling_7d_average: list(
        zip(map(june, range(2, 10)), [1, 2, 2, 3, 3, 3, 3, 3], [3.0, *[2.0] * 6, 4 / 3])
    ),
    dashboard.complaints_by_weekday: [
        ("Manhattan", "Monday", 1, 2, 1, 2.0, True),
        ("Manhattan", "Tuesday", 2, 1, 1, 1.0, False),
        ("Queens", "Monday", 1, 2, 2, 1.0, True),
        ("Queens", "Thursday", 4, 1, 1, 1.0, False),
        ("Unknown", "Thursday", 4, 1, 1, 1.0, True),
    ],
    dashboard.type_borough_matrix: [
        ("Noise", 2, 0, 0, 1, 0, 3),
        ("Leak", 1, 0, 0, 1, 0, 2),
        ("Rats", 0, 0, 0, 1, 0, 1),
    ],
    dashboard.top_type_per_borough: [
        ("Manhattan", "Noise", 2, 2 / 3),
        ("Queens", "Leak", 1, 1 / 3),
        ("Unknown", None, 1, 1.0),
    ],
    dashboard.resolution_by_borough: [
        ("Manhattan", 3, 2, 13.0),
        ("Queens", 3, 2, 6.0),
        ("Unknown", 1, 0, None),
    ],
    dashboard.slowest_types: [
        ("Noise", 2, 13.0, 1),
        ("Rats", 1, 8.0, 2),
        ("Leak", 1, 4.0, 3),
    ],
    dashboard.weather_vs_volume: [
        (june(2), "Manhattan", 2, 28, None, 6, HOT, "Moderate Rain"),
        (june(2), "Queens", 1, 27, None, None, HOT, "Dry"),
        (june(3), "Manhattan", 1, None, None, None, COLD, "Dry"),
        (june(5), "Queens", 1, 25, None, None, WARM, "Dry"),
        (june(5), "Unknown", 1, None, None, None, COLD, "Dry"),
        (june(9), "Queens", 1, None, None, None, COLD, "Dry"),
    ],
    dashboard.type_by_temp_category: [
        ("Noise", HOT, 2, 2 / 3, 14 / 9),
        ("Leak", HOT, 1, 1 / 3, 7 / 6),
        ("Noise", WARM, 1, 1.0, 7 / 3),
        ("Leak", COLD, 1, 1 / 3, 7 / 6),
        ("Rats", COLD, 1, 1 / 3, 7 / 3),
        (None, COLD, 1, 1 / 3, 7 / 3),
    ],
    dashboard.weather_complaint_index: [
        (HOT, 3, 1.5, 2.0),
        (WARM, 1, 1.0, 1.0),
        (COLD, 3, 1.0, 3.0),
    ],
    dashboard.weather_adjusted_index: [
        (june(2), "Manhattan", HOT, 2, 1.5, 4 / 3),
        (june(2), "Queens", HOT, 1, 1.5, 2 / 3),
        (june(3), "Manhattan", COLD, 1, 1.0, 1.0),
        (june(5), "Queens", WARM, 1, 1.0, 1.0),
        (june(5), "Unknown", COLD, 1, 1.0, 1.0),
        (june(9), "Queens", COLD, 1, 1.0, 1.0),
    ],
    health.last_runs: [
        (4, None, 1, 1, 1),
        (3, LOADED_AT, 4, 0, 2),
        (2, LOADED_AT, 6, 7, 3),
        (1, datetime(2025, 6, 8, 7), 4, None, 4),
    ],
    health.last_run_text: [("06/10/2025 08:00:00", 4, 15, 8)],
    health.missed_run_days: [(june(9), datetime(2025, 6, 8, 7), 1, 0)],
    health.ingest_reconciliation: [
        (june(8), 1, 4, 0, 0, 0, False),
        (june(10), 2, 10, 10, 7, 7, True),
    ],
    quality.run_quality_checks: [(6, 3, 50, False, 2, 7, Decimal("14.3"), False)],
    quality.unmatched_weather_groups: [
        ("Manhattan", june(3), 1),
        ("Unknown", june(5), 1),
        ("Queens", june(9), 1),
    ],
    quality.join_rate_by_month: [
        (june(1), "Manhattan", 2, 1, 3, 2, 50, Decimal("66.7")),
        (june(1), "Queens", 3, 2, 3, 2, Decimal("66.7"), Decimal("66.7")),
        (june(1), "Unknown", 1, 0, 1, 0, 0, 0),
    ],
    quality.staging_funnel: [(june(10), 10, 1, 1, 1, 0, 7)],
    quality.borough_spellings: [
        ("MN", "Manhattan", 3, 0.75),
        ("mn", "Manhattan", 1, 0.25),
        ("QN", "Queens", 5, 1.0),
        (None, "Unknown", 1, 1.0),
    ],
    quality.type_spellings: [
        ("Noise", 4, 2, "noise", 3),
        ("Leak", 2, 1, "leak", 2),
        ("Rats", 3, 1, "rats", 3),
    ],
    quality.status_contradictions: [("A", 6, 0, 1, 1, 1), (None, 1, 1, 0, 0, 0)],
    quality.infer_unknown_borough: [("f", "10001", "Manhattan", 1, 1.0)],
    quality.join_rate_after_repairs: [
        (june(1), 7, 4, 1, 1, 1, Decimal("57.1"), Decimal("85.7"))
    ],
    quality.closings_by_lookback: [(1, 3, 0.75, 14 / 3), (2, 4, 1.0, 9.5)],
    quality.station_gaps: [
        ("M1", "Manhattan", june(3), june(4), 2),
        ("Q1", "Queens", june(4), june(4), 1),
    ],
    quality.station_reporting_quality: [
        ("M1", "TMAX", 2, 3, 1, 1, 6.5, 8),
        ("M1", "PRCP", 1, 1, 0, 0, 8.0, 8),
        ("Q1", "TMAX", 3, 3, 0, 0, 20 / 3, 8),
    ],
    quality.station_agreement: [
        ("M1", "TMAX", 2, -1.0, 2.0, 3.0),
        ("Q1", "TMAX", 2, 1.0, 2.0, 3.0),
    ],
    staging.nearest_station_weather: [
        ("a", june(2), "Manhattan", "borough", None, None, 28, None, 6, None, None),
        (
            "b",
            june(2),
            "Manhattan",
            "station",
            "Q1",
            KM_PER_TENTH_DEGREE,
            27,
            None,
            None,
            None,
            None,
        ),
        ("c", june(2), "Queens", "borough", None, None, 27, None, None, None, None),
        (
            "d",
            june(3),
            "Manhattan",
            "station",
            "Q1",
            3 * KM_PER_TENTH_DEGREE,
            20,
            None,
            None,
            None,
            None,
        ),
        ("e", june(5), "Queens", "borough", None, None, 25, None, None, None, None),
        ("f", june(5), "Unknown", "none", *[None] * 7),
        ("g", june(9), "Queens", "none", *[None] * 7),
    ],
    analysis.resolution_survival: [
        ("Noise", 1, 3, 2, 0, 1 / 3),
        ("Noise", 5, 1, 0, 1, 1 / 3),
        ("Leak", 1, 2, 1, 0, 0.5),
        ("Leak", 7, 1, 0, 1, 0.5),
        ("Rats", 1, 1, 1, 0, 0.0),
        (None, 5, 1, 0, 1, 1.0),
    ],
}


def assert_rows(df, expected: list[tuple]) -> None:
    actual = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in df.collect()
    ]
    assert [row for row in actual if row not in expected] == []
    assert [row for row in expected if row not in actual] == []
    assert len(actual) == len(expected)


@pytest.mark.parametrize("query", EXPECTED_REPORT_ROWS)
def test_report_matches_expected_rows(spark, city, query):
    assert_rows(query(spark, city), EXPECTED_REPORT_ROWS[query])


def test_serve_dashboard_returns_visuals_for_slicer_selection(spark, city):
    slicer_values = ("Queens", "All", "Dry")
    expected = [
        ("trend", "2025-06-02", 1, 1, 4.0, 1.0),
        *(("trend", f"2025-06-0{day}", 0, 0, None, 1.0) for day in (3, 4, 6, 7, 8)),
        ("trend", "2025-06-05", 1, 0, None, 1.0),
        ("trend", "2025-06-09", 1, 1, 8.0, 1.0),
        ("weekday", "Monday", 2, 2, 6.0, 1.0),
        ("weekday", "Thursday", 1, 0, None, 1.0),
        ("resolution", "Queens", 3, 2, 6.0, 1.0),
    ]
    result_df = dashboard.serve_dashboard(
        spark, city, borough="Queens", precip_category="Dry"
    )
    assert_rows(result_df, [slicer_values + row for row in expected])


def test_slicers_filter_individual_visuals(spark, city):
    assert_rows(
        dashboard.daily_trend(spark, city, borough="Manhattan"),
        [(june(2), 2, 2), (june(3), 1, 3)],
    )
    assert_rows(
        dashboard.rolling_7d_average(spark, city, borough="Manhattan"),
        [(june(2), 1, 2.0), (june(3), 2, 1.5)],
    )
    weekday_df = dashboard.complaints_by_weekday(spark, city, temp_category=WARM)
    assert_rows(weekday_df, [("Queens", "Thursday", 4, 1, 1, 1.0, True)])
    resolution_df = dashboard.resolution_by_borough(
        spark, city, temp_category=HOT, precip_category="Dry"
    )
    assert_rows(resolution_df, [("Queens", 1, 1, 4.0)])
    type_totals_df = dashboard.sliced_type_totals(spark, city, None, HOT, None)
    assert_rows(type_totals_df, [("Noise", 2, 1, 2 / 3), ("Leak", 1, 1, 1 / 3)])
    assert_rows(dashboard.daily_trend(spark, city, borough="Bronx"), [])
