"""Column expression tests with hand-computed results. Malformed strings are synthetic test data."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicsky.functions import buckets, documents, geo, stats, text, times


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict) -> None:
        """Check `column_fn` against `cases`, which maps an argument or argument tuple to the expected result."""
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(
            pa.table({f"c{i}": column for i, column in enumerate(zip(*rows))})
        )
        results = df.select(column_fn(*map(F.col, df.columns))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_strip_whitespace_matches_python_strip(check):
    values = [
        f"{chr(code_point)}a b{chr(code_point)} " for code_point in range(1, 0x3100)
    ]
    check(
        text.strip_whitespace, {value: value.strip() for value in [*values, "", " \t"]}
    )


def test_standard_type_capitalizes_after_any_separator(check):
    cases = {
        "HEAT/HOT WATER": "Heat/Hot Water",
        "  NOISE - RESIDENTIAL ": "Noise - Residential",
        "don't  care": "Don'T  Care",
        "24HR": "24hr",
        "ÉCLAIRAGE (façade)": "Éclairage (Façade)",
        "noise\t": "Noise\t",
        "Long " * 20_000 + "END": "Long " * 20_000 + "End",
        "   ": "",
        None: None,
    }
    check(text.standard_type, cases)


def test_standard_type_and_type_key_match_reference_on_random_text(spark, check):
    def to_title_case(value: str) -> str:
        return re.sub(
            r"[^\W_]+",
            lambda match: match[0][0].upper() + match[0][1:].lower(),
            value.strip(" "),
        )

    rng = random.Random(3)
    values = {
        "".join(rng.choices("aAsSſéÉжЖ7 -/_\t😀", k=rng.randrange(6)))
        for _ in range(5_000)
    }
    expected = {value: to_title_case(value) for value in values}
    check(text.standard_type, expected)
    check(lambda raw: text.type_from_key(text.type_key(raw)), expected)

    keys_df = spark.createDataFrame(pa.table({"raw": list(values)})).select(
        text.type_key(F.col("raw"))
    )
    assert keys_df.distinct().count() == len(set(expected.values()))


def test_standard_borough_matches_name_or_code_and_trims_only_spaces(check):
    known = {
        "MN": "Manhattan",
        " bronx ": "Bronx",
        "bK": "Brooklyn",
        "Queens": "Queens",
        "si": "Staten Island",
    }
    check(
        text.standard_borough,
        known | dict.fromkeys(["Bronx\t", "Staten  Island", "", None], "Unknown"),
    )


def test_zip_codes_are_exactly_five_ascii_digits(check):
    check(
        text.valid_zip,
        {"01001": "01001"}
        | dict.fromkeys(["1001", "100011", "10001\n", " 10001", "١٠٠٠١"]),
    )


def test_timestamps_must_be_valid_and_match_feed_format(check):
    valid = {
        "2025-01-15T08:30:00.000": datetime(2025, 1, 15, 8, 30),
        "2025-01-15T08:30:00.5": datetime(2025, 1, 15, 8, 30, 0, 500_000),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-15T24:00:00",
        "2025-01-15T08:30:00Z",
        "2025-01-15",
        "now",
        "",
        None,
    ]
    check(times.parse_timestamp, valid | dict.fromkeys(invalid))
    check(
        times.parse_day,
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-1-5": None},
    )


def test_timestamps_in_dst_gap_are_not_shifted(check):
    gap_timestamp = "2025-03-09T02:30:07.999"
    parse = times.parse_timestamp
    check(
        lambda value: times.truncate_to_hour(parse(value)),
        {gap_timestamp: datetime(2025, 3, 9, 2)},
    )
    check(
        lambda value: times.format_display_time(parse(value)),
        {gap_timestamp: "03/09/2025 02:30:07", None: None},
    )
    check(
        lambda start, end: times.millis_between(parse(start), parse(end)),
        {
            ("2025-03-09T01:00:00", "2025-03-09T04:00:00.001"): 3
            * times.MILLIS_PER_HOUR
            + 1
        },
    )


def test_city_point_requires_plain_decimals_within_bounding_box(check):
    valid_points = [
        ("40.4", "-74.3"),
        ("41.0", "-73.7"),
        ("41.", "-74"),
        ("040.70", "-73.9"),
    ]
    invalid_latitudes = [
        "40.",
        "+40.7",
        " 40.7",
        "40.7\n",
        "4.07e1",
        "NaN",
        "41.00000000000000000001",
        "9" * 400,
        None,
    ]
    invalid_points = [
        ("40.7", "-73.69"),
        *((latitude, "-74") for latitude in invalid_latitudes),
    ]
    check(
        geo.is_city_point,
        dict.fromkeys(valid_points, True) | dict.fromkeys(invalid_points, False),
    )


def test_grid_index_uses_exact_decimal_value(check):
    cases = {
        "40.702": 20351,
        "40.70199999999999999999": 20350,
        "-73.9": -36950,
        "-73.9001": -36951,
    }
    check(lambda degrees: geo.grid_index(degrees, 500), cases)


def test_bucket_boundaries(check):
    temp_cases = {
        32.0: "Extreme Heat (32°C+)",
        31.9: "Hot (27–32°C)",
        27.0: "Hot (27–32°C)",
        18.0: "Warm (18–27°C)",
        5.0: "Cool (5–18°C)",
        4.9: "Cold (below 5°C)",
    }
    precip_cases = {
        25.1: "Heavy Rain",
        25.0: "Moderate Rain",
        5.0: "Light Rain",
        0.1: "Light Rain",
        0.0: "Dry",
    }
    check(buckets.temp_category, temp_cases | {None: "Cold (below 5°C)"})
    check(buckets.precip_category, precip_cases | {None: "Dry"})
    check(
        lambda value: buckets.temp_category(value, strict=True),
        temp_cases | {None: None},
    )
    check(
        lambda value: buckets.precip_category(value, strict=True),
        precip_cases | {None: None},
    )


def test_percent_rounds_half_up(check):
    cases = {
        (1, 16): Decimal("6.3"),
        (1, 2001): Decimal("0.0"),
        (10**17, 10**17): Decimal("100.0"),
        (0, 0): None,
    }
    check(stats.percent, cases)


def test_correlation_is_exact_and_null_for_constant_series(spark):
    x = stats.to_exact_decimal(F.col("id") + 10**12)
    constant = F.lit(Decimal("0.1"))
    row = (
        spark.range(7)
        .agg(stats.correlation(x, constant), stats.correlation(x, -x))
        .first()
    )
    assert tuple(row) == (None, -1.0)


def test_only_well_formed_json_documents_are_accepted(check):
    valid = {
        ' [{"a": "x", "b": [1]}]\n': [{"a": "x"}],
        "[]": [],
        '[{"a": 1, "a": [2]}]': [{"a": "[2]"}],
    }
    invalid = [
        "",
        "null",
        '{"a": "x"}',
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        '[{},{"a"',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        None,
    ]
    check(
        lambda body: documents.parse_json_document(body, "array<struct<a:string>>"),
        valid | dict.fromkeys(invalid),
    )


def test_coordinates_are_exact_at_arbitrary_precision(check):
    above_max = "41." + "0" * 30 + "1"
    at_max = "41." + "0" * 50
    below_cell_edge = "40.701" + "9" * 30
    check(
        geo.is_city_point,
        {
            (above_max, "-74"): False,
            (at_max, "-74"): True,
            ("41", "-73.6" + "9" * 40): False,
        },
    )
    check(
        lambda degrees: geo.grid_index(degrees, 500),
        {below_cell_edge: 20350, "-74." + "0" * 35 + "1": -37001},
    )
