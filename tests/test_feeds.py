"""Feed parsing and validation tests with hand-computed results. All bodies, including malformed ones, are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from civicsky.plans import feeds, paging
from civicsky.queries import loading, quality
from civicsky.session import READER_BATCH_SIZE_KEY
from civicsky.sources import complaint_feed, weather_feed
from tests.samples import (
    NOON,
    STATIONS,
    make_arrow_table,
    make_df,
    page,
    record,
    response,
    write_tables,
)


def pages(spark, *bodies):
    return make_df(
        spark, "complaint_pages", [page(i, body) for i, body in enumerate(bodies)]
    )


def responses(spark, *bodies):
    responses_df = make_df(
        spark, "weather_responses", [response(i, body) for i, body in enumerate(bodies)]
    )
    return weather_feed.with_stations(
        responses_df, make_df(spark, "stations", STATIONS)
    )


@pytest.mark.parametrize(
    "feed, land, start",
    [
        (complaint_feed, pages, '[{"unique_key":"a"}]'),
        (weather_feed, responses, '{"results":[{}]}'),
    ],
)
def test_body_cannot_escape_json_envelope(spark, feed, land, start):
    suffixes = ['],"x":[1', '],"x":[', '],"closed":true}', "]}}"]
    suffixes += [f'],"documents":[{start}', f']}},"members":{{"x":[{start}']
    outcomes = (
        feed.audit(land(spark, start, *(start + suffix for suffix in suffixes)))
        .orderBy("request_id")
        .collect()
    )
    assert [row.outcome for row in outcomes] == ["ok"] + ["malformed"] * len(suffixes)


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "1.10",
        "1.1",
        "12345678.0",
        "41.00000000000000000001",
        "-0",
        "1E+400",
        '{"a":[2.50,"3.0"]}',
        "true",
    ]
    body = (
        "["
        + ",".join(
            f'{{"descriptor": "\\\\\\" 1.0,", "unique_key": {text} }}'
            for text in literals
        )
        + "]"
    )
    rows = (
        complaint_feed.records(complaint_feed.parse(pages(spark, body)))
        .orderBy("position")
        .collect()
    )
    assert [(row.unique_key, row.descriptor) for row in rows] == [
        (text, '\\" 1.0,') for text in literals
    ]


def test_invalid_numeric_literals_mark_page_as_malformed(spark):
    bodies = [
        f'[{{"a":{number}}}]' for number in ("01", "1.", ".5", "+1", "1e", "--1", "1 2")
    ] + ["[{1:2}]"]
    assert {
        row.outcome for row in complaint_feed.parse(pages(spark, *bodies)).collect()
    } == {"malformed"}


def test_schema_drift_detection_tolerates_duplicate_nested_keys(spark):
    body = '[{"site":{"a":1,"a":2},"status":"7"}, {"status":7}, {"status":null}, {}]'
    drift = {
        row.member_name: row[1:]
        for row in feeds.detect_schema_drift(pages(spark, body)).collect()
    }
    assert len(drift) == 12
    assert [drift[name] for name in ("site", "status", "agency")] == [
        (False, 3, 0, 0, 1),
        (True, 1, 1, 1, 1),
        (True, 4, 0, 0, 0),
    ]


def test_weather_feed_skips_non_object_results_and_tolerates_duplicate_keys(spark):
    body = (
        '{"results":[3, "{}", {"value":1,"value":2.25,"attributes":{"a":1.0,"a":"b"}},'
    )
    body += '{"value":1e-999999999}, {"value":"4"}]}'
    records_df = weather_feed.records(
        weather_feed.parse(responses(spark, body))
    ).select("position", "value", "attributes")
    assert sorted(records_df.collect()) == [
        (2, Decimal("2.3"), '{"a":1.0,"a":"b"}'),
        (3, 0, None),
        (4, None, None),
    ]


def test_reads_multi_gigabyte_row_group_without_changing_session_config(
    spark, tmp_path
):
    folder = write_tables(tmp_path)
    body = json.dumps([record("a")]) + " " * 1_300_000
    requests = [
        page(page_id, None, status=200 if page_id < 3 else 503)
        for page_id in range(1800)
    ]
    table = make_arrow_table("complaint_pages", requests)
    bodies = (
        make_arrow_table("complaint_pages", [page(0, body)])["body"]
        .dictionary_encode()
        .take([0] * 1800)
    )
    path = tmp_path / "complaint_pages.parquet" / "large.parquet"
    pq.write_table(
        table.drop_columns("body").append_column("body", bodies),
        path,
        store_schema=False,
    )
    assert loading.load_complaints(spark, folder).count() == 3
    assert spark.conf.get(READER_BATCH_SIZE_KEY) == "4096"


def build_pages(spark, *requests):
    """Build a pages DataFrame from (attempt, offset, keys) tuples. `keys` is None for a failed request."""
    rows = [
        page(
            page_id,
            keys and [record(key) for key in keys],
            attempt,
            status=503 if keys is None else 200,
        )
        | {"page_offset": offset}
        for page_id, (attempt, offset, keys) in enumerate(requests)
    ]
    return make_df(spark, "complaint_pages", rows)


def test_paging_audit_distinguishes_duplicates_from_placeholders_retries_and_gaps(
    spark,
):
    first_attempt = [
        (1, 0, None),
        (1, 0, ["a", "", "N/A"]),
        (1, 3, [" a", "", None]),
        (1, 9, ["N/A"]),
    ]
    second_attempt = [(2, 0, ["a", "b"]), (2, 0, ["a", "b"])]
    assert sorted(
        paging.audit(
            build_pages(spark, *first_attempt, *second_attempt, (3, 0, None))
        ).collect()
    ) == [
        (1, 4, 1, 0, 7, 1, 4, 1, 3),
        (2, 2, 0, 1, 4, 0, 0, 2, 0),
        (3, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_paging_completeness_requires_final_page_and_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(paging, "_BLOCK", 2)
    pages_df = build_pages(
        spark,
        *[(1, 0, "abc"), (1, 3, None), (1, 3, "def"), (1, 5, "fg")],
        *[(2, 0, "abc"), (2, 6, "ghi"), (2, 9, [])],
        *[(3, 0, "abc"), (3, 3, None)],
        *[(4, 2**31 - 1, "a")],
        *[(5, -1, "abc"), (5, 1, []), (5, 7, "abc")],
    )
    assert sorted(paging.check_completeness(pages_df, page_size=3).collect()) == [
        (1, True, 7, 0, True, None),
        (2, True, 9, 3, False, 3),
        (3, False, 3, 0, False, 3),
        (4, True, 2**31, 2**31 - 1, False, 0),
        (5, True, 1, 0, True, None),
    ]


def test_detects_truncated_responses_in_both_weather_tables(spark, tmp_path):
    def make_body(count, results):
        return {"metadata": {"resultset": {"count": count}}, "results": results}

    days = [
        {"date": "2025-03-02T00:00:00"},
        None,
        {"date": "2025-13-01"},
        {"date": "2025-03-01"},
    ]
    ignored_bodies = [
        make_body(3, days),
        make_body("9", days),
        make_body(9.0, days),
        make_body(2**63, days),
        make_body(None, days),
        "{",
    ]
    folder = write_tables(
        tmp_path,
        weather_responses=[
            response(i, body)
            for i, body in enumerate(
                [make_body(4, days), make_body(2, 7), *ignored_bodies]
            )
        ],
        weather_backfills=[
            response(0, make_body(1795, [{}] * 1000)),
            response(1, make_body(9, []), station="elsewhere"),
        ],
    )
    assert sorted(quality.truncated_weather_responses(spark, folder).collect()) == [
        ("weather_backfills", 0, NOON, "M1", "Manhattan", 1795, 1000, 795, True, None),
        (
            "weather_responses",
            0,
            NOON,
            "M1",
            "Manhattan",
            4,
            3,
            1,
            False,
            date(2025, 3, 2),
        ),
        ("weather_responses", 1, NOON, "M1", "Manhattan", 2, 0, 2, False, None),
    ]
