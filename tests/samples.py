"""Builders for small input tables. All rows, including the malformed ones, are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from civicsky import schemas

NOON = datetime(2025, 6, 25, 12)

STATIONS = [
    {"station_id": "M1", "borough": "Manhattan"},
    {"station_id": "Q1", "borough": "Queens"},
    {"station_id": "Q2", "borough": "Queens"},
    {"station_id": "S1", "borough": "Staten Island"},
    {"station_id": "SILENT", "borough": "Staten Island"},
]


def record(key, created="2025-06-24T08:00:00.000", **fields) -> dict:
    return {
        "unique_key": key,
        "created_date": created,
        "borough": "MN",
        "complaint_type": "noise",
        **fields,
    }


def make_complaint(
    ingest_id: int, key, created="2025-06-24T08:00:00.000", at=NOON, **fields
) -> dict:
    return {"ingest_id": ingest_id, "ingested_at": at, **record(key, created, **fields)}


def reading(
    ingest_id: int, day, datatype, value, at=NOON, station="M1", borough="Manhattan"
) -> dict:
    return {
        "ingest_id": ingest_id,
        "ingested_at": at,
        "station_id": station,
        "station_name": borough,
        "date": day,
        "datatype": datatype,
        "value": None if value is None else Decimal(str(value)),
    }


def page(page_id: int, body, attempt=1, at=NOON, status=200) -> dict:
    return {
        "page_id": page_id,
        "page_offset": 0,
        **_make_http_response(body, attempt, at, status),
    }


def response(
    response_id: int, body, attempt=1, at=NOON, status=200, station="GHCND:M1"
) -> dict:
    return {
        "response_id": response_id,
        "station_id": station,
        **_make_http_response(body, attempt, at, status),
    }


def _make_http_response(body, attempt, at, status) -> dict:
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        "attempt_id": attempt,
        "fetched_at": at,
        "http_status": status,
        "body": text,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUT_TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.INPUT_TABLES[table_name]
    )


def append_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    table_folder = Path(folder, f"{table_name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet",
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as two Parquet files. Omitted tables are empty, except for the default stations."""
    tables.setdefault("stations", STATIONS)
    for table_name in schemas.INPUT_TABLES:
        for start in (0, 1):
            append_parquet_file(
                folder, table_name, tables.get(table_name, [])[start::2]
            )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with frequent edge cases: nulls, ties, boundary values, a hot key and malformed bodies."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "raw_complaints": [
            {
                "ingest_id": ingest_id,
                "ingested_at": generator.load_time(),
                **generator.record(),
            }
            for ingest_id in generator.sample(range(-500, 50_000), 3_000)
        ],
        "raw_weather": [
            generator.reading(ingest_id)
            for ingest_id in generator.sample(range(9_000), 1_500)
        ],
        "run_log": [
            {
                "run_id": run_id,
                "ran_at": generator.load_time(),
                "rows_complaints": generator.choice([None, 0, 7, 2**31 - 1]),
                "rows_weather": generator.choice([None, 0, 3]),
            }
            for run_id in range(9)
        ],
        "complaint_pages": [
            generator.page(page_id)
            for page_id in generator.sample(range(-20, 900), 150)
        ],
        "weather_responses": [
            generator.response(response_id)
            for response_id in generator.sample(range(900), 150)
        ],
        "weather_backfills": [
            generator.response(response_id) for response_id in range(40)
        ],
        "station_sites": [
            {
                "site_id": site_id,
                "station_id": station,
                "latitude": latitude,
                "longitude": longitude,
            }
            for site_id, (station, latitude, longitude) in enumerate(_SITES)
        ],
    }


# Date ranges around the scope start date, a daylight saving transition and the queries' cutoff dates.
_WEEK_STARTS = [
    "2024-07-29",
    "2024-08-26",
    "2025-02-26",
    "2025-03-06",
    "2025-03-28",
    "2025-05-16",
    "2025-06-22",
]
_DAYS = [
    datetime.fromisoformat(start) + timedelta(days=offset)
    for start in _WEEK_STARTS
    for offset in range(7)
]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30T00:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00:60",
    "2025-03-01 10:00:00",
    "2025-03-01T10:00:00Z",
    "2025-03-01T10:00:00.",
    "2025-03-01T10:00:00.1234",
    "2025-03-01T10:00:00\n",
    " 2025-06-24T10:00:00",
    "0000-01-01T00:00:00",
]
_BAD_DAYS = [
    None,
    "",
    "2025-02-30",
    "2025-3-1",
    "06/11/2025",
    "2025-03-01 ",
    "2025-03-01T00:00:00",
]
_TYPES = [
    "noise",
    " NOISE ",
    "Noise",
    "noise\t",
    "gate/FENCE o'clock",
    "24HR  shop",
    "CAFÉ (loud)",
    "café (LOUD)",
    "ДЫМ_запах",
    "",
    "  ",
    None,
]
_BOROUGHS = [
    "MN",
    "manhattan ",
    "bx",
    "BROOKLYN",
    " bK",
    "Queens",
    "staten island",
    "SI",
    "Bronx\t",
    "",
    None,
]
_POINTS = [
    ("40.7", "-73.9"),
    ("40.70", "-73.900"),
    ("040.7", "-73.9"),
    ("40.702", "-73.902"),
    ("40.4", "-74.3"),
    ("41.", "-73.7"),
    ("41.00000000000000000001", "-74"),
    ("40.69999999999999999999", "-74."),
    ("40.7\n", "-73.9"),
    ("4.07e1", "-73.9"),
    ("-73.9", "40.7"),
    ("9" * 400, "-73.9"),
    ("40.7", None),
    ("", ""),
]
_SITES = [
    ("Q2", 40.7, -73.8),
    ("Q1", 40.7, -73.8),
    ("M1", 40.5, -74.2),
    ("M1", -9.0, 9.0),
    ("S1", 400.7, -73.9),
    ("X", 40.7, -73.9),
]
_BAD_PAGES = [
    None,
    "",
    "null",
    "{}",
    '{"a":"1"}',
    "[1]",
    "[null]",
    '[{},"x"]',
    "[[{}]]",
    "[{}",
    "[{}] x",
    "<p>",
]
_EDGE_CASE_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "{}",
    "{} {}",
    '{"results":null}',
    '{"results":{}}',
    '{"results":[{}',
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def load_time(self):
        return self.mostly(
            self.choice(_DAYS[::2]) + timedelta(minutes=self.choice([0, 150])),
            [None],
            0.03,
        )

    def fetch_time(self):
        return self.choice(_DAYS[-4:]) + timedelta(minutes=self.choice([0, 150]))

    def time_text(self, timestamp):
        return self.mostly(
            timestamp.isoformat() + self.choice(["", "", ".000", ".5", ".001"]),
            _BAD_TIMES,
        )

    def record(self):
        created_at = self.choice(_DAYS) + timedelta(
            minutes=self.choice([0, 60, 90, 150, 210, 271, 1410])
        )
        closed_at = created_at + timedelta(
            minutes=self.choice([-5, 0, 60, 60, self.randrange(1, 90_000)])
        )
        latitude, longitude = self.mostly(_POINTS[0], _POINTS, 0.7)
        return {
            "unique_key": self.mostly(
                str(self.randrange(1_500)),
                ["N/A"] * 8 + ["", " 7", "07", "é", None],
                0.45,
            ),
            "created_date": self.time_text(created_at),
            "closed_date": self.mostly(
                self.time_text(closed_at), [None] * 30 + ["9999-12-31T23:59:59"], 0.45
            ),
            "complaint_type": self.choice(_TYPES),
            "descriptor": self.choice(
                [None, "", " ", " Loud", "loud ", "LOUD É", "not urgent", "😀" * 501]
            ),
            "borough": self.choice(_BOROUGHS),
            "incident_zip": self.choice(
                ["01001", "01001", "10002", "10002\n", "1002", "١٠٠٠٢", "", None]
            ),
            "latitude": latitude,
            "longitude": longitude,
            "agency": self.choice(["A", "a", "", None]),
            "status": self.mostly("Open", ["Closed", "", None], 0.3),
        }

    def reading(self, ingest_id):
        station = self.choice(STATIONS[:4])
        day = self.choice(_DAYS)
        boundary_values = (
            [-2.3, -2.2, 0, 4.9]
            if day.month == 3
            else [0, 0.1, 5, 5.1, 18, 25, 25.1, 27, 31.9, 32, 35]
        )
        return reading(
            ingest_id,
            self.mostly(day.date().isoformat(), _BAD_DAYS),
            self.choice(
                [
                    "TMAX",
                    "TMAX",
                    "TMIN",
                    "PRCP",
                    "PRCP",
                    "SNOW",
                    "AWND",
                    "SNWD",
                    "tmax",
                    None,
                ]
            ),
            self.mostly(self.choice(boundary_values), [None]),
            self.load_time(),
            self.mostly(station["station_id"], [None, "X"], 0.05),
            self.mostly(station["borough"], [None, "Bronx", "queens"], 0.05),
        )

    def thinned(self, fields):
        return {name: value for name, value in fields.items() if self.random() > 0.05}

    def status(self):
        return self.mostly(200, [None, 429, 503], 0.06)

    def page(self, page_id):
        def fuzz_value(value):
            padded = value and f"\N{NO-BREAK SPACE}\x1f{value}\N{IDEOGRAPHIC SPACE}\n"
            return self.mostly(
                value, [padded, padded, 10002, True, {"a": [1, None]}, []]
            )

        extra_fields = {
            "site": {"status": "nested"},
            "Borough": "x",
            "a/b.c": None,
            "": 1.5,
        }
        records = [
            self.mostly(
                self.thinned(
                    {name: fuzz_value(value) for name, value in self.record().items()}
                    | extra_fields
                ),
                [{}],
                0.03,
            )
            for _ in range(self.choice([0, 1, 4, 12]))
        ]
        body = self.mostly(
            json.dumps(records, indent=self.choice([None, 1])) + "\n", _BAD_PAGES, 0.15
        )
        return page(
            page_id, body, self.randrange(60), self.fetch_time(), self.status()
        ) | {"page_offset": page_id % 7}

    def response(self, response_id):
        def make_result():
            values = [
                19.4,
                7,
                2.25,
                -2.25,
                0.04,
                1e-7,
                999999999.95,
                1e30,
                "12.5",
                True,
                None,
                [1],
            ]
            fields = {
                "date": self.mostly(self.choice(_DAYS[-21:]).isoformat(), _BAD_DAYS),
                "datatype": self.choice(["TMAX", "PRCP", " TMIN", None]),
                "value": self.choice(values),
                "attributes": self.choice([",,W,", " ", None]),
            }
            return self.mostly(self.thinned(fields), [None, 3, "{}", [], {}])

        metadata = {
            "resultset": {"count": [1, 9, 2000, -1, 9.0, "9", None][response_id % 7]}
        }
        results = [make_result() for _ in range(self.choice([0, 1, 9]))]
        body = self.mostly(
            {"metadata": metadata, "results": results}, _EDGE_CASE_RESPONSES, 0.2
        )
        station = self.choice(
            ["GHCND:M1", "GHCND:Q1", "Q2", "GHCND:S1", "GHCND:GHCND:M1", "ghcnd:M1"]
        )
        return response(
            response_id,
            body,
            self.randrange(70),
            self.fetch_time(),
            self.status(),
            station,
        )
