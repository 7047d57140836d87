"""Business rule constants: codes, bounds, labels, lookback windows and quality targets."""

from datetime import date
from decimal import Decimal

# Complaints filed before this date are excluded from reporting.
SCOPE_START = date(2024, 8, 1)

# Maps each borough to the two-letter code that the feed sometimes sends instead of its name.
BOROUGH_CODES = {
    "Manhattan": "MN",
    "Bronx": "BX",
    "Brooklyn": "BK",
    "Queens": "QN",
    "Staten Island": "SI",
}
UNKNOWN_BOROUGH = "Unknown"

# The city's bounding box in decimal degrees (inclusive).
LATITUDE_RANGE = (Decimal("40.4"), Decimal("41.0"))
LONGITUDE_RANGE = (Decimal("-74.3"), Decimal("-73.7"))

# Maps the city's Global Historical Climatology Network stations to the boroughs they represent.
CITY_STATIONS = {
    "USW00094728": "Manhattan",
    "USW00094789": "Queens",
    "USW00014732": "Queens",
    "USW00014734": "Staten Island",
}

# Maps each borough with a weather station to the boroughs its readings cover.
WEATHER_COVERAGE = {
    "Manhattan": ("Manhattan", "Bronx"),
    "Queens": ("Queens", "Brooklyn"),
    "Staten Island": ("Staten Island",),
}

# Maps the station datatypes used in reporting to their column names.
WEATHER_METRICS = {
    "TMAX": "temp_max_c",
    "TMIN": "temp_min_c",
    "PRCP": "precipitation_mm",
    "SNOW": "snowfall_mm",
    "AWND": "wind_speed_ms",
}

# Temperature buckets: each label's inclusive lower bound on the daily high in Celsius, warmest first.
TEMPERATURE_BUCKETS = (
    (32, "Extreme Heat (32°C+)"),
    (27, "Hot (27–32°C)"),
    (18, "Warm (18–27°C)"),
    (5, "Cool (5–18°C)"),
)
COLDEST_BUCKET = "Cold (below 5°C)"

# Precipitation buckets: each label's exclusive lower bound in millimetres per day, wettest first.
PRECIPITATION_BUCKETS = (
    (25, "Heavy Rain"),
    (5, "Moderate Rain"),
    (0, "Light Rain"),
)
DRIEST_BUCKET = "Dry"

# Complaint fields that are truncated in the raw table, and their maximum length in characters.
LENGTH_LIMITED_FIELDS = (
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "agency",
    "status",
)
MAX_FIELD_LENGTH = 500

# Quality flags for incoming complaints with a suspect filing date.
FUTURE_DATE = "FUTURE_DATE"
UNPARSEABLE_DATE = "UNPARSEABLE_DATE"

# Placeholder values that the feed sends for a missing key.
PLACEHOLDER_KEYS = ("", "N/A")

# Maximum records per request. The complaint feed is paginated; the weather feed is not.
FEED_PAGE_SIZE = 50_000
WEATHER_RESULT_CAP = 1_000

# Prefix that the weather service adds to station IDs.
STATION_PREFIX = "GHCND:"

# Lookback windows in days. Stations report late, so weather needs the longer daily lookback.
DAILY_COMPLAINT_LOOKBACK = 2
DAILY_WEATHER_LOOKBACK = 5
BACKFILL_LOOKBACK = 90

# Quality targets in percent: mart rows with weather, and complaints without a known borough.
MIN_JOIN_RATE = 95
MAX_UNKNOWN_BOROUGH_RATE = 1
