"""Geospatial helpers for coordinates ingested as strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicsky import rules

EARTH_RADIUS_KM = 6371

# A plain decimal number: no plus sign, exponent or padding.
DECIMAL_PATTERN = r"^-?[0-9]+\.?[0-9]*\z"

# Replace digits after the 29th decimal place with a single 1 unless all are 0. Rounding could cross a boundary.
DEGREES_DECIMAL_TYPE = "decimal(32,30)"
SURPLUS_PLACES = r"(?<=\.[0-9]{29})0*+[1-9][0-9]*"
KEPT_PLACES = "1"


def is_city_point(latitude: Column, longitude: Column) -> Column:
    """Check that both strings are plain decimals within the city's bounding box. Never returns null."""
    in_bounds = _in_range(latitude, *rules.LATITUDE_RANGE) & _in_range(
        longitude, *rules.LONGITUDE_RANGE
    )
    return F.coalesce(in_bounds, F.lit(False))


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row or column of a valid coordinate, using decimals to avoid floating-point error."""
    return F.floor(
        _to_decimal_degrees(degrees) * F.lit(Decimal(cells_per_degree))
    ).cast("int")


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance between two points given in degrees, using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    hav_central_angle = haversine(other_latitude - latitude) + cos_product * haversine(
        other_longitude - longitude
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))


def _in_range(text: Column, low: Decimal, high: Decimal) -> Column:
    # Use doubles as a fast path; only boundary and out-of-range values need the slower decimal comparison.
    approx_degrees = text.try_cast("double")
    is_interior = (
        F.abs(approx_degrees - float(low + high) / 2) < float(high - low) / 2 - 1e-9
    )
    return text.rlike(DECIMAL_PATTERN) & (
        is_interior | _to_decimal_degrees(text).between(low, high)
    )


def _to_decimal_degrees(text: Column) -> Column:
    return F.regexp_replace(text, SURPLUS_PLACES, KEPT_PLACES).try_cast(
        DEGREES_DECIMAL_TYPE
    )
