"""Coordinates, distances and map projection."""

import math
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    get,
    log,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

from citydesk.functions.numbers import is_finite

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)


class Point(NamedTuple):
    """A pair of coordinate columns, in degrees."""

    latitude: Column
    longitude: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Point":
        """Build a point from `latitude` and `longitude`, with an optional prefix or table alias."""
        return cls(col(f"{prefix}latitude"), col(f"{prefix}longitude"))

    @classmethod
    def from_geojson(cls, location: Column) -> "Point":
        """Extract the first two coordinates of a GeoJSON point; missing elements become null."""
        coordinates = location["coordinates"]
        return cls(latitude=get(coordinates, 1), longitude=get(coordinates, 0))

    def is_located(self) -> Column:
        """Check whether both coordinates are finite.

        A missing coordinate can yield null, which filters treat as false.
        """
        return is_finite(self.latitude) & is_finite(self.longitude)

    def both_or_neither(self) -> "Point":
        """Return the point with both coordinates set to null unless both are finite."""
        is_valid = self.is_located()
        return Point(when(is_valid, self.latitude), when(is_valid, self.longitude))

    def swapped(self) -> "Point":
        return Point(self.longitude, self.latitude)

    def columns(self) -> tuple[Column, Column]:
        """Return the coordinates aliased as `latitude` and `longitude`."""
        return self.latitude.alias("latitude"), self.longitude.alias("longitude")


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box with inclusive bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, point: Point) -> Column:
        in_latitude_range = point.latitude.between(self.south, self.north)
        return in_latitude_range & point.longitude.between(self.west, self.east)

    def degrees_at_least(self, metres: float) -> tuple[float, float]:
        """Return latitude and longitude deltas that span more than `metres` throughout the box."""
        return _metres_to_degrees(
            metres * 1.001, at_latitude=max(abs(self.south), abs(self.north))
        )

    def degrees_at_most(self, metres: float) -> tuple[float, float]:
        """Return latitude and longitude deltas that span less than `metres` throughout the box."""
        return _metres_to_degrees(
            metres * 0.999, at_latitude=min(max(self.south, 0), self.north)
        )


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance (`metres`) and time difference (`span`) for a match within `bounds`."""

    bounds: BoundingBox
    metres: float
    span: timedelta

    @property
    def degrees(self) -> tuple[float, float]:
        """Upper bounds on the latitude and longitude deltas between matching points."""
        return self.bounds.degrees_at_least(self.metres)


def _metres_to_degrees(metres: float, at_latitude: float) -> tuple[float, float]:
    lat_delta = metres / METRES_PER_DEGREE
    return lat_delta, lat_delta / math.cos(math.radians(at_latitude))


def haversine_metres(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres using the haversine formula."""
    sin_lat = sin(radians(b.latitude - a.latitude) / 2)
    sin_lon = sin(radians(b.longitude - a.longitude) / 2)
    cos_product = cos(radians(a.latitude)) * cos(radians(b.latitude))
    return asin(sqrt(sin_lat * sin_lat + cos_product * sin_lon * sin_lon)) * (
        2 * EARTH_RADIUS_METRES
    )


def web_mercator(point: Point) -> tuple[Column, Column]:
    """Project a point to normalized Web Mercator coordinates, with the origin at the top left."""
    lat_radians = radians(point.latitude)
    x = (point.longitude + 180) / 360
    y = (1 - log(tan(lat_radians) + 1 / cos(lat_radians)) / math.pi) / 2
    return x, y
