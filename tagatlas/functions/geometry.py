"""Planar bounding boxes and GeoJSON geometries. Longitudes are neither wrapped nor clamped."""

import operator
import re
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagatlas.functions.common import is_finite
from tagatlas.functions.strict_json import parse_object

_BOX_PATTERN = ",".join([r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *"] * 4)
_POLYGON_SCHEMA = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"


class BoundingBox(NamedTuple):
    """A rectangle with inclusive bounds in degrees. Inverted bounds make it empty."""

    lat_min: float
    lon_min: float
    lat_max: float
    lon_max: float

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a ``lat_min,lon_min,lat_max,lon_max`` string."""
        if not re.fullmatch(_BOX_PATTERN, text):
            raise ValueError(
                f"a box is four comma-separated decimal numbers, not {text!r}"
            )
        return cls(*map(float, text.split(",")))


BOX_COLUMNS = BoundingBox._fields


def in_box(box: BoundingBox | None = None) -> Column:
    """Return whether ``lat`` and ``lon`` are within ``box`` (default: the row's box columns)."""
    lat_min, lon_min, lat_max, lon_max = box or map(F.col, BOX_COLUMNS)
    return F.col("lat").between(lat_min, lat_max) & F.col("lon").between(
        lon_min, lon_max
    )


def has_valid_coordinates() -> Column:
    """Return whether the row's ``lat`` and ``lon`` are within the valid coordinate ranges."""
    return in_box(BoundingBox(-90.0, -180.0, 90.0, 180.0))


def is_nonempty_box() -> Column:
    """Return whether the row's bounding box is non-empty."""
    lat_min, lon_min, lat_max, lon_max = map(F.col, BOX_COLUMNS)
    return (
        (lat_min <= lat_max)
        & (lon_min <= lon_max)
        & ~F.isnan(lat_max)
        & ~F.isnan(lon_max)
    )


def is_valid_box() -> Column:
    """Return whether the row's bounding box is finite, with min <= max on both axes."""
    finite_checks = (is_finite(F.col(name)) for name in BOX_COLUMNS)
    return reduce(operator.and_, finite_checks, is_nonempty_box())


def parse_box(text: Column) -> Column:
    """Parse a bounding box struct; return null unless the text is exactly four decimal numbers."""
    parts = F.split(text, ",")
    bounds = [
        parts[i].try_cast("double").alias(name) for i, name in enumerate(BOX_COLUMNS)
    ]
    return F.when(text.rlike(rf"\A{_BOX_PATTERN}\z"), F.struct(*bounds))


def to_lon_lat_order(box: Column) -> Column:
    """Convert a bounding box struct to the order that feeds expect: west, south, east, north."""
    return F.struct(
        box["lon_min"].alias("west"),
        box["lat_min"].alias("south"),
        box["lon_max"].alias("east"),
        box["lat_max"].alias("north"),
    )


def parse_polygons(geometry: Column) -> Column:
    """Parse GeoJSON into polygons of [lon, lat] rings; return null if not a (Multi)Polygon."""

    def parse_coordinates(shape: Column) -> Column:
        coordinates = shape["coordinates"]
        polygon = F.array(F.from_json(coordinates, _POLYGON_SCHEMA))
        multipolygon = F.from_json(coordinates, f"ARRAY<{_POLYGON_SCHEMA}>")
        kind = shape["type"]
        return F.when(kind == "Polygon", polygon).when(
            kind == "MultiPolygon", multipolygon
        )

    parsed = parse_object(geometry, "type STRING, coordinates STRING")
    return F.transform(F.array(parsed), parse_coordinates)[0]


def is_point(point: Column) -> Column:
    """Return whether a GeoJSON position has both a longitude and a latitude."""
    return F.get(point, 0).isNotNull() & F.get(point, 1).isNotNull()


def flatten_polygon_points(polygons: Column) -> Column:
    """Flatten polygons into an array of vertices, including holes and closing points."""
    rings = F.flatten(F.array_compact(polygons))
    return F.filter(F.flatten(F.array_compact(rings)), is_point)


def compute_bounds(points: Column) -> list[Column]:
    """Compute the four bounding box columns for an array of [lon, lat] points."""
    lons = F.transform(points, lambda point: point[0])
    lats = F.transform(points, lambda point: point[1])
    bounds = F.array_min(lats), F.array_min(lons), F.array_max(lats), F.array_max(lons)
    return [bound.alias(name) for bound, name in zip(bounds, BOX_COLUMNS, strict=True)]
