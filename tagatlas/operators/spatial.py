"""Point-in-box and point-in-polygon joins, run as equi-joins on grid cells."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tagatlas.functions.common import is_finite, evaluate_once
from tagatlas.functions.geometry import (
    BOX_COLUMNS,
    is_nonempty_box,
    in_box,
    is_point,
    parse_polygons,
)
from tagatlas.operators.joins import Measured, lookup_join, measure, estimate_row_bytes
from tagatlas.scratch import materialize, release
from tagatlas.session import shuffle_partitions
from tagatlas.tasks import distribute_package

# Number of grid cells that an average box spans along each axis.
_CELLS_PER_SIDE = 5
_MIN_CELL_DEGREES = 1e-6
# Slab height in average edge heights. Balances edge tests per point against edge replication.
_EDGES_PER_SLAB = 2
# Tile side length in average shape sizes, chosen so that most shapes span one or two tiles.
_SHAPES_PER_TILE_SIDE = 3
# Tiles with more points or more edges than this are split across tasks.
_ROWS_PER_TILE = 500_000

# Takes a tile's points, its shapes, and an iterator of the point indices inside each shape.
TileAggregator = Callable[[pa.Table, pa.Table, Iterator[np.ndarray]], pa.Table]


def _clamp(coordinate: Column | str, limit: float) -> Column:
    return F.least(F.greatest(coordinate, F.lit(-limit)), F.lit(limit))


class _Grid(NamedTuple):
    """A grid with cell sizes in degrees. Out-of-range coordinates are clamped to boundary cells."""

    height: float
    width: float

    def row(self, lat: Column | str) -> Column:
        return F.floor(_clamp(lat, 90.0) / self.height).cast("int")

    def column(self, lon: Column | str) -> Column:
        return F.floor(_clamp(lon, 180.0) / self.width).cast("int")


def _fit_grid(boxes: DataFrame) -> tuple[_Grid, int, int]:
    """Return a grid fitted to the boxes, with upper bounds on the index size in rows and bytes."""
    height = _clamp("lat_max", 90.0) - _clamp("lat_min", 90.0)
    width = _clamp("lon_max", 180.0) - _clamp("lon_min", 180.0)
    extents = [height * width, height, width, F.lit(1)]
    row_bytes = estimate_row_bytes(boxes)
    sums = boxes.agg(
        *map(F.sum, extents), *(F.sum(extent * row_bytes) for extent in extents)
    ).first()
    area_sum, height_sum, width_sum, count = sums[:4]
    if not count:
        return _Grid(1.0, 1.0), 0, 0

    # Coarsen the grid when box sizes are skewed, or a few huge boxes would cover too many cells.
    skew = (
        math.sqrt(max(1.0, area_sum * count / (height_sum * width_sum)))
        if area_sum
        else 1.0
    )
    scale = skew / count / _CELLS_PER_SIDE
    grid = _Grid(
        max(height_sum * scale, _MIN_CELL_DEGREES),
        max(width_sum * scale, _MIN_CELL_DEGREES),
    )

    def estimate_index_size(
        area_sum: float, height_sum: float, width_sum: float, count: int
    ) -> int:
        boundary = 2 * (height_sum / grid.height + width_sum / grid.width) + 4 * count
        return math.ceil(area_sum / grid.height / grid.width + boundary)

    return grid, estimate_index_size(*sums[:4]), estimate_index_size(*sums[4:])


class BoxIndex:
    """A grid-based spatial index that compares each point only with nearby bounding boxes.

    ``boxes`` has the four box columns and any label columns to attach to matching points. ``keys``
    names additional equi-join keys. The grid is fitted so that the index has at most 49 times as
    many rows as there are boxes; every candidate match is then checked exactly.
    """

    def __init__(self, boxes: DataFrame, keys: Sequence[str] = ()):
        boxes = boxes.filter(is_nonempty_box())
        self._keys = ["_row", "_column", *keys]
        self._labels = [
            name for name in boxes.columns if name not in (*BOX_COLUMNS, *keys)
        ]
        self._grid, max_rows, max_bytes = _fit_grid(boxes)
        cells = boxes.withColumn(
            "_row", F.explode(F.sequence(*map(self._grid.row, ("lat_min", "lat_max"))))
        ).withColumn(
            "_column",
            F.explode(F.sequence(*map(self._grid.column, ("lon_min", "lon_max")))),
        )
        self._cells = Measured(cells, max_rows, max_bytes)

    def _locate(self, points: DataFrame) -> DataFrame:
        cell_columns = {
            "_row": self._grid.row("lat"),
            "_column": self._grid.column("lon"),
        }
        return points.withColumns(cell_columns)

    def join(self, points: DataFrame) -> DataFrame:
        """Join each row of ``points`` to every box that contains its ``lat`` and ``lon``."""
        matches = lookup_join(self._locate(points), self._cells, self._keys).filter(
            in_box()
        )
        return matches.select(*points.columns, *self._labels)

    def annotate(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the labels of the boxes containing each point, empty if none match."""
        entry = F.struct(*BOX_COLUMNS, F.struct(*self._labels).alias("labels"))
        nearby = self._cells.frame.groupBy(*self._keys).agg(
            F.collect_list(entry).alias("_nearby")
        )
        candidates = lookup_join(
            self._locate(points), self._cells.reshaped(nearby), self._keys, "left"
        )

        def contains_point(box: Column) -> Column:
            in_lat_range = F.col("lat").between(box["lat_min"], box["lat_max"])
            return in_lat_range & F.col("lon").between(box["lon_min"], box["lon_max"])

        matched_labels = F.coalesce(
            F.filter("_nearby", contains_point)["labels"], F.array()
        )
        return candidates.select(
            *points.columns, evaluate_once(matched_labels).alias(output_col)
        )

    def overlaps(self) -> DataFrame:
        """Pair each box's labels with those of every intersecting ``other`` box, including itself."""
        other = F.struct(*BOX_COLUMNS, F.struct(*self._labels).alias("labels")).alias(
            "other"
        )
        other_cells = self._cells.reshaped(self._cells.frame.select(*self._keys, other))
        south, west = (
            F.greatest(bound, f"other.{bound}") for bound in ("lat_min", "lon_min")
        )
        north, east = (
            F.least(bound, f"other.{bound}") for bound in ("lat_max", "lon_max")
        )
        # A pair can match in many cells. Deduplicate by keeping the overlap's southwest cell.
        row = self._grid.row(south)
        column = self._grid.column(west)
        is_reference_cell = (F.col("_row") == row) & (F.col("_column") == column)
        return (
            lookup_join(self._cells.frame, other_cells, self._keys)
            .filter((south <= north) & (west <= east) & is_reference_cell)
            .select(*self._labels, F.col("other.labels").alias("other"))
        )


def _extract_edges(shapes: DataFrame) -> DataFrame:
    """Return each shape's non-horizontal edges with their polygon and ring indices."""
    rings = (
        shapes.select(
            "id",
            F.posexplode(parse_polygons(F.col("geometry"))).alias("polygon", "rings"),
        )
        .select("id", "polygon", F.posexplode("rings").alias("ring", "points"))
        .withColumn("points", evaluate_once(F.filter("points", is_point)))
    )
    points = F.col("points")

    def build_edge(start: Column, index: Column) -> Column:
        end = points[(index + 1) % F.size(points)]
        endpoints = {"x1": start[0], "y1": start[1], "x2": end[0], "y2": end[1]}
        return F.struct(*(value.alias(name) for name, value in endpoints.items()))

    delta_y = F.col("y2") - F.col("y1")
    edges = rings.select(
        "id", "polygon", "ring", F.inline(F.transform(points, build_edge))
    )
    return edges.filter((delta_y != 0) & is_finite(delta_y))


def _split_into_slabs(shapes: DataFrame) -> DataFrame:
    """Split shapes into horizontal slabs, each with a bounding box and edges by polygon and ring."""
    edges = materialize(_extract_edges(shapes))
    y_min = F.least("y1", "y2")
    y_max = F.greatest("y1", "y2")
    height = F.col("_height")
    slab_heights = edges.groupBy("id").agg(
        F.greatest(
            F.avg(y_max - y_min) * _EDGES_PER_SLAB, F.lit(_MIN_CELL_DEGREES)
        ).alias("_height")
    )
    slab_indices = F.sequence(F.floor(y_min / height), F.floor(y_max / height))
    slab_keys = ["id", "_height", "_slab"]
    bounds = [
        (F.min if name.endswith("min") else F.max)(name).alias(name)
        for name in BOX_COLUMNS
    ]
    return (
        lookup_join(edges, slab_heights, "id")
        .withColumn("_slab", F.explode(slab_indices))
        .withColumns(
            {
                "lat_min": y_min,
                "lon_min": F.least("x1", "x2"),
                "lat_max": y_max,
                "lon_max": F.greatest("x1", "x2"),
            }
        )
        .groupBy(*slab_keys, "polygon", "ring")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"), *bounds)
        .groupBy(*slab_keys, "polygon")
        .agg(F.collect_list(F.struct("ring", "edges")).alias("rings"), *bounds)
        .groupBy(*slab_keys)
        .agg(F.collect_list("rings").alias("_polygons"), *bounds)
    )


def points_in_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each row of ``points`` to the ``id`` of every GeoJSON ``geometry`` that contains it.

    Uses ray casting: a point is inside a ring if an eastward ray crosses it an odd number of times.
    Only edges in the point's slab can be crossed, so the cost per point is independent of ring length.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def intersects_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        return ((y1 > lat) != (y2 > lat)) & (
            lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)
        )

    def contains_point(ring: Column) -> Column:
        return F.size(F.filter(ring["edges"], intersects_ray)) % 2 == 1

    def only_in_outer_ring(rings: Column) -> Column:
        return F.filter(rings, contains_point)["ring"] == F.array(F.lit(0))

    return (
        BoxIndex(materialize(_split_into_slabs(shapes)))
        .join(points)
        .filter(F.floor(lat / F.col("_height")) == F.col("_slab"))
        .filter(F.exists("_polygons", only_in_outer_ring))
        .select(*points.columns, "id")
    )


def _enclosed_point_indices(
    lat: np.ndarray, lon: np.ndarray, edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the indices of the points inside one shape. Points must be sorted by ``lat``."""
    _, _, x1, y1, x2, y2 = edges
    y_min = np.minimum(y1, y2)
    y_max = np.maximum(y1, y2)
    west = np.minimum(x1, x2).min()
    east = np.maximum(x1, x2).max()
    first, last = np.searchsorted(lat, [y_min.min(), y_max.max()])
    candidates = first + np.flatnonzero(
        (lon[first:last] >= west) & (lon[first:last] <= east)
    )
    lat, lon = lat[candidates], lon[candidates]

    columns = (*edges, np.searchsorted(lat, y_min), np.searchsorted(lat, y_max))
    in_shape = np.zeros(len(candidates), dtype=bool)
    for _, polygon in groupby(
        zip(*(column.tolist() for column in columns)), itemgetter(0)
    ):
        in_polygon = np.zeros_like(in_shape)
        for is_hole, ring in groupby(polygon, itemgetter(1)):
            in_ring = np.zeros_like(in_shape)
            for _, _, x1, y1, x2, y2, start, end in ring:
                if start < end:
                    crossing_lon = x1 + (x2 - x1) * (lat[start:end] - y1) / (y2 - y1)
                    in_ring[start:end] ^= lon[start:end] < crossing_lon
            in_polygon = in_polygon & ~in_ring if is_hole else in_ring
        in_shape |= in_polygon
    return candidates[in_shape]


def _aggregate_tile(
    aggregator: TileAggregator, points: pa.Table, shapes: pa.Table
) -> pa.Table:
    points = points.take(np.argsort(points["lat"].to_numpy()))
    lat = points["lat"].to_numpy()
    lon = points["lon"].to_numpy()
    edges = shapes["_edges"].combine_chunks()
    fields = [field.to_numpy() for field in edges.flatten().flatten()]
    offsets = [0, *edges.value_lengths().to_numpy().cumsum()]
    outlines = (
        [field[start:end] for field in fields] for start, end in pairwise(offsets)
    )
    return aggregator(
        points,
        shapes,
        (_enclosed_point_indices(lat, lon, outline) for outline in outlines),
    )


class ShapeTiles:
    """Aggregates the matches of :func:`points_in_shapes` per tile without materializing them.

    Overlapping shapes produce far more matches than there are input rows, so matches are held
    only within a task, for one shape at a time.
    """

    def __init__(self, points: DataFrame, shapes: DataFrame):
        extent = {
            "lat_min": F.least("y1", "y2"),
            "lon_min": F.least("x1", "x2"),
            "lat_max": F.greatest("y1", "y2"),
            "lon_max": F.greatest("x1", "x2"),
        }
        bounds = [
            (F.min if name.endswith("min") else F.max)(name).alias(name)
            for name in extent
        ]
        materialized_edges = materialize(_extract_edges(shapes))
        edges = materialized_edges.withColumns(extent).filter(is_nonempty_box())
        fine_grid, _, _ = _fit_grid(edges.groupBy("id").agg(*bounds))
        grid = _Grid(
            *(side * _CELLS_PER_SIDE * _SHAPES_PER_TILE_SIDE for side in fine_grid)
        )

        grid_rows = F.sequence(grid.row("lat_min"), grid.row("lat_max"))
        grid_columns = F.sequence(grid.column("lon_min"), grid.column("lon_max"))
        edge_list = F.sort_array(
            F.collect_list(F.struct("polygon", "ring", "x1", "y1", "x2", "y2"))
        )
        strips = edges.withColumn("_row", F.explode(grid_rows)).groupBy("id", "_row")
        self._pieces = materialize(
            strips.agg(edge_list.alias("_edges"), F.count("*").alias("_size"), *bounds)
        ).select(
            "id", "_edges", "_size", "_row", F.explode(grid_columns).alias("_column")
        )
        release(materialized_edges)
        valid_points = points.filter(is_finite(F.col("lat")) & is_finite(F.col("lon")))
        cell_columns = {"_row": grid.row("lat"), "_column": grid.column("lon")}
        self._points = materialize(valid_points.withColumns(cell_columns))

    def summarise(
        self,
        aggregator: TileAggregator,
        schema: str,
        shape_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``aggregator`` to every tile. Each match belongs to exactly one tile.

        ``shape_filter`` selects shapes by ``id`` and attaches its other columns to them.
        """
        spark = self._points.sparkSession
        cell_keys = ["_row", "_column"]
        distribute_package(spark)
        pieces = (
            self._pieces
            if shape_filter is None
            else lookup_join(self._pieces, shape_filter, "id")
        )

        def count_salt_buckets(
            df: DataFrame, row_count: Column, output_col: str
        ) -> DataFrame:
            return df.groupBy(*cell_keys).agg(
                F.ceil(row_count / _ROWS_PER_TILE).alias(output_col)
            )

        point_buckets = count_salt_buckets(self._points, F.count("*"), "_point_share")
        cells = measure(
            point_buckets.join(
                count_salt_buckets(pieces, F.sum("_size"), "_shape_share"), cell_keys
            )
        )
        tile_keys = cells.frame.columns

        def salt_and_group(
            df: DataFrame, salt: Column, salt_col: str, replica_col: str
        ) -> GroupedData:
            """Assign each row to one ``salt_col`` bucket and replicate it across ``replica_col``."""
            return (
                lookup_join(df.withColumn("_ticket", salt), cells, cell_keys)
                .withColumn(salt_col, F.pmod("_ticket", salt_col))
                .withColumn(
                    replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
                )
                .drop("_ticket")
                .repartition(shuffle_partitions(spark), *tile_keys)
                .groupBy(*tile_keys)
            )

        # Salting by file and row index spreads duplicate points and is deterministic on retry.
        point_salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        return (
            salt_and_group(self._points, point_salt, "_point_share", "_shape_share")
            .cogroup(
                salt_and_group(pieces, F.xxhash64("id"), "_shape_share", "_point_share")
            )
            .applyInArrow(
                lambda points, shapes: _aggregate_tile(aggregator, points, shapes),
                schema,
            )
        )
