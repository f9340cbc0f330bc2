"""Spatial aggregation of posts by region bounding box, polygon and grid cell."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once, or_zero, sum_if
from tagatlas.functions.geometry import has_valid_coordinates
from tagatlas.functions.tags import DEFAULT_RULES, TagRules, tags_of
from tagatlas.operators.components import connected_components
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.operators.spatial import ShapeTiles, points_in_shapes
from tagatlas.operators.subscriptions import region_index
from tagatlas.scratch import materialize, materialize_with_metrics
from tagatlas.tasks import expand_ranges

# Number of top tags emitted per tile and shape in the first pass. Does not affect the result.
_FIRST_TAGS = 8


def assign_regions(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per post and containing region; unmatched posts get a null ``abbr``.

    ``boxes`` is the number of matching regions. The posts are not shuffled.
    """
    annotated = region_index(regions, "region_id").annotate(posts, "_regions")
    box_count = F.size("_regions").alias("boxes")
    return annotated.select(*posts.columns, F.inline_outer("_regions"), box_count)


def post_points(posts: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``lon`` of each distinct post where both are non-null."""
    geotagged = posts.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return geotagged.select("post_id", "lat", "lon").distinct().drop("post_id")


def audit_boxes(posts: DataFrame, regions: DataFrame, features: DataFrame) -> DataFrame:
    """Count each region's distinct posts in its box, its shape, both, and overlapping boxes."""
    index = region_index(regions, "region_id")
    annotated = index.annotate(materialize(post_points(posts)), "regions").withColumn(
        "regions", F.col("regions.region_id")
    )
    box_counts = (
        annotated.withColumn("region_id", F.explode("regions"))
        .groupBy("region_id")
        .agg(
            F.count("*").alias("in_box"),
            F.count_if(F.size("regions") > 1).alias("shared"),
        )
    )
    shape_counts = (
        points_in_shapes(annotated, features)
        .groupBy(F.col("id").alias("region_id"))
        .agg(
            F.count("*").alias("in_shape"),
            F.count_if(F.array_contains("regions", F.col("id"))).alias("in_both"),
        )
    )
    overlap_counts = (
        index.overlaps()
        .filter(F.col("region_id") != F.col("other.region_id"))
        .groupBy("region_id")
        .agg(F.count("*").alias("overlapping_boxes"))
    )
    audit = regions
    for counts in (box_counts, shape_counts, overlap_counts):
        audit = audit.join(counts, "region_id", "left")
    metric_cols = ("in_box", "in_shape", "in_both", "shared", "overlapping_boxes")
    return audit.select("abbr", *map(or_zero, metric_cols))


def _grid_cell(cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col(coordinate) * cells_per_degree).cast("int").alias(name)
        for coordinate, name in (("lat", "cell_y"), ("lon", "cell_x"))
    ]


def grid_topics(
    posts: DataFrame, cells_per_degree: int = 2, rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`area_topics` for every grid cell that has posts."""
    cell_posts = posts.filter(has_valid_coordinates()).select(
        *_grid_cell(cells_per_degree), "text"
    )
    return area_topics(cell_posts, ["cell_y", "cell_x"], rules)


def _aggregate_tile_topics(
    posts: pa.Table, shapes: pa.Table, members: Iterator[np.ndarray]
) -> pa.Table:
    """Compute the post count, anchor post count and top tags for each shape in one tile.

    ``leaders`` lists, by descending count, the tags within the shape's ``slack`` of the maximum
    count, or the top ``_FIRST_TAGS`` tags if no slack is given.
    """
    tags = posts["tags"].combine_chunks()
    has_anchor = posts["anchored"].to_numpy()
    vocabulary = tags.flatten().unique().sort()
    codes = pc.index_in(tags.flatten(), vocabulary).to_numpy()
    sizes = tags.value_lengths().to_numpy()
    offsets = sizes.cumsum() - sizes
    slacks = shapes["slack"].to_pylist() if "slack" in shapes.column_names else None

    totals = np.zeros((3, len(shapes)), dtype=np.int64)
    top_tags = [np.zeros((2, 0), dtype=np.int64)]
    for shape_index, post_indices in enumerate(members):
        tag_codes = codes[expand_ranges(offsets[post_indices], sizes[post_indices])]
        tag_codes, counts = np.unique(tag_codes, return_counts=True)
        limit = (
            np.sum(counts >= counts.max(initial=0) - slacks[shape_index])
            if slacks
            else _FIRST_TAGS
        )
        top_indices = np.argsort(-counts, kind="stable")[:limit]
        totals[:, shape_index] = (
            len(post_indices),
            np.count_nonzero(has_anchor[post_indices]),
            len(top_indices),
        )
        top_tags.append([tag_codes[top_indices], counts[top_indices]])
    tag_codes, counts = np.hstack(top_tags)
    tag_structs = pa.StructArray.from_arrays(
        [vocabulary.take(tag_codes), counts], ["tag", "n"]
    )
    return pa.table(
        {
            "id": shapes["id"],
            "posts": totals[0],
            "anchor_posts": totals[1],
            "leaders": pa.ListArray.from_arrays([0, *totals[2].cumsum()], tag_structs),
        }
    )


def _merge_tile_aggregates(tile_aggregates: DataFrame) -> DataFrame:
    """Return each shape's totals, top candidate tag and ``slack`` (its gap to the upper bound)."""
    is_first_row = F.coalesce("index", F.lit(0)) == 0
    return (
        tile_aggregates.select(
            "*", F.posexplode_outer("leaders").alias("index", "leader")
        )
        .groupBy("id", "leader.tag")
        .agg(
            F.sum("leader.n").alias("n"),
            sum_if(is_first_row, F.col("posts")).alias("posts"),
            sum_if(is_first_row, F.col("anchor_posts")).alias("anchor_posts"),
            sum_if(is_first_row, F.col("leader.n")).alias("most"),
        )
        .transform(_aggregate_with_top_tag, ["id"], "posts", "anchor_posts", "most")
        .withColumn("slack", F.coalesce(F.col("most") - F.col("lead_n"), F.lit(0)))
        .drop("most")
    )


def shape_topics(
    posts: DataFrame, shapes: DataFrame, rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`area_topics` by ``id`` for every GeoJSON ``geometry`` that contains posts.

    In the first pass, each tile emits a shape's top few tags. The sum of the per-tile maximum
    counts is an upper bound for any tag, so a shape whose top tag reaches it is resolved. If that
    tag falls short by some slack, any tag at least as frequent is within that slack of the maximum
    in every tile, and a second pass emits all such tags. This gives the exact top tag without
    shuffling the long tail of tags.
    """
    tags = F.coalesce(tags_of(F.col("text"), rules), F.array())
    tagged = posts.select("lat", "lon", evaluate_once(tags).alias("tags")).withColumns(
        {
            "anchored": F.array_contains("tags", rules.anchor),
            "tags": F.array_remove("tags", rules.anchor),
        }
    )
    tiles = ShapeTiles(tagged, shapes)
    totals_schema = f"id {shapes.schema['id'].dataType.simpleString()}, posts long, anchor_posts long"
    schema = f"{totals_schema}, leaders array<struct<tag: string, n: long>>"
    first_pass = materialize(
        _merge_tile_aggregates(tiles.summarise(_aggregate_tile_topics, schema)).filter(
            F.col("posts") > 0
        )
    )
    unresolved = first_pass.filter(F.col("slack") > 0).select("id", "slack")
    second_pass = _merge_tile_aggregates(
        tiles.summarise(_aggregate_tile_topics, schema, unresolved)
    )
    return first_pass.filter(F.col("slack") == 0).unionByName(second_pass).drop("slack")


def county_topics(
    posts: DataFrame, features: DataFrame, rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`area_topics` for every ``feature_id`` with a shape, using its first shape."""
    polygons = features.dropna(subset=["feature_id"]).filter(
        F.col("geometry_type").endswith("Polygon")
    )
    deduplicated = top_n_per_group(polygons, ["feature_id"], ["file_id", "position"], 1)
    shapes = materialize(
        deduplicated.select(F.col("feature_id").alias("id"), "geometry")
    )
    topics = shape_topics(posts, shapes, rules)
    counties = (
        shapes.select("id")
        .join(topics, "id", "left")
        .fillna(0, ["posts", "anchor_posts"])
    )
    return counties.withColumnRenamed("id", "feature_id")


def _aggregate_with_top_tag(
    counts: DataFrame, area: Sequence[str], *totals: str
) -> DataFrame:
    """Aggregate per-tag rows by area, summing ``totals`` and picking the top ``tag`` by ``n``."""
    candidate = F.struct(
        -F.col("n"), F.col("tag").alias("lead_tag"), F.col("n").alias("lead_n")
    )
    top_tag = F.min(F.when(F.col("tag").isNotNull(), candidate)).alias("lead")
    aggregated = counts.groupBy(*area).agg(
        *(F.sum(name).alias(name) for name in totals), top_tag
    )
    return aggregated.select(*area, *totals, "lead.lead_tag", "lead.lead_n")


def area_topics(
    posts: DataFrame, area: Sequence[str], rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Return each area's post count, anchor post count and most frequent non-anchor tag."""
    tagged = posts.select(
        *area, evaluate_once(tags_of(F.col("text"), rules)).alias("tags")
    )
    occurrences = tagged.withColumn(
        "anchored", F.array_contains("tags", rules.anchor)
    ).select(
        "*",
        F.posexplode_outer(F.array_remove("tags", rules.anchor)).alias("index", "tag"),
    )
    # Count each post only on its first exploded row, so one pass yields both post and tag counts.
    is_first_row = F.coalesce("index", F.lit(0)) == 0
    return (
        occurrences.groupBy(*area, "tag")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_first_row).alias("posts"),
            F.count_if(is_first_row & F.col("anchored")).alias("anchor_posts"),
        )
        .transform(_aggregate_with_top_tag, area, "posts", "anchor_posts")
    )


def dense_areas(
    posts: DataFrame,
    cells_per_degree: int = 8,
    min_posts: int = 2,
    one_post_in: int = 20_000,
) -> DataFrame:
    """Cluster adjacent dense grid cells into areas.

    A cell is dense if it has at least ``min_posts`` posts and ``1 / one_post_in`` of all posts.
    """
    cells, metrics = materialize_with_metrics(
        posts.filter(has_valid_coordinates())
        .groupBy(*_grid_cell(cells_per_degree))
        .agg(F.count_distinct("post_id").alias("posts")),
        posts=F.sum("posts"),
    )
    threshold = max(min_posts, math.ceil((metrics["posts"] or 0) / one_post_in))
    y, x = F.col("cell_y"), F.col("cell_x")

    def offset_cell(dy: int, dx: int) -> Column:
        return F.struct((y + dy).alias("cell_y"), (x + dx).alias("cell_x"))

    dense_cells = cells.filter(F.col("posts") >= threshold).withColumn(
        "node", offset_cell(0, 0)
    )
    forward_neighbours = F.array(
        offset_cell(0, 1), offset_cell(1, -1), offset_cell(1, 0), offset_cell(1, 1)
    )
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(forward_neighbours).alias("b")
    ).join(dense_cells.select(F.col("node").alias("b")), "b")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("area"))
        .agg(
            F.min("node").alias("first"),
            F.count("*").alias("cells"),
            F.sum("posts").alias("posts"),
            (F.min(y) / cells_per_degree).alias("lat_min"),
            (F.min(x) / cells_per_degree).alias("lon_min"),
            ((F.max(y) + 1) / cells_per_degree).alias("lat_max"),
            ((F.max(x) + 1) / cells_per_degree).alias("lon_max"),
        )
        .select("first.*", "*")
        .drop("area", "first")
    )
