"""Spatial queries at a finer resolution than the regions' bounding boxes."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import geography
from tagatlas.operators.spatial import points_in_shapes
from tagatlas.operators.subscriptions import filter_by_language
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import count_tags, top_tags
from tagatlas.plans import sql
from tagatlas.sources.tables import DataFolder

_ON_GLOBE_SQL = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
_POINTS_IN_SHAPES_SQL = sql.points_in_shapes("map_features")


def polygon_region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map feature's top hashtags, matching posts by polygon instead of bounding box."""
    data = DataFolder(spark, data_dir)
    matched_posts = points_in_shapes(
        filter_by_language(data["posts"]), data["map_features"]
    )
    return top_tags(count_tags(explode_tags(matched_posts), ["id"]), ["id"])


POLYGON_REGION_TRENDS_SQL = f"""
    SELECT id, {sql.rank("id")}, tag, n
    FROM (SELECT id, tag, count(*) AS n
          FROM {sql.tagged(sql.ENGLISH_POSTS)} JOIN {_POINTS_IN_SHAPES_SQL} USING (lat, lon)
          GROUP BY ALL)
    QUALIFY rank <= 11
"""


def box_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each region's bounding box for false negatives, false positives and overlaps."""
    data = DataFolder(spark, data_dir)
    return geography.audit_boxes(data["posts"], data["regions"], data["map_features"])


BOX_COVERAGE_AUDIT_SQL = f"""
    WITH boxed AS (
        SELECT region_id AS id, post_id, count(*) OVER (PARTITION BY post_id) AS boxes
        FROM {sql.assign_regions(sql.DISTINCT_POSTS)}),
    shaped AS (
        SELECT id, post_id FROM {sql.DISTINCT_POSTS} JOIN {_POINTS_IN_SHAPES_SQL} USING (lat, lon))
    SELECT abbr, (SELECT count(*) FROM boxed WHERE id = r.region_id) AS in_box,
        (SELECT count(*) FROM shaped WHERE id = r.region_id) AS in_shape,
        (SELECT count(*) FROM boxed NATURAL JOIN shaped WHERE id = r.region_id) AS in_both,
        (SELECT count(*) FROM boxed WHERE id = r.region_id AND boxes > 1) AS shared,
        (SELECT count(*) FROM regions o WHERE o.region_id <> r.region_id
            AND greatest(o.lat_min, r.lat_min) <= least(o.lat_max, r.lat_max)
            AND greatest(o.lon_min, r.lon_min) <= least(o.lon_max, r.lon_max)) AS overlapping_boxes
    FROM regions r
"""


def grid_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post volume, anchor post count and top non-anchor tag per half-degree grid cell."""
    return geography.grid_topics(DataFolder(spark, data_dir)["posts"])


GRID_TOPICS_SQL = sql.area_topics(
    f"""(SELECT *, floor(2 * lat)::INT AS cell_y, floor(2 * lon)::INT AS cell_x
         FROM posts WHERE {_ON_GLOBE_SQL})""",
    "cell_y, cell_x",
)


def dense_post_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high post density to suggest subscription bounding boxes."""
    return geography.dense_areas(DataFolder(spark, data_dir)["posts"])


DENSE_POST_AREAS_SQL = f"""
    WITH RECURSIVE dense AS (
        SELECT *, row_number() OVER (ORDER BY y, x) AS cell
        FROM (SELECT floor(8 * lat)::INT AS y, floor(8 * lon)::INT AS x, count(*) AS n
              FROM {sql.DISTINCT_POSTS} WHERE {_ON_GLOBE_SQL} GROUP BY y, x
              QUALIFY n >= 2 AND n * 20000 >= sum(n) OVER ())),
    touching AS (
        SELECT a.cell, b.cell AS other FROM dense a JOIN dense b
        ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1),
    reach AS (
        SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING min(other) = cell
        UNION SELECT origin, other FROM reach JOIN touching USING (cell) WHERE other > origin)
    SELECT arg_min(y, cell) AS cell_y, arg_min(x, cell) AS cell_x, count(*) AS cells,
        sum(n)::BIGINT AS posts, min(y) / 8 AS lat_min, min(x) / 8 AS lon_min,
        (max(y) + 1) / 8 AS lat_max, (max(x) + 1) / 8 AS lon_max
    FROM dense JOIN (SELECT cell, min(origin) AS area FROM reach GROUP BY cell) USING (cell)
    GROUP BY area
"""
