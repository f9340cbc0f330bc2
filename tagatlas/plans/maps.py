"""Queries on whole GeoJSON map files."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.functions.geometry import BOX_COLUMNS
from tagatlas.jobs.reports import publish_county_map, scan_map_files
from tagatlas.operators import geography
from tagatlas.operators.cases import METRIC_COLUMNS
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sources.maps import (
    count_features,
    explode_features,
    parse_map_files,
    with_bounds,
)
from tagatlas.sources.tables import DataFolder

_FILES_SQL = rf"""(
    SELECT file_id, if(json_type(body, '$.features') = 'ARRAY', body -> '$.features[*]', NULL) items
    FROM (SELECT file_id, {sql.json_object("mended")} AS body
          FROM (SELECT file_id, regexp_replace(regexp_extract(content, '(?s)\{{.*\}}'),
                    '^((?:[^"]|"(?:[^"\\]|\\.)*")*\}}\s*),(\s*\])', '\1\2') AS mended
                FROM map_files)))"""
_FEATURES_SQL = f"""(
    SELECT file_id, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS feature
    FROM {_FILES_SQL})"""


def feature_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the features of every parseable map file, with or without a JavaScript wrapper."""
    files = DataFolder(spark, data_dir)["map_files"]
    return scan_map_files(files, resolve_output_folder(spark, output)).drop("type")


def feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and feature count of each map file."""
    return count_features(parse_map_files(DataFolder(spark, data_dir)["map_files"]))


FEATURE_COUNT_SQL = f"""
    SELECT file_id, items IS NOT NULL AS readable, len(items) AS features,
        len(list_distinct([json_extract_string(item, '$.id') FOR item IN items])) AS distinct_ids
    FROM {_FILES_SQL}
"""


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map feature's bounding box, used to zoom to the feature."""
    features = explode_features(
        parse_map_files(DataFolder(spark, data_dir)["map_files"])
    )
    return with_bounds(features).select("file_id", "position", *BOX_COLUMNS, "points")


FEATURE_BOUNDS_SQL = f"""
    SELECT file_id, position, min(point[2]) AS lat_min, min(point[1]) AS lon_min,
        max(point[2]) AS lat_max, max(point[1]) AS lon_max, count(*) AS points
    FROM (SELECT file_id, position, unnest(flatten(flatten({sql.polygons("shape")}))) AS point
          FROM (SELECT *, feature -> 'geometry' AS shape FROM {_FEATURES_SQL}))
    GROUP BY ALL
"""


def county_case_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the county-level report with each feature's latest case totals and severity band."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    counties = publish_county_map(data["map_files"], data["case_reports"], output)
    return counties.select("file_id", "position", "feature_id", *METRIC_COLUMNS, "band")


COUNTY_CASE_MAP_SQL = f"""
    SELECT file_id, position, feature_id, confirmed_cases, deaths,
        {sql.severity_band("confirmed_cases")} AS band
    FROM (SELECT *, feature ->> 'id' AS feature_id FROM {_FEATURES_SQL})
    LEFT JOIN (SELECT county_id::VARCHAR AS feature_id, {sql.CASE_AGGREGATES}
               FROM {sql.LATEST_REPORTS} GROUP BY county_id) USING (feature_id)
"""


def county_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and the top non-anchor hashtag for each county in the map files."""
    data = DataFolder(spark, data_dir)
    features = explode_features(parse_map_files(data["map_files"]))
    return geography.county_topics(data["posts"], features)


_COUNTY_SHAPES_SQL = f"""(
    SELECT DISTINCT ON (id) feature ->> 'id' AS id, feature ->> 'geometry' AS geometry
    FROM {_FEATURES_SQL}
    WHERE id IS NOT NULL AND (feature ->> '$.geometry.type') IN ('Polygon', 'MultiPolygon')
    ORDER BY file_id, position)"""
_BUSY_COUNTIES_SQL = sql.area_topics(
    f"""(SELECT *, id AS feature_id
         FROM posts JOIN {sql.points_in_shapes(_COUNTY_SHAPES_SQL)} USING (lat, lon))""",
    "feature_id",
)
COUNTY_TOPICS_SQL = f"""
    SELECT feature_id, coalesce(posts, 0) AS posts, coalesce(anchor_posts, 0) AS anchor_posts,
        lead_tag, lead_n
    FROM (SELECT id AS feature_id FROM {_COUNTY_SHAPES_SQL})
    LEFT JOIN ({_BUSY_COUNTIES_SQL}) USING (feature_id)
"""
