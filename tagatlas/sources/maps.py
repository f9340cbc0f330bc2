"""Readers for GeoJSON map files, either plain or wrapped in JavaScript as ``var name = {...};``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once
from tagatlas.functions.geometry import (
    compute_bounds,
    flatten_polygon_points,
    parse_polygons,
)
from tagatlas.functions.strict_json import json_number, parse_object
from tagatlas.sources.tables import read_table

_FEATURE_SCHEMA = "type STRING, id STRING, properties STRUCT<name STRING, density VARIANT>, geometry STRING"
_OUTER_BRACES_PATTERN = r"(?s)\A[^{]*+(\{.*\})"
# Matches through the next trailing comma before ']', skipping JSON string literals.
_TRAILING_COMMA_PATTERN = r'(?s)\G((?:[^",]++|"(?:[^"\\]++|\\.)*+"|,(?!\s*+\]))*+,)'
_TRAILING_COMMA_PLACEHOLDER = "tagatlas:trailing-comma"


def read_map_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file under ``location`` as one row of ``file_id``, ``file_name`` and ``content``."""
    files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("file_name"),
        F.col("value").alias("content"),
    )


def parse_map_files(files: DataFrame) -> DataFrame:
    """Parse ``content`` into ``features``, an array with one JSON string per feature.

    Only unparseable files retain ``content``. JavaScript allows a trailing comma after the last
    feature, but JSON does not. A placeholder is inserted after each trailing comma in an array, and
    the file is accepted if it has no placeholders or exactly one, at the end of the feature list.
    """
    document = F.col("_document")
    patched = F.col("_filled")
    items = F.col("_items")
    placeholder_json = f'"{_TRAILING_COMMA_PLACEHOLDER}"'
    placeholder_count = (F.octet_length(patched) - F.octet_length(document)) / len(
        placeholder_json
    )
    ends_with_placeholder = (
        F.try_element_at(items, F.lit(-1)) == _TRAILING_COMMA_PLACEHOLDER
    )
    features = F.when(placeholder_count == 0, items).when(
        (placeholder_count == 1) & ends_with_placeholder,
        F.slice(items, 1, F.size(items) - 1),
    )
    patch_expr = F.regexp_replace(
        document, _TRAILING_COMMA_PATTERN, f"$1{placeholder_json}"
    )
    return (
        files.withColumn(
            "_document",
            evaluate_once(F.regexp_extract("content", _OUTER_BRACES_PATTERN, 1)),
        )
        .withColumn(
            "_filled",
            evaluate_once(
                F.when(document.rlike(r",\s*+\]"), patch_expr).otherwise(document)
            ),
        )
        .withColumn(
            "_items",
            evaluate_once(parse_object(patched, "features ARRAY<STRING>")["features"]),
        )
        .select(*files.columns, features.alias("features"))
        .withColumn("content", F.when(F.col("features").isNull(), F.col("content")))
    )


def _get_json_field(json_text: Column, name: str) -> Column:
    return F.from_json(json_text, f"{name} STRING")[name]


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return files with no parseable feature collection, including their content for inspection."""
    return parsed.filter(F.col("features").isNull()).drop("features")


def explode_features(parsed: DataFrame) -> DataFrame:
    """Explode successfully parsed files into one row per feature, keeping geometry as JSON text."""
    exploded = parsed.select(
        "file_id", F.posexplode("features").alias("position", "text")
    )
    feature = F.col("feature")
    return exploded.withColumn(
        "feature", evaluate_once(F.from_json("text", _FEATURE_SCHEMA))
    ).select(
        "file_id",
        "position",
        feature["type"].alias("type"),
        feature["id"].alias("feature_id"),
        feature["properties"]["name"].alias("name"),
        json_number(feature["properties"]["density"]).alias("density"),
        _get_json_field(feature["geometry"], "type").alias("geometry_type"),
        feature["geometry"].alias("geometry"),
    )


def read_features(spark: SparkSession, location: str) -> DataFrame:
    """Read region map features from a GeoJSON file, a JavaScript file or a Parquet table."""
    if not location.endswith((".js", ".json", ".geojson")):
        return read_table(spark, location, "map_features")
    parse_error = F.raise_error(
        F.lit(f"{location} is not a readable feature collection")
    )
    parsed = parse_map_files(read_map_files(spark, location))
    return explode_features(
        parsed.withColumn("features", F.coalesce("features", parse_error))
    ).select(
        F.col("feature_id").alias("id"),
        "type",
        F.struct("name", "density").alias("properties"),
        "geometry",
    )


def count_features(parsed: DataFrame) -> DataFrame:
    """Return each file's parse status, feature count and distinct feature id count."""
    ids = F.array_compact(
        F.transform("features", lambda feature: _get_json_field(feature, "id"))
    )
    return parsed.select(
        "file_id",
        F.col("features").isNotNull().alias("readable"),
        F.array_size("features").cast("long").alias("features"),
        F.array_size(F.array_distinct(ids)).cast("long").alias("distinct_ids"),
    )


def with_bounds(features: DataFrame) -> DataFrame:
    """Filter to features with a non-empty polygon, adding a bounding box and ``points`` count."""
    points = F.col("_points")
    return (
        features.withColumn(
            "_points",
            evaluate_once(flatten_polygon_points(parse_polygons(F.col("geometry")))),
        )
        .filter(F.array_size(points) > 0)
        .select(
            *features.columns,
            *compute_bounds(points),
            F.size(points).cast("long").alias("points"),
        )
    )
