"""Readers for JSON count files in per-region staging directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.common import is_blank, evaluate_once
from tagatlas.functions.strict_json import (
    is_json_absent,
    json_integer,
    json_string,
    parse_object,
)

_LINE_SCHEMA = "hashtags VARIANT, count VARIANT"


def read_staging_folders(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of ``<location>/<abbr>/part-*.json`` as ``abbr, file_name, value``."""
    region_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    abbr = F.url_decode(F.replace(region_dir, F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(f"{location.rstrip('/')}/*/part-*.json")
    return lines.select(abbr.alias("abbr"), "_metadata.file_name", "value")


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines of data files, adding ``tag``, ``n`` and the validity flag ``good``.

    Temporary and checksum files are skipped. A line is valid if it is a single JSON object whose
    ``hashtags`` is a string and whose ``count`` is an integer; either may be absent.
    """
    file_name = F.col("file_name")
    body = F.col("body")
    is_data = (
        file_name.startswith("part-")
        & file_name.endswith(".json")
        & ~is_blank(F.col("value"))
    )
    tag = json_string(body["hashtags"])
    n = json_integer(body["count"])
    is_valid = (
        body.isNotNull()
        & (is_json_absent(body["hashtags"]) | tag.isNotNull())
        & (is_json_absent(body["count"]) | n.isNotNull())
    )
    return (
        lines.filter(is_data)
        .withColumn("body", evaluate_once(parse_object(F.col("value"), _LINE_SCHEMA)))
        .select(*lines.columns, tag.alias("tag"), n.alias("n"), is_valid.alias("good"))
    )
