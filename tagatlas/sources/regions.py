"""I/O for the manually maintained list of regions and their bounding boxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.geometry import BOX_COLUMNS, is_valid_box
from tagatlas.sources.tables import read_table

# Columns of the headerless CSV, in order. The id is a string because it is zero-padded.
_CSV_COLUMNS = {
    "name": "STRING",
    "abbr": "STRING",
    "lat_min": "DOUBLE",
    "lon_min": "DOUBLE",
    "lat_max": "DOUBLE",
    "lon_max": "DOUBLE",
    "region_id": "STRING",
}
# Standard CSV quoting, with no trimming, newline normalization or string-to-null conversion.
_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "nullValue": "\0",
}


def read_region_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a headerless seven-column region CSV; ``box_ok`` is false for invalid bounding boxes."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CSV_COLUMNS.items()
    )
    regions = (
        spark.read.schema(schema).options(**_CSV_OPTIONS).csv(location).dropna(thresh=2)
    )
    box_ok = is_valid_box().eqNullSafe(True).alias("box_ok")
    # CRLF line endings leave a trailing carriage return in the last column.
    region_id = F.rtrim("region_id", F.lit("\r")).alias("region_id")
    return regions.select(region_id, "name", "abbr", *BOX_COLUMNS, box_ok)


def write_region_csv(regions: DataFrame, location: str) -> None:
    """Write regions to a new directory in the format expected by :func:`read_region_csv`."""
    regions.select(*_CSV_COLUMNS).write.options(**_CSV_OPTIONS).csv(location)


def read_regions(spark: SparkSession, location: str) -> DataFrame:
    """Read regions from a ``.csv`` path or a Parquet table."""
    if location.rstrip("/").endswith(".csv"):
        return read_region_csv(spark, location).drop("box_ok")
    return read_table(spark, location, "regions")
