"""GeoJSON report sinks: newline-delimited features, or a single document for the map page."""

import posixpath
import re
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.files import StorageDirectory, escape_glob
from tagatlas.functions.common import is_finite, evaluate_once
from tagatlas.functions.strict_json import parse_object
from tagatlas.scratch import new_scratch_folder
from tagatlas.sinks.table import Table

_COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
_COLLECTION_SUFFIX = "]}"
_REPORT_FEATURE_SCHEMA = """
    type STRING, id STRING, geometry STRING,
    properties STRUCT<name STRING, density DOUBLE, topics MAP<STRING, BIGINT>,
                      confirmed_cases BIGINT, deaths BIGINT, tweets_id ARRAY<STRING>,
                      total_n BIGINT, newest_window TIMESTAMP>
"""


def _to_feature_property(name: str) -> Column:
    """Convert a report column to its GeoJSON property representation."""
    value = F.col(name)
    if name == "topics":
        return F.map_from_entries(value)
    if name == "tweets_id":
        # Post ids exceed 2^53, so a browser would lose precision if they were written as numbers.
        return value.cast("array<string>")
    if name == "density":
        return F.when(is_finite(value), value)
    return value


def feature_lines(report: DataFrame) -> DataFrame:
    """Serialize each row as a single-line GeoJSON feature, returning ``id`` and ``value``.

    All columns except ``type``, ``id`` and ``geometry`` become properties, with nulls omitted.
    Parseable geometries are copied as text to preserve their coordinates exactly.
    """
    property_names = [
        name for name in report.columns if name not in ("type", "id", "geometry")
    ]
    feature = F.struct(
        F.coalesce("type", F.lit("Feature")).alias("type"),
        "id",
        F.struct(
            *(_to_feature_property(name).alias(name) for name in property_names)
        ).alias("properties"),
    )
    feature_json = F.to_json(feature, {"ignoreNullFields": "true"})
    is_parseable = parse_object(F.col("geometry"), "type STRING").isNotNull()
    geometry = F.when(
        is_parseable, F.regexp_replace("geometry", r"[\r\n]", " ")
    ).otherwise("null")
    line = F.concat(
        F.left(feature_json, F.length(feature_json) - 1),
        F.lit(',"geometry":'),
        geometry,
        F.lit("}"),
    )
    return report.select("id", line.alias("value"))


def write_feature_lines(report: DataFrame, location: str) -> DataFrame:
    """Write a report as newline-delimited GeoJSON and read back the committed lines."""
    table = Table(report.sparkSession, location, format="text")
    table.replace(feature_lines(report))
    return table.read()


class ReportDocument:
    """A single-file FeatureCollection, optionally wrapped as ``var <variable> = ...;``.

    Tasks write the features in parallel. The part files are concatenated next to ``path``, and the
    result atomically replaces the previous report, so a web server can serve the path directly.
    """

    def __init__(self, spark: SparkSession, path: str, variable: str | None = None):
        if variable and not re.fullmatch(r"[A-Za-z_$][\w$]*", variable):
            raise ValueError(f"{variable!r} is not a script variable name")
        self.spark = spark
        self.path = path
        self._opening = (
            f"var {variable} = {_COLLECTION_PREFIX}\n"
            if variable
            else f"{_COLLECTION_PREFIX}\n"
        )
        self._closing = (
            f"{_COLLECTION_SUFFIX};\n" if variable else f"{_COLLECTION_SUFFIX}\n"
        )

    @classmethod
    def under(
        cls, spark: SparkSession, output_dir: str, variable: str | None = None
    ) -> Self:
        """Return the ``report.json`` in ``output_dir``, or ``report.js`` if ``variable`` is set."""
        return cls(
            spark, f"{output_dir}/report.{'js' if variable else 'json'}", variable
        )

    def publish(self, report: DataFrame) -> None:
        """Atomically replace the document, leaving the previous one intact on failure."""
        staging_dir = StorageDirectory(
            self.spark, new_scratch_folder(self.spark, "report")
        )
        lines = (
            feature_lines(report).orderBy("id").select(F.concat(F.lit(","), "value"))
        )
        parent_dir, file_name = posixpath.split(self.path)
        try:
            lines.write.text(staging_dir.location)
            files = [
                staging_dir / part
                for part in staging_dir.names("")
                if staging_dir.size(part)
            ]
            # Every feature is prefixed with a comma, so skip the first byte of the first file.
            body = [(file, int(index == 0)) for index, file in enumerate(files)]
            parts = [self._opening.encode(), *body, self._closing.encode()]
            StorageDirectory(self.spark, parent_dir or ".").replace(file_name, parts)
        finally:
            staging_dir.remove("")

    def read(self) -> DataFrame:
        """Read the published document's features back into report columns."""
        text = F.ltrim("value", F.lit(","))
        lines = self.spark.read.text(escape_glob(self.path))
        lines = lines.filter(text.startswith("{") & text.endswith("}"))
        topics = F.map_entries("topics").cast("array<struct<tag: string, n: bigint>>")
        return (
            lines.select(
                evaluate_once(F.from_json(text, _REPORT_FEATURE_SCHEMA)).alias(
                    "feature"
                )
            )
            .select(
                "feature.id", "feature.type", "feature.properties.*", "feature.geometry"
            )
            .withColumn("topics", topics)
        )
