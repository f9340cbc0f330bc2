"""Jobs that build the map report and publish it as GeoJSON."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.operators.report import (
    PLAIN_SEARCH,
    ExampleSearch,
    build_report,
    county_report,
    topics_with_examples,
)
from tagatlas.operators.stored import region_totals
from tagatlas.scratch import materialize
from tagatlas.sinks.geojson import ReportDocument, write_feature_lines
from tagatlas.sinks.table import Table
from tagatlas.sources.maps import (
    explode_features,
    parse_map_files,
    read_features,
    unreadable_files,
)
from tagatlas.sources.regions import read_regions
from tagatlas.sources.tables import DataFolder, read_table


@dataclass(frozen=True)
class MapInputs:
    """Input paths for the map features, region list and case reports."""

    features: str
    regions: str
    case_reports: str

    @classmethod
    def of(cls, data: DataFolder) -> Self:
        """Resolve the input paths from their default table names in a data folder."""
        return cls(
            data.path("map_features"), data.path("regions"), data.path("case_reports")
        )

    def report(self, topics: DataFrame) -> DataFrame:
        """Build the report for the given topics, re-reading the inputs on each call."""
        spark = topics.sparkSession
        return build_report(
            read_features(spark, self.features),
            read_regions(spark, self.regions),
            topics,
            read_table(spark, self.case_reports, "case_reports"),
        )


def publish_report(
    inputs: MapInputs,
    counts_path: str,
    posts_path: str,
    sink: ReportDocument,
    search: ExampleSearch = PLAIN_SEARCH,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Build and publish the report from the counts and posts tables, then read it back."""
    totals = region_totals(read_table(sink.spark, counts_path, "stored_counts"))
    topics = topics_with_examples(
        totals, read_table(sink.spark, posts_path, "posts"), search, rules
    )
    sink.publish(inputs.report(topics))
    return sink.read()


def export_features(
    report: DataFrame, output_dir: str, variable: str | None = None
) -> DataFrame:
    """Export a report as GeoJSON ``lines`` and as a single document, then read the lines back."""
    report = materialize(report)
    ReportDocument.under(report.sparkSession, output_dir, variable).publish(report)
    property_keys = F.json_object_keys(F.get_json_object("value", "$.properties"))
    return write_feature_lines(report, f"{output_dir}/lines").select(
        F.get_json_object("value", "$.id").alias("id"),
        F.col("value").alias("feature"),
        F.size(property_keys).alias("property_count"),
    )


def scan_map_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Extract features from map files, quarantining unparseable files in ``unreadable``."""
    parsed = materialize(parse_map_files(files))
    Table(files.sparkSession, f"{output_dir}/unreadable").replace(
        unreadable_files(parsed)
    )
    return explode_features(parsed)


def publish_county_map(
    files: DataFrame, case_reports: DataFrame, output_dir: str
) -> DataFrame:
    """Enrich county features with case metrics and write them as GeoJSON lines to ``features``."""
    counties = materialize(
        county_report(scan_map_files(files, output_dir), case_reports)
    )
    features = counties.withColumnRenamed("feature_id", "id").drop("geometry_type")
    write_feature_lines(features, f"{output_dir}/features")
    return counties
