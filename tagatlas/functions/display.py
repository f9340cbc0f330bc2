"""Formatting of metrics and names for the map, detail pages and exports."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case totals above which the map uses the next colour band.
SEVERITY_THRESHOLDS = (100, 500, 2000, 5000, 15000, 50000, 100000)
NO_DATA = "No Data"


def severity_band(
    cases: Column, thresholds: Sequence[int] = SEVERITY_THRESHOLDS
) -> Column:
    """Return the number of thresholds that ``cases`` strictly exceeds, or 0 if it is null."""
    return sum(
        (F.when(cases > threshold, 1).otherwise(0) for threshold in thresholds),
        F.lit(0),
    )


def band_label(band: Column, thresholds: Sequence[int] = SEVERITY_THRESHOLDS) -> Column:
    """Return the legend label for a band, from '0–100' to '100000+'."""
    edges = (0, *thresholds)
    labels = [f"{low}–{high}" for low, high in pairwise(edges)] + [f"{edges[-1]}+"]
    return F.get(F.lit(labels), band)


def format_metric(metric: Column) -> Column:
    """Format a metric as a decimal string, with a placeholder for null."""
    return F.coalesce(metric.cast("string"), F.lit(NO_DATA))


def region_slug(name: Column) -> Column:
    """Convert a name to a URL slug by lowercasing it and replacing each space with a hyphen."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("-"))


def format_ranked_topics(topics: Column, limit: int = 5) -> Column:
    """Format the first ``limit`` topics as '1. #a 2. #b'."""
    numbered = F.transform(
        F.slice(topics, 1, limit),
        lambda topic, index: F.concat_ws(". ", index + 1, topic["tag"]),
    )
    return F.array_join(numbered, " ")


def format_topic_counts(topics: Column) -> Column:
    """Format an array of topics as '#a=12 #b=7'."""
    entries = F.transform(
        topics, lambda topic: F.concat_ws("=", topic["tag"], topic["n"])
    )
    return F.array_join(entries, " ")


def format_csv_line(*fields: Column | str) -> Column:
    """Join the fields with commas, without quoting or escaping."""
    return F.concat_ws(",", *fields)
