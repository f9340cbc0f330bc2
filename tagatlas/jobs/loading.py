"""Jobs that load staged JSON counts, overwriting each region atomically."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import or_zero
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.scratch import cached
from tagatlas.sinks.table import Table
from tagatlas.sources.staging import parse_staged_lines


class LoadResult(NamedTuple):
    """The regions overwritten by a load, as a table of ``abbr`` and as partition values."""

    regions: Measured
    partitions: list[str]


def with_window_start(
    lines: DataFrame, counts: Table, window: str | None = None
) -> DataFrame:
    """Add ``window_start`` to staged lines, which have no timestamp of their own.

    Uses ``window`` if given, falling back to the latest window in ``counts``, then the Unix epoch.
    """
    requested_window = F.lit(window).cast("timestamp")
    epoch = F.timestamp_seconds(F.lit(0))
    latest_window = counts.read().agg(F.max("window_start")).scalar()
    return lines.withColumn(
        "window_start", F.coalesce(requested_window, latest_window, epoch)
    )


def load_lines(lines: DataFrame, counts: Table, quarantine: Table) -> LoadResult:
    """Overwrite each region in ``counts`` whose staged data lines are all valid.

    ``lines`` has columns ``abbr, window_start, file_name, value``. A region with an invalid line
    keeps its existing counts, and the line is written to ``quarantine``. The load is idempotent.
    """
    is_valid = F.col("good")
    invalid_text = F.when(~is_valid, F.col("value"))
    with cached(parse_staged_lines(lines).withColumn("value", invalid_text)) as parsed:
        quarantine.replace(parsed.filter(~is_valid).select(lines.columns))
        region_validity = parsed.groupBy("abbr").agg(
            F.bool_and(is_valid).alias("replaced")
        )
        valid_regions = measure(region_validity.filter("replaced"))
        rows = lookup_join(parsed, valid_regions, "abbr", "left_semi").select(
            "abbr", "window_start", "tag", "n"
        )
        return LoadResult(valid_regions, counts.replace_partitions(rows))


def drain_staging(
    lines: DataFrame, staging: Table, counts: Table, quarantine: Table
) -> LoadResult:
    """Load a staging table's ``lines``, then drop the loaded regions' staging partitions."""
    result = load_lines(lines, counts, quarantine)
    staging.drop_partitions(result.partitions)
    return result


def summarize_load(counts: Table, result: LoadResult) -> DataFrame:
    """Return row counts and totals per region and tag, and whether the load ``replaced`` them."""
    totals = (
        counts.read()
        .filter(F.col("tag").isNotNull())
        .groupBy("abbr", "tag")
        .agg(F.count("*").alias("row_count"), F.sum("n").alias("n"))
    )
    return lookup_join(totals, result.regions, "abbr", "left").select(
        "abbr",
        "tag",
        "row_count",
        or_zero("n"),
        F.col("replaced").isNotNull().alias("replaced"),
    )
