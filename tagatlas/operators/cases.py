"""Operators for cumulative case and death counts, reported per county and day.

Every window runs over rows already aggregated to one per day, so partition size is bounded by the
number of dates, regardless of how many reports a state or county has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import sum_if
from tagatlas.functions.display import SEVERITY_THRESHOLDS, severity_band

METRIC_COLUMNS = ("confirmed_cases", "deaths")


def _sum_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in METRIC_COLUMNS]


def latest_date(reports: DataFrame) -> Column:
    """Return the table's maximum date as a scalar subquery."""
    return reports.agg(F.max("date")).scalar()


def sum_latest_metrics(
    reports: DataFrame, group_col: Column | str = "state"
) -> DataFrame:
    """Sum the metrics on the table's latest date. Missing reports are not forward-filled."""
    return (
        reports.filter(F.col("date") == latest_date(reports))
        .groupBy(group_col)
        .agg(*_sum_metrics())
    )


def compute_state_totals(reports: DataFrame) -> DataFrame:
    """Sum the metrics per state and date."""
    return (
        reports.dropna(subset=["state", "date"])
        .groupBy("state", "date")
        .agg(*_sum_metrics())
    )


def get_non_null_totals(reports: DataFrame) -> DataFrame:
    """Return the case ``total`` per state and date, excluding reports with a null case count."""
    totals = compute_state_totals(reports.dropna(subset=["confirmed_cases"]))
    return totals.select("state", "date", F.col("confirmed_cases").alias("total"))


def compute_new_cases(reports: DataFrame) -> DataFrame:
    """Compute each state's new cases since its previous report, and a 7-calendar-day average."""
    state_window = Window.partitionBy("state").orderBy("_day")
    return (
        get_non_null_totals(reports)
        .withColumn("_day", F.unix_date("date"))
        .withColumn("new_cases", F.col("total") - F.lag("total").over(state_window))
        .withColumn(
            "avg_7d", F.sum("new_cases").over(state_window.rangeBetween(-6, 0)) / 7
        )
        .drop("_day")
    )


def find_severity_periods(
    reports: DataFrame, thresholds: Sequence[int] = SEVERITY_THRESHOLDS
) -> DataFrame:
    """Group each state's consecutive report dates with the same severity band into periods."""
    state_window = Window.partitionBy("state").orderBy("date")
    band_changed = ~F.col("band").eqNullSafe(F.col("band_before"))
    return (
        compute_state_totals(reports)
        .withColumn("band", severity_band(F.col("confirmed_cases"), thresholds))
        .withColumn("band_before", F.lag("band").over(state_window))
        .withColumn(
            "first_date", F.max(F.when(band_changed, F.col("date"))).over(state_window)
        )
        .groupBy("state", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.min("band").alias("band"),
            F.count("*").alias("dates"),
            F.min_by("band_before", "date").alias("previous_band"),
        )
    )


def audit_counties(reports: DataFrame) -> DataFrame:
    """Compute data quality metrics per county.

    Covers invalid rows; duplicate, conflicting and missing dates; case decreases; and staleness.
    """
    day = F.col("day")
    cases = F.col("confirmed_cases")
    # Group a county's invalid rows under a null day, which is excluded from the date checks.
    valid_day = F.when(cases.isNotNull(), F.col("date")).alias("day")
    daily_stats = reports.groupBy("county_id", valid_day).agg(
        F.count("*").alias("rows"),
        F.min(cases).alias("low"),
        F.max(cases).alias("high"),
    )
    is_valid = day.isNotNull()
    county_window = Window.partitionBy("county_id").orderBy(day)
    missing_count = F.datediff(F.max(day), F.min(day)) + 1 - F.count(day)
    return (
        daily_stats.withColumn(
            "fell",
            F.col("high") < F.lag(F.when(is_valid, F.col("high"))).over(county_window),
        )
        .groupBy("county_id")
        .agg(
            sum_if(~is_valid, F.col("rows")).alias("unusable_rows"),
            F.count_if(is_valid & (F.col("rows") > 1)).alias("repeated_dates"),
            F.count_if(is_valid & (F.col("low") != F.col("high"))).alias(
                "conflicting_dates"
            ),
            F.coalesce(missing_count, F.lit(0)).alias("missing_dates"),
            F.count_if("fell").alias("falls"),
            F.max(day).alias("last_day"),
        )
        .withColumn("days_behind", F.datediff(latest_date(reports), "last_day"))
        .drop("last_day")
    )


def repair_series(reports: DataFrame) -> DataFrame:
    """Build a non-decreasing daily case series per county, from its first report to its last.

    A later, lower report corrects the earlier ones, and gaps are filled by linear interpolation,
    rounded down. ``status`` records whether a value was 'kept', 'lowered' or 'filled'.
    """
    desc_window = Window.partitionBy("county_id").orderBy(F.desc("date"))
    day_offset = F.col("step")
    gap_days = F.col("days")
    running_min = F.col("low")
    # Decimals keep the product exact for any count, and the increase is never negative.
    increase = (
        F.coalesce(F.lag(running_min).over(desc_window), running_min).cast(
            "decimal(20)"
        )
        - running_min
    )
    repaired = running_min + F.call_function(
        "div", F.col("rise") * day_offset, gap_days
    )
    status = (
        F.when(day_offset > 0, "filled")
        .when(running_min < F.col("reported"), "lowered")
        .otherwise("kept")
    )
    return (
        reports.dropna(subset=["date", "confirmed_cases"])
        .groupBy("county_id", "date")
        .agg(F.max("confirmed_cases").alias("reported"))
        .withColumn("low", F.min("reported").over(desc_window))
        .withColumn(
            "days",
            F.coalesce(F.datediff(F.lag("date").over(desc_window), "date"), F.lit(1)),
        )
        .withColumn("rise", increase)
        .withColumn("step", F.explode(F.sequence(F.lit(0), gap_days - 1)))
        .select(
            "county_id",
            F.date_add("date", day_offset).alias("date"),
            F.when(day_offset == 0, F.col("reported")).alias("reported"),
            repaired.alias("repaired"),
            status.alias("status"),
        )
    )


def get_latest_county_reports(reports: DataFrame) -> DataFrame:
    """Return each county's latest complete report (batch or streaming); higher counts win ties."""
    latest_report = F.max(F.struct("date", *METRIC_COLUMNS, "state")).alias("report")
    complete = reports.dropna(subset=["state", "date", "confirmed_cases"])
    return (
        complete.groupBy("county_id").agg(latest_report).select("county_id", "report.*")
    )


def sum_counties(latest_reports: DataFrame) -> DataFrame:
    """Aggregate one report per county into state totals, with the range of report dates."""
    return latest_reports.groupBy("state").agg(
        F.count("*").alias("counties"),
        *_sum_metrics(),
        F.min("date").alias("oldest_date"),
        F.max("date").alias("newest_date"),
    )
