"""Daily and weekly report history, and correlation between tag counts and cases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import or_zero, sum_if
from tagatlas.functions.tags import ANCHOR_TAG
from tagatlas.functions.times import utc_day
from tagatlas.operators.cases import get_non_null_totals
from tagatlas.operators.stored import filter_valid_counts
from tagatlas.operators.trends import (
    SKIPPED_RANKS,
    latest_window,
    subtopics,
    sum_counts,
    top_tags,
)
from tagatlas.scratch import materialize

_MIN_CORRELATION_PAIRS = 3


def daily_reports(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the lead topic and as-of case total for each region and day with counts."""
    daily_counts = sum_counts(
        filter_valid_counts(counts), ["abbr", utc_day("window_start").alias("day")]
    )
    is_lead = F.col("rank") > SKIPPED_RANKS
    lead_topics = (
        top_tags(daily_counts, ["abbr", "day"], SKIPPED_RANKS + 1)
        .groupBy("abbr", "day")
        .agg(
            *(
                F.max(F.when(is_lead, F.col(name))).alias(f"lead_{name}")
                for name in ("tag", "n")
            )
        )
    )
    case_record = F.struct(
        F.col("date").alias("case_date"), F.col("total").alias("confirmed_cases")
    )
    case_totals = get_non_null_totals(reports).select(
        F.col("state").alias("abbr"),
        F.col("date").alias("day"),
        case_record.alias("figure"),
    )
    # As-of join: union the topic and case rows, then forward-fill the latest case total.
    latest_case_record = F.max("figure").over(Window.partitionBy("abbr").orderBy("day"))
    return (
        lead_topics.unionByName(case_totals, allowMissingColumns=True)
        .withColumn("known", latest_case_record)
        .filter(F.col("figure").isNull())
        .select("abbr", "day", "lead_tag", "lead_n", "known.*")
    )


def rank_changes(counts: DataFrame, days: int = 7) -> DataFrame:
    """Compare each region's subtopic ranks in the last ``days`` days with the previous period."""
    counts = filter_valid_counts(counts)
    last_day = counts.agg(utc_day(F.max("window_start"))).scalar()
    age_days = F.datediff(last_day, utc_day("window_start"))
    recent_counts = counts.filter(age_days < 2 * days).withColumn(
        "is_current", age_days < days
    )
    group_keys = ["abbr", "is_current"]
    previous_rank = F.col("previous_rank")
    current_rank = F.col("current_rank")
    change = (
        F.when(previous_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        subtopics(sum_counts(recent_counts, group_keys), group_keys)
        .groupBy("abbr", "tag")
        .agg(
            F.max(F.when(~F.col("is_current"), F.col("rank"))).alias("previous_rank"),
            F.max(F.when(F.col("is_current"), F.col("rank"))).alias("current_rank"),
        )
        .withColumn("change", change)
    )


def snapshot_coverage(counts: DataFrame) -> DataFrame:
    """Compare the tag volume and subtopics of each region's latest window with its full history."""
    counts = filter_valid_counts(counts)
    is_last = F.col("is_last")
    totals = sum_counts(counts).withColumn("is_last", F.lit(False))
    snapshot = (
        latest_window(counts).drop("window_start").withColumn("is_last", F.lit(True))
    )
    combined = materialize(totals.unionByName(snapshot))
    volumes = combined.groupBy("abbr").agg(
        sum_if(~is_last, F.col("n")).alias("n"),
        sum_if(is_last, F.col("n")).alias("snapshot_n"),
    )
    subtopic_overlap = (
        subtopics(combined, ["abbr", "is_last"])
        .groupBy("abbr", "tag")
        .agg(F.bool_or(~is_last).alias("real"), F.bool_or(is_last).alias("shown"))
        .groupBy("abbr")
        .agg(
            F.count_if("real").alias("subtopics"),
            F.count_if(F.col("real") & F.col("shown")).alias("retained"),
            F.count_if(~F.col("real")).alias("spurious"),
        )
    )
    return volumes.join(subtopic_overlap, "abbr", "left").fillna(0)


def lagged_correlation(
    counts: DataFrame,
    reports: DataFrame,
    regions: DataFrame,
    tag: str = ANCHOR_TAG,
    max_lag: int = 7,
) -> DataFrame:
    """Correlate a tag's daily count with new cases ``lag_days`` later, per region and lag."""
    lag_days = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    daily_counts = (
        filter_valid_counts(counts)
        .groupBy("abbr", utc_day("window_start").alias("day"))
        .agg(sum_if(F.col("tag") == tag, F.col("n")).alias("x"))
        .select("*", lag_days)
        .withColumn("date", F.date_add("day", "lag_days"))
    )
    previous_day_window = (
        Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    )
    daily_increase = (F.col("total") - F.max("total").over(previous_day_window)).alias(
        "y"
    )
    new_cases = get_non_null_totals(reports).select(
        F.col("state").alias("abbr"), "date", daily_increase
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    is_defined = (F.count("*") >= _MIN_CORRELATION_PAIRS) & has_variance
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations = (
        daily_counts.join(new_cases.dropna(), ["abbr", "date"])
        .groupBy("abbr", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            F.when(is_defined, F.round(pearson, 9)).alias("correlation"),
        )
    )
    return (
        regions.select("abbr", lag_days)
        .join(correlations, ["abbr", "lag_days"], "left")
        .select("abbr", "lag_days", or_zero("pairs"), "correlation")
    )
