"""Short-term forecasts of hashtag counts and case totals, backtested on the most recent data."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once, sum_if
from tagatlas.functions.tags import DEFAULT_RULES, TagRules, tags_of
from tagatlas.functions.times import MINUTE
from tagatlas.scratch import materialize, materialize_with_metrics


def fit_lad_regression(
    examples: DataFrame,
    label_col: str,
    initial_coefficients: Mapping[str, float],
    max_iterations: int = 5,
) -> Column:
    """Fit a least absolute deviations (LAD) regression and return the prediction column.

    The keys of ``initial_coefficients`` are the feature columns. A few bursts or restated totals
    would dominate a squared error, so this uses iteratively reweighted least squares (IRLS). Each
    iteration is one aggregation that returns a few sums. If there are no examples, the initial
    coefficients are kept.
    """
    features = [F.col(name).cast("double") for name in initial_coefficients]
    coefficients = np.array(list(initial_coefficients.values()), dtype=float)

    def predict() -> Column:
        return sum(
            feature * float(c)
            for feature, c in zip(features, coefficients, strict=True)
        )

    for _ in range(max_iterations):
        residual = F.col("_error")
        weight = 1 / F.greatest(F.abs(residual), F.lit(0.5))
        moments = [
            F.sum(weight * x * y) for x in features for y in [*features, residual]
        ]
        sums = (
            examples.withColumn("_error", F.col(label_col) - predict())
            .agg(*moments)
            .first()
        )
        if sums[0] is None:
            break
        normal_equations = np.array(sums).reshape(len(features), -1)
        step = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
        )[0]
        # Round for reproducibility: the last digits depend on task completion order.
        coefficients = (coefficients + step).round(6)
    return predict()


def forecast_tag_counts(
    posts: DataFrame,
    test_minutes: int = 10,
    lookback_minutes: int = 10,
    min_count: int = 5,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each active tag's count per minute over the last ``test_minutes``.

    Each prediction uses the preceding ``lookback_minutes``, and a tag is active if it occurs at
    least ``min_count`` times in that window. The model is trained on earlier minutes.
    """
    minute = F.col("minute")
    lag = F.col("ago")
    tag_count = F.col("count")
    received_minute = F.floor(F.unix_seconds("received_at") / MINUTE)
    first_minute, last_minute = map(
        F.lit, posts.agg(F.min(received_minute), F.max(received_minute)).first()
    )
    tags = evaluate_once(
        F.array_remove(tags_of(F.col("text"), rules), rules.anchor)
    ).alias("tags")
    counts = (
        posts.select("post_id", received_minute.alias("minute"), tags)
        .filter(F.array_size("tags") > 0)
        .distinct()
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag", minute)
        .count()
        .withColumn("overall", F.sum(tag_count).over(Window.partitionBy("tag")))
        .filter(F.col("overall") >= min_count)
    )
    lag_ranges = {
        "actual": (0, 0),
        "previous": (1, 1),
        "recent": (2, 3),
        "older": (4, lookback_minutes),
    }
    lookback_count = F.col("previous") + F.col("recent") + F.col("older")
    # Keep only the part of the previous minute's deviation from the mean that exceeds Poisson noise.
    deviation = F.col("previous") - lookback_count / lookback_minutes
    noise = 2 * F.sqrt(lookback_count / lookback_minutes)
    change_features = {"surge": deviation - noise, "slump": -deviation - noise / 2}
    examples = materialize(
        counts.withColumn(
            "ago", F.explode(F.sequence(F.lit(0), F.lit(lookback_minutes)))
        )
        .groupBy("tag", (minute + lag).alias("minute"))
        .agg(
            *(
                sum_if(lag.between(*bounds), tag_count).alias(name)
                for name, bounds in lag_ranges.items()
            )
        )
        .filter(lookback_count >= min_count)
        .withColumns(
            {
                name: F.greatest(change, F.lit(0.0))
                for name, change in change_features.items()
            }
        )
    )
    training = examples.filter(
        minute.between(first_minute + lookback_minutes, last_minute - test_minutes)
    )
    mean_coefficients = dict.fromkeys(
        ("previous", "recent", "older"), 1 / lookback_minutes
    )
    raw_prediction = fit_lad_regression(
        training, "actual", mean_coefficients | dict.fromkeys(change_features, 0.0)
    )
    predicted = F.greatest(raw_prediction, F.lit(0.0))
    return examples.filter(
        minute.between(last_minute - test_minutes + 1, last_minute)
    ).select(
        "tag",
        F.timestamp_seconds(minute * MINUTE).alias("minute_start"),
        "previous",
        "actual",
        predicted.alias("predicted"),
    )


def _build_forecast_origins(daily_totals: DataFrame, horizon: int) -> DataFrame:
    """Add point-in-time features and the next ``horizon`` days' ``outcomes`` to each report.

    ``pace`` and ``long_pace`` are rolling medians of the daily increase. ``blip`` is the report's
    deviation from the median of its own total and those extrapolated from the previous two reports.
    This makes both trend and level robust to a single restated total.
    """
    county_window = Window.partitionBy("county_id").orderBy("day")
    cases, day = F.col("cases"), F.col("day")
    daily_increase = (cases - F.lag(cases).over(county_window)) / (
        day - F.lag(day).over(county_window)
    )
    outcome = F.struct(day.alias("target"), cases.alias("actual"))

    def estimate_trend(window_days: int) -> Column:
        return F.greatest(
            F.percentile("rise", 0.5).over(
                county_window.rangeBetween(1 - window_days, 0)
            ),
            F.lit(0),
        )

    def extrapolate_from_lag(lag: int) -> Column:
        elapsed = day - F.lag(day, lag).over(county_window)
        return F.coalesce(
            F.lag(cases, lag).over(county_window) + F.col("pace") * elapsed, cases
        )

    return (
        daily_totals.withColumn("rise", daily_increase)
        .withColumns(
            {"pace": estimate_trend(horizon), "long_pace": estimate_trend(2 * horizon)}
        )
        .withColumn(
            "blip",
            cases
            - F.sort_array(
                F.array(cases, extrapolate_from_lag(1), extrapolate_from_lag(2))
            )[1],
        )
        .withColumn(
            "outcomes",
            F.collect_list(outcome).over(county_window.rangeBetween(1, horizon)),
        )
        .withColumn("is_last", F.lead(day).over(county_window).isNull())
    )


def _with_projections(origins: DataFrame, horizon: int) -> DataFrame:
    """Add the projected increase by day ``target`` if the recent trends hold or keep diverging."""
    days_ahead = F.col("target") - F.col("day")
    curvature = (
        (F.col("pace") - F.col("long_pace"))
        * days_ahead
        * F.least(days_ahead, F.lit(horizon))
    )
    return origins.withColumns(
        {
            "short": F.col("pace") * days_ahead,
            "long": F.col("long_pace") * days_ahead,
            "bend": curvature,
        }
    )


def forecast_county_cases(reports: DataFrame, horizon: int = 7) -> DataFrame:
    """Predict each county's case total for the last ``horizon`` reported days from earlier data.

    A single model, pooled across counties, learns from earlier weeks how recent trends persist.
    """
    daily_totals, metrics = materialize_with_metrics(
        reports.dropna(subset=["date", "confirmed_cases"])
        .groupBy("county_id", F.unix_date("date").alias("day"))
        .agg(F.max("confirmed_cases").alias("cases")),
        last=F.max("day"),
    )
    last_day = F.lit(metrics["last"]).cast("int")
    origins = materialize(
        _build_forecast_origins(
            daily_totals.filter(F.col("day") <= last_day - horizon), horizon
        )
    )
    training = _with_projections(origins.select("*", F.inline("outcomes")), horizon)
    increase = fit_lad_regression(
        training.withColumn("increase", F.col("actual") - F.col("cases")),
        "increase",
        {"short": 1.0, "long": 0.0, "bend": 0.0, "blip": 0.0},
    )
    test_days = F.explode(F.sequence(last_day - horizon + 1, last_day)).alias("target")
    predicted = F.greatest(F.col("cases") + increase, F.lit(0.0))
    return (
        _with_projections(origins.filter("is_last").select("*", test_days), horizon)
        .join(
            daily_totals.toDF("county_id", "target", "actual"),
            ["county_id", "target"],
            "left",
        )
        .select(
            "county_id",
            F.date_from_unix_date("target").alias("date"),
            F.col("cases").alias("last_known"),
            "actual",
            predicted.alias("predicted"),
        )
    )
