"""Check that sketches and samples stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from tagatlas.operators.audience import sample_anchor_posts
from tagatlas.operators.sketches import (
    daily_tag_sketches,
    estimate_audience,
    rolling_distinct_tags,
)
from tagatlas.plans import estimates, sql
from tests.awkward import REGIONS
from tests.support import timestamp_at, frame, post, rows, run_sql, write_tables


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_small_audience_estimates_are_exact(spark, awkward):
    exact_sql = f"SELECT tag, count(*), count(DISTINCT author_id) FROM {sql.tagged('posts')} GROUP BY 1"
    assert rows(estimates.approx_tag_audience(spark, awkward)) == rows(
        run_sql(exact_sql, awkward)
    )


def test_large_audience_estimate_is_close_and_ignores_duplicates_and_partitioning(
    spark,
):
    tag_authors_df = spark.range(200_000).select(
        F.lit("#a").alias("tag"), F.col("id").alias("author_id")
    )
    [(_, _, author_count)] = rows(estimate_audience(tag_authors_df.coalesce(1)))
    assert is_near(author_count, 200_000)
    assert rows(
        estimate_audience(tag_authors_df.union(tag_authors_df).repartition(5))
    ) == [("#a", 400_000, author_count)]


def test_weekly_distinct_tags_counts_each_tag_once(spark, awkward):
    daily_tags = defaultdict(set)
    daily_totals = defaultdict(int)
    for abbr, window_start, tag, n in rows(
        run_sql(f"SELECT * FROM {sql.VALID_COUNTS}", awkward)
    ):
        daily_tags[abbr, window_start.date()].add(tag)
        daily_totals[abbr, window_start.date()] += n
    estimated = rows(estimates.approx_weekly_distinct_tags(spark, awkward))
    assert {(abbr, day): n for abbr, day, n, _, _ in estimated} == daily_totals
    for abbr, day, _, daily_estimate, weekly_estimate in estimated:
        weekly_tags = set().union(
            *(daily_tags[abbr, day - timedelta(days=lag)] for lag in range(7))
        )
        assert is_near(daily_estimate, len(daily_tags[abbr, day])) and is_near(
            weekly_estimate, len(weekly_tags)
        )


def test_daily_sketch_size_is_bounded_and_rolling_window_spans_seven_calendar_days(
    spark,
):
    day = F.lit([0, 6, 7])[(F.col("id") % 3).cast("int")]
    counts_df = spark.range(300_000).select(
        F.lit("EL").alias("abbr"),
        F.timestamp_seconds(day * 86_400).alias("window_start"),
        F.col("id").cast("string").alias("tag"),
        F.lit(1).alias("n"),
    )
    sketches_df = daily_tag_sketches(counts_df)
    assert all(
        size < 20_000 for (size,) in rows(sketches_df.select(F.length("sketch")))
    )
    weekly_estimates = [row[-1] for row in rows(rolling_distinct_tags(sketches_df))]
    assert all(map(is_near, weekly_estimates, [100_000, 200_000, 200_000]))


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = Random(8)
    delays = [rng.randrange(10**8) / 10**6 for _ in range(60_000)]
    delays = sorted([-2.0, 10.0, 10.000001, *delays])
    posts = [
        (1, timestamp_at(-delay), timestamp_at(0), 1, None, None, None, None)
        for delay in delays
    ]
    data_dir = write_tables(tmp_path, posts=[*posts, post(2, None, second=300)])
    (_, count, late_count, *quantiles), single_post_window = rows(
        estimates.approx_arrival_delays(spark, data_dir)
    )

    assert (count, late_count) == (len(delays), sum(delay > 10 for delay in delays))
    for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
        low, high = (
            delays[math.ceil((probability + error) * count) - 1]
            for error in (-0.005, 0.005)
        )
        assert low <= estimate <= high
    assert single_post_window == (timestamp_at(300), 1, 0, 0.0, 0.0, 0.0)


def test_sample_has_up_to_twenty_distinct_candidates_per_region(spark, awkward):
    tagged_sql = sql.tagged(sql.assign_regions(sql.ENGLISH_POSTS))
    exact_sql = f"SELECT abbr, list(DISTINCT post_id) FROM {tagged_sql} WHERE tag = '#covid19' GROUP BY 1"
    sampled = rows(estimates.sample_region_examples(spark, awkward))
    for abbr, candidates in rows(run_sql(exact_sql, awkward)):
        region_sample = [
            (post_id, total) for region, post_id, total in sampled if region == abbr
        ]
        assert len(set(region_sample)) == len(region_sample) == min(20, len(candidates))
        assert set(region_sample) <= {
            (post_id, len(candidates)) for post_id in candidates
        }


def test_sample_is_not_biased_towards_early_or_duplicate_posts(spark):
    posts = [post(i, "#covid", (1.0, 1.0), second=i) for i in range(400)]
    regions_df = frame(
        spark, "regions", [(str(n), "", f"R{n}", *REGIONS[0][3:]) for n in range(50)]
    )
    sampled = rows(sample_anchor_posts(frame(spark, "posts", posts), regions_df))
    duplicated_df = frame(spark, "posts", posts[::-1] + posts[:10] * 50)
    assert rows(sample_anchor_posts(duplicated_df, regions_df)) == sampled
    assert 430 < sum(post_id < 200 for _, post_id, _ in sampled) < 570
