"""Queries that compare the stored counts across days, weeks and regions."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import history, profiles
from tagatlas.operators.stored import region_totals
from tagatlas.plans import sql
from tagatlas.sources.tables import DataFolder

_DAILY_COUNTS_SQL = f"""(
    SELECT abbr, {sql.utc_day("window_start")} AS day, tag, sum(n)::BIGINT AS n
    FROM {sql.VALID_COUNTS} GROUP BY ALL)"""


def daily_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily lead topic with the latest case total as of that day."""
    data = DataFolder(spark, data_dir)
    return history.daily_reports(data["stored_counts"], data["case_reports"])


DAILY_REPORT_HISTORY_SQL = f"""
    WITH leads AS (
        SELECT abbr, day, list(tag ORDER BY n DESC, tag)[2] AS lead_tag,
            list(n ORDER BY n DESC)[2] AS lead_n
        FROM {_DAILY_COUNTS_SQL} GROUP BY abbr, day)
    SELECT leads.*, date AS case_date, total AS confirmed_cases
    FROM leads ASOF LEFT JOIN {sql.STATE_TOTALS} ON state = abbr AND day >= date
"""


def subtopic_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's subtopic rankings between the last two weeks."""
    return history.rank_changes(DataFolder(spark, data_dir)["stored_counts"])


SUBTOPIC_RANK_CHANGES_SQL = f"""
    WITH aged AS (SELECT *, (max(day) OVER () - day) // 7 AS weeks_ago FROM {_DAILY_COUNTS_SQL}),
    topics AS (
        SELECT *, {sql.rank("abbr, weeks_ago")}
        FROM (SELECT abbr, weeks_ago, tag, sum(n) AS n FROM aged GROUP BY ALL)
        QUALIFY rank BETWEEN 2 AND 11)
    SELECT abbr, tag, p.rank AS previous_rank, c.rank AS current_rank,
        CASE WHEN p.rank IS NULL THEN 'entered' WHEN c.rank IS NULL THEN 'left'
             WHEN c.rank < p.rank THEN 'up' WHEN c.rank > p.rank THEN 'down' ELSE 'same' END
        AS change
    FROM (SELECT * FROM topics WHERE weeks_ago = 1) p
    FULL JOIN (SELECT * FROM topics WHERE weeks_ago = 0) c USING (abbr, tag)
"""


def snapshot_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each region's latest window covers its all-time counts and subtopics."""
    return history.snapshot_coverage(DataFolder(spark, data_dir)["stored_counts"])


SNAPSHOT_FIDELITY_SQL = f"""
    WITH sums AS (
        SELECT abbr, tag, sum(n) AS total, sum(n) FILTER (is_last) AS in_last
        FROM (SELECT *, window_start = max(window_start) OVER (PARTITION BY abbr) AS is_last
              FROM {sql.VALID_COUNTS})
        GROUP BY abbr, tag),
    lists AS (
        SELECT abbr, sum(total)::BIGINT AS n, sum(in_last)::BIGINT AS snapshot_n,
            list(tag ORDER BY total DESC, tag)[2:11] AS overall,
            (list(tag ORDER BY in_last DESC, tag) FILTER (in_last > 0))[2:11] AS shown
        FROM sums GROUP BY abbr)
    SELECT abbr, n, snapshot_n, len(overall) AS subtopics,
        len(list_intersect(overall, shown)) AS retained, len(shown) - retained AS spurious
    FROM lists
"""


def tag_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each region's anchor tag counts with its new cases zero to seven days later."""
    data = DataFolder(spark, data_dir)
    return history.lagged_correlation(
        data["stored_counts"], data["case_reports"], data["regions"]
    )


TAG_CASE_CORRELATION_SQL = f"""
    WITH totals AS {sql.STATE_TOTALS},
    paired AS (
        SELECT abbr, today.date - day AS lag_days, x, today.total - before.total AS y
        FROM (SELECT abbr, day, sum(if(tag = '#covid19', n, 0)) AS x
              FROM {_DAILY_COUNTS_SQL} GROUP BY ALL)
        JOIN totals today ON today.state = abbr
        JOIN totals before ON before.state = abbr AND before.date = today.date - 1)
    SELECT abbr, lag_days::INT AS lag_days, count(x) AS pairs,
        if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
           round(corr(x, y), 9), NULL) AS correlation
    FROM (SELECT abbr, unnest(range(8)) AS lag_days FROM regions)
    LEFT JOIN paired USING (abbr, lag_days)
    GROUP BY abbr, lag_days
"""


def distinctive_region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hashtags most overrepresented in each region relative to national usage."""
    return profiles.distinctive_tags(
        region_totals(DataFolder(spark, data_dir)["stored_counts"])
    )


DISTINCTIVE_REGION_TAGS_SQL = f"""
    SELECT abbr, {sql.rank("abbr", "n * overall - product DESC, tag")}, tag, n,
        product / overall AS expected
    FROM (SELECT *, sum(n) OVER () AS overall,
              sum(n) OVER (PARTITION BY abbr) * sum(n) OVER (PARTITION BY tag) AS product
          FROM {sql.REGION_TOTALS})
    WHERE n * overall > product QUALIFY rank <= 10
"""


def region_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between regional hashtag profiles."""
    totals = region_totals(DataFolder(spark, data_dir)["stored_counts"])
    return profiles.profile_similarity(profiles.normalize_profiles(totals))


REGION_SIMILARITY_SQL = f"""
    WITH profiles AS (
        SELECT abbr, tag, n::DOUBLE AS n, sqrt(sum(n ^ 2) OVER (PARTITION BY abbr)) AS norm
        FROM {sql.REGION_TOTALS} WHERE tag <> '#covid19')
    SELECT a.abbr AS abbr_a, b.abbr AS abbr_b, count(*) AS shared_tags,
        sum(a.n * b.n) / any_value(a.norm * b.norm) AS cosine
    FROM profiles a JOIN profiles b ON a.tag = b.tag AND a.abbr < b.abbr
    GROUP BY a.abbr, b.abbr
"""
