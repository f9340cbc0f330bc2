"""Regional trend queries computed directly from posts and text lines."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.functions.times import MINUTE
from tagatlas.operators import audience, trends
from tagatlas.operators.subscriptions import (
    filter_by_language,
    region_index,
    regional_tags,
)
from tagatlas.operators.tags import explode_tags
from tagatlas.plans import sql
from tagatlas.sources.tables import DataFolder

_REGIONAL_POST_TAGS_SQL = f"""(
    SELECT DISTINCT abbr, post_id, ts, author_id, lang, tag
    FROM {sql.tagged(sql.assign_regions("posts"))})"""


def regional_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's subtopics: the hashtags ranked 2 to 11 by count."""
    data = DataFolder(spark, data_dir)
    tags = regional_tags(data["posts"], region_index(data["regions"]))
    return trends.subtopics(trends.count_tags(tags, ["abbr"]))


REGIONAL_SUBTOPICS_SQL = f"""
    SELECT abbr, {sql.rank("abbr")}, tag, n
    FROM (SELECT abbr, tag, count(*) AS n
          FROM {sql.tagged(sql.assign_regions(sql.ENGLISH_POSTS))} GROUP BY ALL)
    QUALIFY rank BETWEEN 2 AND 11
"""


def rising_tags(
    spark: SparkSession, data_dir: str, period: int = 5 * MINUTE
) -> DataFrame:
    """Return each region's top hashtags by period-over-period increase in count."""
    tags = explode_tags(DataFolder(spark, data_dir)["text_lines"], "value")
    return trends.rising_tags(tags, "received_at", period)


RISING_TAGS_SQL = f"""
    WITH counts AS (
        SELECT abbr, {sql.period_start("received_at", 300)} AS period_start, tag, count(*) AS n
        FROM {sql.LINE_TAGS} GROUP BY ALL),
    compared AS (
        SELECT c.*, coalesce(p.n, 0) AS previous_n
        FROM counts c LEFT JOIN counts p ON p.abbr = c.abbr AND p.tag = c.tag
            AND p.period_start + INTERVAL 5 MINUTE = c.period_start)
    SELECT abbr, period_start, {sql.rank("abbr, period_start", "n - previous_n DESC, tag")},
        tag, n, previous_n
    FROM compared WHERE n > previous_n QUALIFY rank <= 5
"""


def anchor_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top hashtags by co-occurrence with the anchor tag in the same post."""
    data = DataFolder(spark, data_dir)
    return audience.rank_anchor_cooccurrences(data["posts"], data["regions"])


ANCHOR_COMPANIONS_SQL = f"""
    WITH uses AS (
        SELECT *, bool_or(tag = '#covid19') OVER (PARTITION BY post_id) AS anchored
        FROM {_REGIONAL_POST_TAGS_SQL})
    SELECT abbr, {sql.rank("abbr", "together DESC, tag")}, tag, together, posts,
        together / posts AS share
    FROM (SELECT abbr, tag, count(*) FILTER (anchored) AS together, count(*) AS posts
          FROM uses WHERE tag <> '#covid19' GROUP BY ALL)
    WHERE together > 0 QUALIFY rank <= 10
"""


def tag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each widespread hashtag's first-seen time per region and lag from its first use."""
    data = DataFolder(spark, data_dir)
    return audience.compute_tag_spread(data["posts"], data["regions"])


TAG_SPREAD_SQL = f"""
    SELECT tag, abbr,
        (row_number() OVER (PARTITION BY tag ORDER BY first_us, abbr))::INT AS arrival,
        make_timestamp(first_us) AS first_ts,
        (first_us - min(first_us) OVER (PARTITION BY tag)) / 1e6 AS lag_seconds, posts
    FROM (SELECT tag, abbr, min(epoch_us(ts)) AS first_us, count(*) AS posts
          FROM {_REGIONAL_POST_TAGS_SQL} GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY tag) >= 5
"""


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's hashtags by distinct authors so that one account cannot skew trends."""
    data = DataFolder(spark, data_dir)
    return audience.tag_reach(filter_by_language(data["posts"]), data["regions"])


TAG_REACH_SQL = f"""
    WITH by_author AS (
        SELECT abbr, tag, author_id, count(*) AS n
        FROM {_REGIONAL_POST_TAGS_SQL} WHERE lang = 'en' GROUP BY ALL)
    SELECT abbr, {sql.rank("abbr", "authors DESC, tag")}, tag, authors, posts, top_author_posts
    FROM (SELECT abbr, tag, count(*) AS authors, sum(n)::BIGINT AS posts, max(n) AS top_author_posts
          FROM by_author GROUP BY ALL)
    QUALIFY rank <= 11
"""
