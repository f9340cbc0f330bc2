"""Hashtag extraction and normalization queries."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import reposts, tags, trends
from tagatlas.plans import sql
from tagatlas.sources.tables import DataFolder


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's hashtags with their raw token, normalized tag and token position."""
    posts = DataFolder(spark, data_dir)["posts"]
    return tags.clean_tokens(tags.tokenize(posts.select("post_id", "text")))


EXTRACT_TAGS_SQL = f"""
    SELECT post_id, position::INT AS position, token, {sql.tag_of_token()} AS tag
    FROM (SELECT post_id, unnest(words) AS token, generate_subscripts(words, 1) - 1 AS position
          FROM (SELECT post_id, list_filter({sql.split("text")}, lambda word: word <> '') AS words
                FROM posts))
    WHERE tag IS NOT NULL
"""


def token_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens by region and cleaning outcome (kept, or the rule that rejected them)."""
    return tags.count_cleaning_outcomes(
        DataFolder(spark, data_dir)["text_lines"], ["abbr"], "value"
    )


TOKEN_VERDICTS_SQL = f"""
    SELECT abbr,
        CASE WHEN token NOT LIKE '#%' THEN 'not_hashtag'
             WHEN token LIKE '%…%' THEN 'truncated'
             WHEN token LIKE '%@%' THEN 'mention'
             WHEN lower(token) LIKE '%rt' THEN 'rt_suffix'
             WHEN token = '#' THEN 'too_short'
             WHEN lower(token) IN ('#breaking', '#watch') THEN 'stop_list'
             ELSE 'kept' END AS verdict,
        count(*) AS tokens, count(DISTINCT token) AS distinct_tokens
    FROM (SELECT abbr, unnest({sql.split("value")}) AS token FROM text_lines)
    WHERE token <> '' GROUP BY ALL
"""


def compare_cleaning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags whose counts differ across the three cleaning variants."""
    return tags.compare_variants(DataFolder(spark, data_dir)["text_lines"], "value")


COMPARE_CLEANING_VARIANTS_SQL = f"""
    SELECT tag, count(*) FILTER (variant = 'stream') AS n_stream,
        count(*) FILTER (variant = 'fused') AS n_fused,
        count(*) FILTER (variant = 'unfused') AS n_unfused
    FROM (SELECT tag, 'stream' AS variant FROM {sql.LINE_TAGS}
          UNION ALL SELECT tag, 'fused' FROM {sql.tagged("text_lines", "value", "fused")}
          UNION ALL SELECT tag, 'unfused' FROM {sql.tagged("text_lines", "value", "unfused")})
    GROUP BY tag HAVING n_stream <> n_fused OR n_stream <> n_unfused
"""


def sorted_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all hashtags in the text lines and number the rows by ascending count."""
    lines = DataFolder(spark, data_dir)["text_lines"]
    return trends.sort_counts(trends.count_tags(tags.explode_tags(lines, "value")))


SORTED_TAG_COUNTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY n, tag) AS position, n, tag
    FROM (SELECT tag, count(*) AS n FROM {sql.LINE_TAGS} GROUP BY tag)
"""


def folded_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags case-insensitively, labelling each with its most frequent spelling."""
    posts = DataFolder(spark, data_dir)["posts"]
    return tags.merge_case_variants(trends.count_tags(tags.explode_tags(posts)))


FOLDED_TAG_COUNTS_SQL = f"""
    SELECT lower(tag) AS folded_tag, sum(uses)::BIGINT AS n, count(*) AS spellings,
        first(tag ORDER BY uses DESC, tag) AS display_tag
    FROM (SELECT tag, count(*) AS uses FROM {sql.tagged("posts")} GROUP BY tag)
    GROUP BY folded_tag
"""


def trace_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each repost to its original and recover hashtags lost to truncation."""
    return reposts.trace_reposts(DataFolder(spark, data_dir)["posts"])


TRACE_REPOSTS_SQL = f"""
    WITH texts AS (
        SELECT DISTINCT post_id, received_at, text,
            regexp_replace(text, '^RT @[A-Za-z0-9_]+: ', '') AS body FROM posts),
    traced AS (
        SELECT r.post_id, r.body LIKE '%…' AS cut,
            first(o.post_id ORDER BY o.received_at, o.post_id) AS original_id
        FROM (SELECT * FROM texts WHERE body <> text) r
        LEFT JOIN (SELECT * FROM texts WHERE body = text) o ON o.received_at <= r.received_at
            AND (o.text = r.body OR r.body LIKE '_%…' AND starts_with(o.text, left(r.body, -1)))
        GROUP BY ALL),
    recovered AS (
        SELECT t.post_id, string_agg(o.tag, ' ' ORDER BY o.tag) AS recovered_tags
        FROM traced t JOIN {sql.POST_TAGS} o ON o.post_id = original_id
        ANTI JOIN {sql.POST_TAGS} r ON r.post_id = t.post_id AND r.tag = o.tag
        GROUP BY ALL)
    SELECT * FROM traced LEFT JOIN recovered USING (post_id)
"""
