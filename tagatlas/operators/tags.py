"""Hashtag extraction from text, and reports on the effect of the cleaning rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once, sum_if
from tagatlas.functions.tags import (
    DEFAULT_RULES,
    RULE_VARIANTS,
    TagRules,
    clean_tag,
    extract_hashtag_tokens,
    is_valid_tag,
    tags_of,
    tokens,
    verdict,
)


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column with one row per non-empty ``token`` and its 0-based ``position``."""
    indexed_tokens = F.posexplode(tokens(F.col(text_col))).alias("position", "token")
    return df.select("*", indexed_tokens).drop(text_col)


def clean_tokens(df: DataFrame, rules: TagRules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows whose ``token`` is a valid hashtag, and add its cleaned ``tag``."""
    token = F.col("token")
    return df.filter(is_valid_tag(token, rules)).withColumn(
        "tag", clean_tag(token, rules)
    )


def explode_tags(
    df: DataFrame, text_col: str = "text", rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Replace the text column with one row per ``tag`` occurrence. Supports batch and streaming."""
    candidates = df.withColumn(
        "token", F.explode(extract_hashtag_tokens(F.col(text_col)))
    )
    return clean_tokens(candidates, rules).drop(text_col, "token")


def post_tag_sets(
    posts: DataFrame, *extra_cols: str, rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``post_id``, ``extra_cols`` and the sorted ``tags`` of each distinct tagged post.

    Posts are deduplicated after tag extraction to avoid shuffling the text.
    """
    tags = F.sort_array(F.array_distinct(tags_of(F.col("text"), rules)))
    tagged = posts.select("post_id", *extra_cols, evaluate_once(tags).alias("tags"))
    return tagged.filter(F.array_size("tags") > 0).distinct()


def count_cleaning_outcomes(
    df: DataFrame,
    by: Sequence[str],
    text_col: str = "text",
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the total and distinct tokens per group and cleaning outcome."""
    counts = tokenize(df.select(*by, text_col), text_col).groupBy(*by, "token").count()
    return counts.groupBy(*by, verdict(F.col("token"), rules).alias("verdict")).agg(
        F.sum("count").alias("tokens"), F.count("*").alias("distinct_tokens")
    )


def compare_variants(
    df: DataFrame,
    text_col: str = "text",
    variants: Mapping[str, TagRules] = RULE_VARIANTS,
) -> DataFrame:
    """Return the tags whose counts differ by variant, with one ``n_<variant>`` column per variant.

    The text is read once; the variants are applied to the much smaller table of distinct tokens.
    """
    token = F.col("token")
    candidates = df.select(
        F.explode(extract_hashtag_tokens(F.col(text_col))).alias("token")
    )
    variant_tags = [
        F.when(is_valid_tag(token, rules), clean_tag(token, rules))
        for rules in variants.values()
    ]
    count_cols = [f"n_{name}" for name in variants]
    aggregations = [
        sum_if(F.col("variant") == index, F.col("count")).alias(name)
        for index, name in enumerate(count_cols)
    ]
    return (
        candidates.groupBy(token)
        .count()
        .select("count", F.posexplode(F.array(*variant_tags)).alias("variant", "tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(*aggregations)
        .filter(F.least(*count_cols) != F.greatest(*count_cols))
    )


def merge_case_variants(counts: DataFrame) -> DataFrame:
    """Merge ``tag`` counts case-insensitively, using the most frequent spelling for display."""
    top_spelling = F.min(F.struct(-F.col("n"), "tag"))["tag"]
    return counts.groupBy(F.lower("tag").alias("folded_tag")).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("spellings"),
        top_spelling.alias("display_tag"),
    )
