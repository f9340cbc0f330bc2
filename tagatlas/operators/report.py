"""The map report: subtopics, case totals and example posts for every map feature.

Counts, reports and posts are each aggregated to one row per region before joining to the features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once
from tagatlas.functions.display import (
    band_label,
    severity_band,
    format_ranked_topics,
    format_topic_counts,
)
from tagatlas.functions.tags import DEFAULT_RULES, TagRules, tags_of
from tagatlas.operators.cases import METRIC_COLUMNS, sum_latest_metrics
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import subtopics


@dataclass(frozen=True)
class ExampleSearch:
    """Example post options: the limit per lead topic, and whether the anchor tag is required."""

    limit: int = 10
    anchored: bool = False


PLAIN_SEARCH = ExampleSearch()
ANCHORED_SEARCH = ExampleSearch(limit=20, anchored=True)


def _collect_by_rank(
    ranked: DataFrame, by: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    """Collect each group's items into an array in rank order; groups must already be limited."""
    items = F.sort_array(F.collect_list(F.struct("rank", item.alias("item"))))["item"]
    return ranked.groupBy(*by).agg(items.alias(output_col))


def region_topics(totals: DataFrame) -> DataFrame:
    """Return a ranked ``topics`` array of tag and count for each ``abbr`` with subtopics."""
    return _collect_by_rank(subtopics(totals), ["abbr"], F.struct("tag", "n"), "topics")


def example_candidates(
    posts: DataFrame,
    recency_col: str = "ts",
    anchored: bool = False,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Explode posts into ``folded_tag, post_id, recency`` rows, with tags lowercased."""
    posts = posts.select("post_id", F.col(recency_col).alias("recency"), "text")
    if anchored:
        post_tags = (
            posts.withColumn("tags", evaluate_once(tags_of(F.col("text"), rules)))
            .filter(F.array_contains("tags", rules.anchor))
            .withColumn("tag", F.explode("tags"))
        )
    else:
        post_tags = explode_tags(posts, rules=rules)
    return post_tags.select(
        evaluate_once(F.lower("tag")).alias("folded_tag"), "post_id", "recency"
    )


def latest_examples(candidates: DataFrame, limit: int) -> DataFrame:
    """Return the latest distinct posts for each tag, with their ``rank``."""
    deduplicated = candidates.groupBy("folded_tag", "post_id").agg(
        F.max("recency").alias("recency")
    )
    return top_n_per_group(
        deduplicated, ["folded_tag"], [F.desc("recency"), F.desc("post_id")], limit
    )


def with_examples(topics: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Add ``tweets_id``, the ids of the latest posts tagged with each region's lead topic.

    Many regions share a lead topic, so posts are searched once per tag rather than per region.
    """
    lead_topics = measure(
        topics.withColumn("folded_tag", F.lower(F.col("topics")[0]["tag"]))
    )
    latest_posts = latest_examples(
        lookup_join(candidates, lead_topics, "folded_tag", "left_semi"), limit
    )
    examples = _collect_by_rank(
        latest_posts, ["folded_tag"], F.col("post_id"), "tweets_id"
    )
    return lead_topics.frame.join(examples, "folded_tag", "left").drop("folded_tag")


def topics_with_examples(
    totals: DataFrame,
    posts: DataFrame,
    search: ExampleSearch,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``topics`` per ``abbr``, with the lead topic's latest post ids in ``tweets_id``."""
    candidates = example_candidates(posts, anchored=search.anchored, rules=rules)
    return with_examples(region_topics(totals), candidates, search.limit)


def join_regions(features: DataFrame, regions: DataFrame) -> DataFrame:
    """Flatten feature properties and add the region ``abbr``, joining on id as names differ."""
    abbr_lookup = regions.select(F.col("region_id").alias("id"), "abbr")
    return features.select("id", "type", "properties.*", "geometry").join(
        abbr_lookup, "id", "left"
    )


def with_case_totals(regions: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the latest case and death totals to a table with one row per region."""
    return regions.join(
        sum_latest_metrics(reports, F.col("state").alias("abbr")), "abbr", "left"
    )


def build_report(
    features: DataFrame, regions: DataFrame, topics: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one row per feature with its region's ``topics`` columns and metrics, or nulls."""
    with_topics = join_regions(features, regions).join(topics, "abbr", "left")
    return with_case_totals(with_topics, reports).drop("abbr")


def flatten_report(report: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten a report by formatting its array columns as strings."""
    return report.select(
        "id",
        "name",
        format_topic_counts(F.col("topics")).alias("topics"),
        *METRIC_COLUMNS,
        F.array_join(F.col("tweets_id").cast("array<string>"), ",").alias("tweets_id"),
        *extra_cols,
    )


def build_overview(report: DataFrame) -> DataFrame:
    """Build the map page overview: metrics, severity band and top five subtopics per feature."""
    band = severity_band(F.col("confirmed_cases"))
    return report.select(
        "id",
        "name",
        *METRIC_COLUMNS,
        band.alias("band"),
        band_label(band).alias("band_label"),
        format_ranked_topics(F.col("topics")).alias("top_five"),
    )


def county_report(features: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the latest metrics and severity ``band`` to features whose ``feature_id`` is a county id."""
    county_metrics = sum_latest_metrics(
        reports, F.col("county_id").cast("string").alias("feature_id")
    )
    enriched = lookup_join(features, county_metrics, "feature_id", "left")
    return enriched.withColumn("band", severity_band(F.col("confirmed_cases")))
