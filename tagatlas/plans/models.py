"""Queries that train and apply models on the input tables. Results are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.learning import communities, forecasts, locate, related, themes
from tagatlas.learning.centres import compute_activity_centres
from tagatlas.learning.region_clusters import cluster_profiles
from tagatlas.learning.relevance import score_relevance
from tagatlas.operators.cooccurrence import build_tag_baskets, tag_links
from tagatlas.operators.profiles import normalize_profiles
from tagatlas.operators.stored import region_totals
from tagatlas.sources.tables import DataFolder


def locate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict regions from post text so that posts without coordinates can be counted."""
    data = DataFolder(spark, data_dir)
    return locate.predict_post_regions(data["posts"], data["regions"])


def score_topic_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post's relevance to the tracked topic, excluding tracked terms as features."""
    return score_relevance(DataFolder(spark, data_dir)["posts"])


def forecast_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active hashtag's count a minute ahead, evaluated on the last ten minutes."""
    return forecasts.forecast_tag_counts(DataFolder(spark, data_dir)["posts"])


def forecast_county_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's case total a week ahead, evaluated on the last reported week."""
    return forecasts.forecast_county_cases(DataFolder(spark, data_dir)["case_reports"])


def cluster_regions_by_topics(
    spark: SparkSession, data_dir: str, groups: int = 6
) -> DataFrame:
    """Cluster regions by their normalized hashtag profiles."""
    totals = region_totals(DataFolder(spark, data_dir)["stored_counts"])
    return cluster_profiles(normalize_profiles(totals), groups)


def learn_activity_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit collection centres to post locations to improve on manually defined bounding boxes."""
    data = DataFolder(spark, data_dir)
    return compute_activity_centres(data["posts"], data["regions"])


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to post words and hashtags and compute each region's theme distribution."""
    data = DataFolder(spark, data_dir)
    return themes.discover_themes(data["posts"], data["regions"])


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find semantically similar hashtags from their context words to extend the alias list."""
    return related.find_related_tags(DataFolder(spark, data_dir)["posts"])


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph to identify subtopics."""
    baskets = build_tag_baskets(DataFolder(spark, data_dir)["posts"], with_anchor=False)
    return communities.detect_tag_communities(tag_links(baskets))
