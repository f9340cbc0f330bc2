"""Responses to region detail page requests, looked up by map feature name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.display import format_metric, region_slug
from tagatlas.operators.cases import METRIC_COLUMNS
from tagatlas.operators.joins import lookup_join
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.operators.report import join_regions, with_case_totals


def build_page_lookup(features: DataFrame, regions: DataFrame) -> DataFrame:
    """Map each exact page ``name`` to a ``feature_id`` and ``abbr``, keeping the lowest id."""
    named_features = join_regions(features, regions).filter(F.col("name").isNotNull())
    deduplicated = top_n_per_group(
        named_features.select("name", "id", "abbr"), ["name"], ["id"], 1
    )
    return deduplicated.select("name", F.col("id").alias("feature_id"), "abbr")


def detail_pages(
    requests: DataFrame, page_lookup: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each request with its region's latest formatted metrics and name slug."""
    return lookup_join(
        requests, with_case_totals(page_lookup, reports), "name", "left"
    ).select(
        "request_id",
        "feature_id",
        *(format_metric(F.col(name)).alias(name) for name in METRIC_COLUMNS),
        region_slug(F.col("name")).alias("slug"),
    )


def rotate_examples(
    requests: DataFrame,
    page_lookup: DataFrame,
    examples: DataFrame,
    slots: int = 4,
    seed: int = 0,
) -> DataFrame:
    """For each request, select ``slots`` consecutive entries of its region's ``tweets_id`` list.

    The start offset is a hash of the request id, so it is uniform and deterministic. The list
    wraps around; a request whose region has no examples produces no rows.
    """
    page_examples = page_lookup.join(
        examples.filter(F.array_size("tweets_id") > 0), "abbr"
    )
    size = F.col("list_size")
    slot = F.col("slot")
    start = F.col("start")
    post_id = F.col("tweets_id")[(start + slot) % size]
    return (
        lookup_join(requests, page_examples.select("name", "tweets_id"), "name")
        .withColumn("list_size", F.size("tweets_id"))
        .withColumn(
            "start", F.pmod(F.xxhash64(F.lit(seed), "request_id"), size).cast("int")
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
        .select("request_id", slot, size, start, post_id.alias("post_id"))
    )
