"""Hashtag co-occurrence analysis.

All operators work on baskets: distinct tag sets, each weighted by the number of posts that use
exactly that set. A campaign that repeats one set a billion times collapses to a single row.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.operators.pairs import explode_pairs
from tagatlas.operators.tags import post_tag_sets
from tagatlas.scratch import materialize, materialize_with_metrics


class Baskets(NamedTuple):
    """A materialized table of ``basket, tags, posts``, with its row count and total post count."""

    frame: DataFrame
    rows: int
    posts: int

    def memberships(self) -> DataFrame:
        """Return one row per basket and ``tag``, with the basket's ``posts`` and ``size``."""
        with_size = self.frame.withColumn("size", F.size("tags"))
        return with_size.select(
            "basket", "posts", "size", F.explode("tags").alias("tag")
        )


def build_tag_baskets(
    posts: DataFrame, with_anchor: bool = True, rules: TagRules = DEFAULT_RULES
) -> Baskets:
    """Group distinct posts into baskets, each identified by its minimum post id."""
    tag_sets = post_tag_sets(posts, rules=rules)
    if not with_anchor:
        tag_sets = tag_sets.withColumn("tags", F.array_remove("tags", rules.anchor))
    baskets = (
        tag_sets.filter(F.size("tags") > 0)
        .groupBy("tags")
        .agg(F.min("post_id").alias("basket"), F.count("*").alias("posts"))
    )
    materialized, metrics = materialize_with_metrics(
        baskets, rows=F.count("*"), posts=F.sum("posts")
    )
    return Baskets(materialized, metrics["rows"], metrics["posts"] or 0)


def _find_frequent_tags(baskets: Baskets, min_posts: int) -> Measured:
    tag_counts = (
        baskets.memberships().groupBy("tag").agg(F.sum("posts").alias("tag_posts"))
    )
    return measure(tag_counts.filter(F.col("tag_posts") >= min_posts))


def _rebuild_baskets(
    memberships: DataFrame, item_col: str, *group_cols: str
) -> DataFrame:
    """Regroup the remaining items into baskets and materialize those with at least two items."""
    tags = F.sort_array(F.collect_list(item_col)).alias("tags")
    baskets = memberships.groupBy("basket", "posts", *group_cols).agg(tags)
    return materialize(baskets.filter(F.size("tags") > 1))


def _filter_basket_tags(baskets: Baskets, tags: Measured) -> DataFrame:
    memberships = baskets.memberships().filter(F.col("size") > 1)
    return _rebuild_baskets(lookup_join(memberships, tags, "tag", "left_semi"), "tag")


def _count_pairs(
    baskets: Baskets, frequent_tags: Measured, min_posts: int
) -> DataFrame:
    return (
        explode_pairs(
            _filter_basket_tags(baskets, frequent_tags).select("posts", "tags"), "tags"
        )
        .groupBy(F.col("first").alias("a"), F.col("second").alias("b"))
        .agg(F.sum("posts").alias("together"))
        .filter(F.col("together") >= min_posts)
    )


def tag_links(baskets: Baskets, min_posts: int = 2) -> DataFrame:
    """Return tag pairs ``a`` < ``b`` whose post count (``together``) is at least ``min_posts``."""
    return _count_pairs(baskets, _find_frequent_tags(baskets, min_posts), min_posts)


def tag_lift(baskets: Baskets, min_posts: int = 2) -> DataFrame:
    """Compute each linked pair's lift: its observed count over that expected under independence."""
    frequent_tags = _find_frequent_tags(baskets, min_posts)
    pairs = _count_pairs(baskets, frequent_tags, min_posts)
    for side in "ab":
        pairs = lookup_join(
            pairs, frequent_tags.renamed(tag=side, tag_posts=f"posts_{side}"), side
        )
    support_product = F.col("posts_a").cast("double") * F.col("posts_b")
    lift = F.col("together") * float(baskets.posts) / support_product
    return pairs.withColumnsRenamed({"a": "tag_a", "b": "tag_b"}).select(
        "tag_a", "tag_b", "together", "posts_a", "posts_b", lift.alias("lift")
    )


def frequent_itemsets(
    baskets: Baskets, max_size: int = 4, min_posts: int = 2, one_post_in: int = 5000
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` tags.

    An itemset must occur in at least ``min_posts`` posts and ``1 / one_post_in`` of all posts.
    Itemsets grow one tag at a time, and two are joined only if both are frequent and differ only in
    their last tag. Unlike FP-growth, this stops at ``max_size``; otherwise two posts with the same
    forty tags would yield 2^40 itemsets.
    """
    min_support = max(min_posts, math.ceil(baskets.posts / one_post_in))
    empty_prefix = F.array().cast("array<string>")
    prefix_baskets = _filter_basket_tags(
        baskets, _find_frequent_tags(baskets, min_support)
    ).withColumn("prefix", empty_prefix)
    itemsets = []
    for size in range(2, max_size + 1):
        candidates = (
            explode_pairs(prefix_baskets, "tags")
            .withColumn("prefix", F.array_append("prefix", F.col("first")))
            .withColumn("members", F.concat_ws(" ", "prefix", "second"))
        )
        support_counts = candidates.groupBy("members").agg(
            F.sum("posts").alias("support")
        )
        frequent = measure(support_counts.filter(F.col("support") >= min_support))
        itemsets.append(frequent.frame.select("members", F.lit(size), "support"))
        if size == max_size or not frequent.rows:
            break
        prefix_baskets = _rebuild_baskets(
            lookup_join(candidates, frequent, "members", "left_semi"),
            "second",
            "prefix",
        )
    return reduce(DataFrame.union, itemsets).toDF("tags", "size", "posts")
