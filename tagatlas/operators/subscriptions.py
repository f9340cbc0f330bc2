"""Match posts to feed subscriptions by term, language and location."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once, or_zero, sum_if
from tagatlas.functions.geometry import (
    BOX_COLUMNS,
    BoundingBox,
    in_box,
    to_lon_lat_order,
    parse_box,
)
from tagatlas.functions.tags import (
    DEFAULT_RULES,
    TRACKED_TERMS,
    TagRules,
    has_term,
    matched_terms,
    extract_normalized_words,
)
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.spatial import BoxIndex
from tagatlas.operators.tags import explode_tags, post_tag_sets
from tagatlas.operators.trends import (
    SKIPPED_RANKS,
    MAX_SUBTOPICS,
    count_tags,
    tag_rank_order,
    top_tags,
)
from tagatlas.scratch import materialize, materialize_with_metrics

LANGUAGES = ("en",)


@dataclass(frozen=True)
class Subscription:
    """A post filter requiring a listed language plus a term or box match ('any'), or both ('all')."""

    terms: Sequence[str] = TRACKED_TERMS
    languages: Sequence[str] = LANGUAGES
    box: BoundingBox | None = None
    mode: Literal["any", "all"] = "any"

    def __post_init__(self):
        if self.mode not in ("any", "all"):
            raise ValueError(f"mode must be 'any' or 'all', not {self.mode!r}")


def filter_by_language(
    posts: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Keep the posts whose language code exactly matches one of ``languages``."""
    return posts.filter(F.col("lang").isin(list(languages)))


def filter_by_terms(
    posts: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Keep the posts that match any term, and add the array of matched ``terms``."""
    matched = posts.withColumn(
        "terms", evaluate_once(matched_terms(F.col("text"), terms))
    )
    return matched.filter(F.array_size("terms") > 0)


def filter_by_box(posts: DataFrame, box: BoundingBox) -> DataFrame:
    """Keep the posts inside a bounding box. The predicate is pushed down to the scan."""
    return posts.filter(in_box(box))


def apply_subscription(posts: DataFrame, subscription: Subscription) -> DataFrame:
    """Return the posts that match a subscription, with ``by_term`` and ``by_box`` flags."""
    by_term = F.col("by_term")
    by_box = F.col("by_box")
    flags = {
        "by_term": has_term(F.col("text"), subscription.terms),
        "by_box": (
            in_box(subscription.box).eqNullSafe(True)
            if subscription.box
            else F.lit(False)
        ),
    }
    flagged = filter_by_language(posts, subscription.languages).withColumns(flags)
    return flagged.filter(
        by_term | by_box if subscription.mode == "any" else by_term & by_box
    )


def region_box(regions: DataFrame, abbr: str) -> BoundingBox | None:
    """Return a region's bounding box, or None if the region is not found."""
    row = (
        regions.filter(F.col("abbr") == abbr)
        .orderBy("region_id")
        .select(*BOX_COLUMNS)
        .first()
    )
    return BoundingBox(*row) if row else None


def region_index(regions: DataFrame, *label_cols: str) -> BoxIndex:
    """Build a spatial index of regions that attaches ``abbr`` and ``label_cols`` to matches."""
    return BoxIndex(regions.select("abbr", *label_cols, *BOX_COLUMNS))


def regional_tags(
    posts: DataFrame,
    regions: BoxIndex,
    languages: Sequence[str] = LANGUAGES,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per tag occurrence and containing region for posts in ``languages``."""
    return explode_tags(regions.join(filter_by_language(posts, languages)), rules=rules)


def _flag_term_and_region_matches(
    posts: DataFrame, regions: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return each post's text, a ``tracked`` flag for term matches, and its region ``abbrs``."""
    annotated = region_index(regions).annotate(
        posts.select("text", "lat", "lon"), "regions"
    )
    is_tracked = evaluate_once(has_term(F.col("text"), terms)).alias("tracked")
    return annotated.select("text", is_tracked, F.col("regions.abbr").alias("abbrs"))


def compare_modes(
    posts: DataFrame, regions: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Count the posts matching each region by box alone, by box and term, and by box or term."""
    is_tracked = F.col("tracked")
    post_count = F.col("count")
    counts, metrics = materialize_with_metrics(
        _flag_term_and_region_matches(posts, regions, terms)
        .groupBy("abbrs", is_tracked)
        .count(),
        tracked=sum_if(is_tracked, post_count),
    )
    per_region = (
        counts.withColumn("abbr", F.explode("abbrs"))
        .groupBy("abbr")
        .agg(
            F.sum(post_count).alias("in_box"),
            sum_if(is_tracked, post_count).alias("mode_all"),
        )
    )
    return (
        regions.join(per_region, "abbr", "left")
        .select("abbr", or_zero("in_box"), or_zero("mode_all"))
        .withColumn(
            "mode_any", F.col("in_box") + (metrics["tracked"] or 0) - F.col("mode_all")
        )
    )


def top_tags_by_term_or_box(
    posts: DataFrame,
    regions: DataFrame,
    terms: Sequence[str] = TRACKED_TERMS,
    limit: int = SKIPPED_RANKS + MAX_SUBTOPICS,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each region's top tags among the posts that match a term or its bounding box.

    Term matches apply to every region but are counted only once, under a null ``abbr``. A region's
    only candidates are then the top shared tags and the tags of its own posts with no term match.
    """
    target_regions = F.when(F.col("tracked"), F.array(F.lit(None))).otherwise(
        F.col("abbrs")
    )
    matched_posts = _flag_term_and_region_matches(posts, regions, terms).select(
        F.explode(target_regions).alias("abbr"), "text"
    )
    counts = materialize(count_tags(explode_tags(matched_posts, rules=rules), ["abbr"]))
    shared_counts = counts.filter(F.col("abbr").isNull()).select("tag", "n")

    local_candidates = (
        counts.filter(F.col("abbr").isNotNull())
        .join(shared_counts.withColumnRenamed("n", "shared_n"), "tag", "left")
        .select("abbr", "tag", (F.col("n") + or_zero("shared_n")).alias("n"))
    )
    top_shared = shared_counts.orderBy(*tag_rank_order()).limit(limit)
    top_shared_array = top_shared.agg(F.collect_list(F.struct("tag", "n"))).scalar()
    candidates = local_candidates.unionByName(
        regions.select("abbr", F.inline(top_shared_array))
    )
    return top_tags(
        candidates.groupBy("abbr", "tag").agg(F.max("n").alias("n")), limit=limit
    )


def invalid_boxes(subscriptions: DataFrame) -> DataFrame:
    """Return the subscriptions whose ``box`` string cannot be parsed as four numbers."""
    return subscriptions.filter(parse_box(F.col("box")).isNull()).select(
        "subscription_id", "box"
    )


def count_posts_in_boxes(subscriptions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each subscription's box in longitude-first order and the number of posts inside it."""
    parsed = subscriptions.select(
        "subscription_id", evaluate_once(parse_box(F.col("box"))).alias("box")
    )
    matches = BoxIndex(parsed.select("subscription_id", "box.*")).join(
        posts.select("lat", "lon")
    )
    is_valid = F.col("box").isNotNull()
    return (
        parsed.withColumn("corners", to_lon_lat_order(F.col("box")))
        .join(matches.groupBy("subscription_id").count(), "subscription_id", "left")
        .select(
            "subscription_id",
            is_valid.alias("valid"),
            "corners.*",
            F.when(is_valid, or_zero("count")).alias("posts"),
        )
    )


def match_subscriptions(subscriptions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the distinct (subscription, post) pairs that match on term, language and box.

    The join key combines term, language and grid cell, which avoids fanning a post out to the
    many subscriptions that share only a popular term with it.
    """
    terms = F.array_distinct(F.transform("terms", lambda term: F.lower(term)))
    criteria = (
        subscriptions.withColumn("box", evaluate_once(parse_box(F.col("box"))))
        .withColumn("term", F.explode(terms))
        .withColumn("lang", F.explode(F.array_distinct("langs")))
        .filter(F.col("term") != "")
        .select("subscription_id", "term", "lang", "box.*")
    )
    post_terms = posts.select(
        "post_id",
        "lang",
        "lat",
        "lon",
        F.explode(extract_normalized_words(F.col("text"))).alias("term"),
    )
    return (
        BoxIndex(criteria, keys=["term", "lang"])
        .join(post_terms)
        .groupBy("subscription_id", "post_id")
        .agg(F.count_distinct("term").cast("int").alias("matched_terms"))
    )


class SubscriptionIndex:
    """An index that matches posts to subscriptions by language and either term or bounding box."""

    def __init__(self, subscriptions: DataFrame):
        by_language = subscriptions.withColumn(
            "lang", F.explode(F.array_distinct("langs"))
        )
        terms = by_language.select(
            "subscription_id", "lang", F.explode("terms").alias("term")
        )
        self._terms = measure(
            terms.withColumn("term", F.lower("term")).filter(F.col("term") != "")
        )
        boxes = by_language.withColumn("box", evaluate_once(parse_box(F.col("box"))))
        self._boxes = BoxIndex(
            boxes.select("subscription_id", "lang", "box.*"), keys=["lang"]
        )

    def subscribers(self, posts: DataFrame, key: str) -> DataFrame:
        """Return the ``key`` and sorted subscription IDs of each post with at least one match."""
        post_terms = posts.select(
            key,
            "lang",
            F.explode(extract_normalized_words(F.col("text"))).alias("term"),
        )
        by_term = lookup_join(post_terms, self._terms, ["lang", "term"]).select(
            key, "subscription_id"
        )
        by_box = self._boxes.join(posts).select(key, "subscription_id")
        subscription_ids = F.sort_array(F.collect_set("subscription_id")).alias(
            "subscribers"
        )
        return by_term.union(by_box).groupBy(key).agg(subscription_ids)


def subscription_topics(
    subscriptions: DataFrame,
    posts: DataFrame,
    limit: int = MAX_SUBTOPICS,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each subscription's top tags by distinct post count, excluding its own terms."""
    matches = match_subscriptions(subscriptions, posts).select(
        "post_id", "subscription_id"
    )
    tags = lookup_join(post_tag_sets(posts, rules=rules), matches, "post_id").select(
        "subscription_id", F.explode("tags").alias("tag")
    )
    subscription_terms = subscriptions.select(
        "subscription_id", F.explode("terms").alias("term")
    )
    counts = lookup_join(
        count_tags(tags, ["subscription_id"]).withColumn("term", F.lower("tag")),
        subscription_terms.withColumn("term", F.lower("term")),
        ["subscription_id", "term"],
        "left_anti",
    )
    return top_tags(counts, ["subscription_id"], limit)
