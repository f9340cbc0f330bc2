"""Predict a post's region from its text."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once
from tagatlas.functions.tags import extract_normalized_words
from tagatlas.learning.text import (
    weight_of_evidence,
    to_fixed_point,
    is_held_out,
    surprise,
)
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.subscriptions import region_index
from tagatlas.scratch import materialize


class RegionClassifier(NamedTuple):
    """A naive Bayes classifier that uses only words strongly associated with a region.

    ``clues`` is a DataFrame of ``word, region, evidence, prior``, so the vocabulary size is not
    capped. Priors are relative to the majority class, ``commonest``, which is predicted when no
    region has a positive score.
    """

    clues: DataFrame
    commonest: str | None

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_abbr`` to distinct posts that have ``post_id`` and ``words``."""
        post_words = posts.select("post_id", F.explode("words").alias("word"))
        top_regions = (
            lookup_join(post_words, self.clues, "word")
            .groupBy("post_id", "region")
            .agg((F.sum("evidence") + F.max("prior")).alias("score"))
            .filter(F.col("score") > 0)
            .groupBy("post_id")
            .agg(F.max(F.struct("score", "region"))["region"].alias("region"))
        )
        predicted = F.coalesce("region", F.lit(self.commonest))
        return posts.join(top_regions, "post_id", "left").withColumn(
            "predicted_abbr", predicted
        )


def train_region_classifier(
    labelled_posts: DataFrame,
    min_lift: float = 3,
    min_significance: float = 10,
    smoothing: float = 3,
) -> RegionClassifier:
    """Train a classifier on posts that have ``words`` and a ``region``.

    A word is selected as a feature if it is at least ``min_lift`` times as frequent in a region as
    overall, with a log-likelihood ratio of at least ``min_significance``.
    """
    region_sizes = measure(
        labelled_posts.groupBy("region").agg(F.count("*").alias("size"))
    )
    total_posts, largest = region_sizes.frame.agg(
        F.sum("size"), F.max(F.struct("size", "region"))
    ).first()
    majority_size, majority_region = largest or (None, None)

    class_count = F.col("count")
    total_count = F.col("uses")
    base_rate = F.col("size") / F.lit(total_posts)
    word_counts = (
        labelled_posts.select("region", F.explode("words").alias("word"))
        .groupBy("word", "region")
        .count()
        .withColumn("uses", F.sum(class_count).over(Window.partitionBy("word")))
    )
    feature_weights = (
        lookup_join(word_counts.filter(class_count > 1), region_sizes, "region")
        .filter(
            (class_count >= min_lift * total_count * base_rate)
            & (surprise(class_count, total_count * base_rate) >= min_significance)
        )
        .select(
            "word",
            "region",
            weight_of_evidence(class_count, total_count, base_rate, smoothing).alias(
                "evidence"
            ),
            to_fixed_point(F.log(F.col("size") / F.lit(majority_size))).alias("prior"),
        )
    )
    return RegionClassifier(feature_weights, majority_region)


def predict_post_regions(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Predict a region for posts without coordinates and for held-out labelled posts.

    A post inside exactly one bounding box is labelled with that region as ``actual_abbr``.
    """
    label = F.when(F.size("boxes") == 1, F.col("boxes")[0]["abbr"])
    is_missing_coordinates = F.col("lat").isNull() | F.col("lon").isNull()
    documents = materialize(
        region_index(regions)
        .annotate(posts, "boxes")
        .filter(label.isNotNull() | is_missing_coordinates)
        .select("post_id", label.alias("region"), "text")
        .distinct()
        .select(
            "post_id",
            "region",
            evaluate_once(extract_normalized_words(F.col("text"))).alias("words"),
        )
    )
    is_training = F.col("region").isNotNull() & ~is_held_out()
    posts_to_predict = documents.filter(~is_training).withColumnRenamed(
        "region", "actual_abbr"
    )
    predictions = train_region_classifier(documents.filter(is_training)).predict(
        posts_to_predict
    )
    return predictions.select("post_id", "actual_abbr", "predicted_abbr")
