"""Identify posts about the tracked subject that contain none of the tracked terms."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once
from tagatlas.functions.tags import TRACKED_TERMS, extract_normalized_words
from tagatlas.learning.text import LOG_ODDS_SCALE, weight_of_evidence, is_held_out
from tagatlas.operators.joins import lookup_join
from tagatlas.scratch import materialize, materialize_with_metrics

_COEFFICIENT_DIGITS = 4


def _score_naive_bayes(
    documents: DataFrame, base_rate: float, smoothing: float
) -> DataFrame:
    """Compute each post's naive Bayes ``evidence`` and its leave-one-out equivalent, ``unseen``."""
    post_cols = ["post_id", "held_out", "tracked"]
    post_words = documents.select(*post_cols, F.explode_outer("words").alias("word"))
    vocabulary = (
        post_words.filter(~F.col("held_out"))
        .groupBy("word")
        .agg(F.count_if("tracked").alias("hits"), F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )

    def sum_evidence(class_count: Column, total_count: Column) -> Column:
        fixed_point_sum = F.sum(
            F.when(
                total_count > 1,
                weight_of_evidence(
                    class_count, total_count, F.lit(base_rate), smoothing
                ),
            )
        )
        return F.coalesce(fixed_point_sum, F.lit(0)) / LOG_ODDS_SCALE

    class_count = F.col("hits")
    total_count = F.col("uses")
    return (
        lookup_join(post_words, vocabulary, "word", "left", uses="uses")
        .groupBy(*post_cols)
        .agg(
            sum_evidence(class_count, total_count).alias("evidence"),
            sum_evidence(
                class_count - F.col("tracked").cast("int"), total_count - 1
            ).alias("unseen"),
        )
    )


def _fit_platt_scaling(training: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map evidence to calibrated log odds (Platt scaling)."""
    histogram = training.groupBy(
        F.round("unseen", 2).alias("unseen"),
        F.col("tracked").cast("double").alias("label"),
    ).count()
    examples = materialize(histogram).withColumn(
        "features", array_to_vector(F.array("unseen"))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(examples)
    # Round for reproducibility: the last digits depend on task completion order.
    slope = float(model.coefficients[0])
    intercept = model.intercept
    return round(slope, _COEFFICIENT_DIGITS), round(intercept, _COEFFICIENT_DIGITS)


def score_relevance(
    posts: DataFrame, terms: Sequence[str] = TRACKED_TERMS, smoothing: float = 5
) -> DataFrame:
    """Flag whether each distinct post is ``tracked``, and predict that from its other words.

    ``score`` is the predicted probability. The model is trained only on posts not ``held_out``.
    """
    tracked_terms = F.lit([term.lower() for term in terms])
    documents, metrics = materialize_with_metrics(
        posts.select("post_id", "text")
        .dropna()
        .distinct()
        .withColumn("words", evaluate_once(extract_normalized_words(F.col("text"))))
        .select(
            "post_id",
            is_held_out().alias("held_out"),
            F.arrays_overlap("words", tracked_terms).alias("tracked"),
            F.array_except("words", tracked_terms).alias("words"),
        ),
        rate=F.avg(F.when(~F.col("held_out"), F.col("tracked").cast("int"))),
    )
    base_rate = metrics["rate"] or 0.0
    if base_rate in (0.0, 1.0):
        return documents.drop("words").withColumn("score", F.lit(base_rate))

    scored = materialize(_score_naive_bayes(documents, base_rate, smoothing))
    slope, intercept = _fit_platt_scaling(scored.filter(~F.col("held_out")))
    score = 1 / (1 + F.exp(-intercept - slope * F.col("evidence")))
    return scored.select("post_id", "held_out", "tracked", score.alias("score"))
