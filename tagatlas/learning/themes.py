"""Discover themes from posts' words and hashtags, and compute each region's theme distribution.

A single post is too short to infer a theme from, so posts are pooled by hashtag. Each hashtag is
linked to the more frequent hashtag with the most similar context, as in density-peak clustering.
The resulting connected components, including singletons, are the themes; their number is not preset.
A theme's vocabulary consists of the words that its hashtags explain. Posts are matched on those
words, so they contribute whether or not they have a hashtag.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.learning.contexts import (
    build_corpus,
    find_similar_tags,
    build_context_vectors,
)
from tagatlas.operators.components import connected_components
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.operators.subscriptions import region_index
from tagatlas.scratch import materialize_with_metrics, shuffles_released

_MENTION_OR_LINK = "^@|://"


def _describe(
    theme_contexts: DataFrame, theme_words: DataFrame, num_terms: int
) -> DataFrame:
    """Label each ``component`` with its most frequent tag as ``theme`` and its top ``terms``."""
    top_words = top_n_per_group(
        theme_words, ["component"], [F.desc("salience"), "word"], num_terms
    )
    terms = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"], " "
    )
    names = theme_contexts.groupBy("component").agg(
        F.max(F.struct("posts", "tag"))["tag"].alias("theme")
    )
    return names.join(
        top_words.groupBy("component").agg(terms.alias("terms")), "component"
    )


def discover_themes(
    posts: DataFrame,
    regions: DataFrame,
    min_similarity: float = 0.3,
    min_posts: int = 25,
    num_terms: int = 10,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``share`` of each ``theme`` per region and its ``lift`` over the overall share.

    A theme's tags must have at least ``min_posts`` posts in total, regardless of corpus size. The
    tracked subject's own tags are excluded because it is common to all themes.
    """

    def is_context_word(word: Column) -> Column:
        return ~word.rlike(_MENTION_OR_LINK) & ~word.isin(list(rules.aliases))

    with shuffles_released(posts.sparkSession):
        corpus = build_corpus(
            posts, replace(rules, fold_case=True), is_context_word, "lat", "lon"
        )
        contexts = build_context_vectors(corpus).filter(F.col("tag") != rules.anchor)
        edges = find_similar_tags(contexts, min_similarity, limit=1)

    components = connected_components(
        edges.withColumnsRenamed({"tag": "a", "related_tag": "b"})
    )
    tags = contexts.select("tag", "posts").distinct()
    tags = tags.join(components.toDF("tag", "group"), "tag", "left")
    tags = measure(tags.withColumn("component", F.coalesce("group", "tag")))
    frequent_components = (
        tags.frame.groupBy("component")
        .sum("posts")
        .filter(F.col("sum(posts)") >= min_posts)
    )
    theme_tags = tags.frame.select("tag", "component").join(
        frequent_components, "component", "left_semi"
    )
    theme_contexts = lookup_join(contexts, tags.reshaped(theme_tags), "tag")
    salience = F.round(F.sum(F.col("weight") * F.col("posts")), 6).alias("salience")
    theme_words = measure(
        theme_contexts.groupBy("component", "word").agg(
            F.max("explained").alias("explained"), salience
        )
    )

    region_posts = region_index(regions).join(corpus.documents)
    region_words = region_posts.select("abbr", F.explode("words").alias("word"))
    vocabulary = theme_words.frame.select("word").distinct()
    word_counts = (
        lookup_join(region_words, vocabulary, "word", "left_semi")
        .groupBy("abbr", "word")
        .count()
    )
    theme_masses, metrics = materialize_with_metrics(
        lookup_join(word_counts, theme_words, "word")
        .groupBy("abbr", "component")
        .agg(F.sum(F.col("count") * F.col("explained")).alias("mass")),
        mass=F.sum("mass"),
    )
    share = F.col("mass") / F.sum("mass").over(Window.partitionBy("abbr"))
    lift = (
        share
        * F.lit(metrics["mass"])
        / F.sum("mass").over(Window.partitionBy("component"))
    )
    return (
        theme_masses.withColumns({"share": F.round(share, 6), "lift": F.round(lift, 6)})
        .join(_describe(theme_contexts, theme_words.frame, num_terms), "component")
        .select("abbr", "theme", "share", "lift", "terms")
    )
