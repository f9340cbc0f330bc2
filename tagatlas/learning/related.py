"""Find synonymous hashtags by comparing their context words."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules, canonicalize_tag
from tagatlas.learning.contexts import (
    build_corpus,
    find_similar_tags,
    build_context_vectors,
)
from tagatlas.scratch import release, shuffles_released

_MENTION_TAG_OR_LINK = "^@|#|://"


def _is_context_word(word: Column) -> Column:
    return ~word.rlike(_MENTION_TAG_OR_LINK)


def find_related_tags(
    posts: DataFrame,
    limit: int = 3,
    min_similarity: float = 0.2,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """For each lower-cased tag, find the more frequent tags that have similar context words.

    Every tag that meets a small minimum post count is included, regardless of corpus size.
    The alias list is not applied, so pairs flagged ``already_aliases`` serve to validate the model.
    """
    with shuffles_released(posts.sparkSession):
        corpus = build_corpus(
            posts, replace(rules, aliases=(), fold_case=True), _is_context_word
        )
        contexts = build_context_vectors(corpus)
        release(corpus.documents)
        pairs = find_similar_tags(contexts, min_similarity, limit)
    is_known_alias = canonicalize_tag(F.col("tag"), rules) == canonicalize_tag(
        F.col("related_tag"), rules
    )
    return pairs.withColumn("already_aliases", is_known_alias)
