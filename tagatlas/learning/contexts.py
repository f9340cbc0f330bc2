"""Hashtag context vectors built from co-occurring words, and similarity search over them."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.tags import TagRules, tags_of, extract_normalized_words
from tagatlas.learning.text import surprise
from tagatlas.operators.joins import Measured, can_broadcast, lookup_join, measure
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.scratch import materialize, materialize_with_metrics, release
from tagatlas.tasks import expand_ranges, distribute_package

# Minimum document frequency; rarer words and tags are uninformative.
MIN_POSTS = 5
# Minimum lift and log-likelihood ratio for a word to be included in a tag's context.
_MIN_LIFT = 1.5
_MIN_SIGNIFICANCE = 6
# To avoid skew, a tag above this post count or corpus share is never shuffled to a single task.
_DENSE_TAG_MIN_POSTS = 100_000
_DENSE_TAG_MIN_SHARE = 0.005
# Target number of tag-word co-occurrences per task, small enough to aggregate without spilling.
_COOCCURRENCES_PER_TASK = 1_000_000
# Approximate maximum size of a block of context vectors. A task compares two blocks at a time.
_BLOCK_BYTES = 16 << 20
_TASKS_PER_BLOCK = 4
_SIMILARITY_STEPS = 1_000_000


class Corpus(NamedTuple):
    """Deduplicated posts, materialized with their ``tags`` and ``words``, and the post count.

    ``meetings`` is the total number of tag-word co-occurrences.
    """

    documents: DataFrame
    posts: int
    meetings: int


def _deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Drop duplicate rows. If the repeated ids can be broadcast, only their texts are shuffled."""
    keyed = posts.withColumn("key", F.xxhash64("post_id"))
    duplicate_keys = measure(
        keyed.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    if not can_broadcast(duplicate_keys):
        return posts.distinct()
    deduplicated = lookup_join(keyed, duplicate_keys, "key", "left_semi").distinct()
    return (
        lookup_join(keyed, duplicate_keys, "key", "left_anti")
        .union(deduplicated)
        .drop("key")
    )


def build_corpus(
    posts: DataFrame,
    rules: TagRules,
    is_context_word: Callable[[Column], Column],
    *extra_cols: str,
) -> Corpus:
    """Tokenize each distinct post once, retaining ``extra_cols``.

    ``is_context_word`` selects the words to include.
    """
    tags = F.array_distinct(tags_of(F.col("text"), rules)).alias("tags")
    words = F.filter(extract_normalized_words(F.col("text")), is_context_word).alias(
        "words"
    )
    documents, metrics = materialize_with_metrics(
        _deduplicate_posts(posts.select("post_id", "text", *extra_cols)).select(
            *extra_cols, tags, words
        ),
        posts=F.count("words"),
        meetings=F.sum(F.array_size("tags").cast("long") * F.array_size("words")),
    )
    return Corpus(documents, metrics["posts"], metrics["meetings"] or 0)


def _count_frequent_items(corpus: Corpus, item_col: str, count_col: str) -> DataFrame:
    occurrences = corpus.documents.select(F.explode(f"{item_col}s").alias(item_col))
    return (
        occurrences.groupBy(item_col)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) >= MIN_POSTS)
    )


def _count_cooccurrences(corpus: Corpus, tags: Measured) -> DataFrame:
    """Return the ``count`` of posts per ``tag`` and ``word``. Tags not in ``tags`` may be omitted.

    Most pairs occur once per task, so map-side aggregation would still shuffle a row for nearly
    every co-occurrence. Instead, each post's words are shuffled by tag as a single string. Only the
    most frequent tags, whose pairs do repeat, are aggregated map-side.
    """
    dense_threshold = min(_DENSE_TAG_MIN_POSTS, _DENSE_TAG_MIN_SHARE * corpus.posts)
    dense_tags = measure(tags.frame.filter(F.col("posts") > dense_threshold))
    tagged = corpus.documents.select(F.explode("tags").alias("tag"), "words")
    dense_tag_posts = lookup_join(tagged, dense_tags, "tag", "left_semi", uses="posts")
    sparse_tag_posts = lookup_join(tagged, dense_tags, "tag", "left_anti", uses="posts")
    if can_broadcast(tags):
        sparse_tag_posts = lookup_join(sparse_tag_posts, tags, "tag", "left_semi")

    parallelism = tagged.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        sparse_tag_posts.filter(F.array_size("words") > 0)
        .withColumn("words", F.concat_ws(" ", "words"))
        .repartition(
            max(parallelism, math.ceil(corpus.meetings / _COOCCURRENCES_PER_TASK)),
            "tag",
        )
        .withColumn("words", F.split("words", " "))
    )

    def count_pairs(posts: DataFrame) -> DataFrame:
        return (
            posts.select("tag", F.explode("words").alias("word"))
            .groupBy("tag", "word")
            .count()
        )

    return count_pairs(dense_tag_posts).union(count_pairs(repartitioned))


def build_context_vectors(corpus: Corpus) -> DataFrame:
    """Build a unit vector, one ``weight`` per ``word``, for each ``tag`` with enough ``posts``.

    ``explained`` is the fraction of a word's posts attributable to the tag, in excess of the
    co-occurrences expected by chance.
    """
    tags = measure(_count_frequent_items(corpus, "tag", "posts"))
    words = measure(_count_frequent_items(corpus, "word", "word_posts"))
    cooccurrences = materialize(
        _count_cooccurrences(corpus, tags).filter(F.col("count") > 1)
    )

    observed = F.col("count")
    expected = F.col("posts") / corpus.posts * F.col("word_posts")
    significant_pairs = materialize(
        lookup_join(lookup_join(cooccurrences, tags, "tag"), words, "word")
        .withColumn("surprise", surprise(observed, expected))
        .filter(
            (observed >= _MIN_LIFT * expected)
            & (F.col("surprise") >= _MIN_SIGNIFICANCE)
        )
        .filter(F.col("tag") != F.col("word"))
        .withColumn("explained", (observed - expected) / F.col("word_posts"))
    )
    release(cooccurrences, tags.frame, words.frame)
    squared_norms = significant_pairs.groupBy("tag").agg(
        F.sum("surprise").alias("squared_length")
    )
    weight = F.sqrt(F.col("surprise") / F.col("squared_length")).alias("weight")
    return lookup_join(significant_pairs, squared_norms, "tag").select(
        "tag", "posts", "word", weight, "explained"
    )


def _find_top_matches(
    block: pa.StructArray, candidates: pa.StructArray, min_similarity: float, limit: int
) -> pa.Table:
    """Return the top ``limit`` matches for each tag in ``block`` among more frequent candidates."""
    tags = pa.Table.from_struct_array(pa.concat_arrays([block, candidates]))
    # The sort is stable, so a tag on both sides precedes its candidate copy and cannot self-match.
    sort_order = pc.sort_indices(tags, [("posts", "descending"), ("tag", "descending")])
    tags = tags.take(sort_order)
    is_candidate = sort_order.to_numpy() >= len(block)
    candidate_rows = np.flatnonzero(is_candidate)
    name_ranks = pc.rank(tags["tag"]).to_numpy()
    contexts = tags["context"].combine_chunks()
    words, weights = contexts.flatten().flatten()
    words = words.dictionary_encode().indices.to_numpy()
    weights = weights.to_numpy()
    parent_rows = pc.list_parent_indices(contexts).to_numpy()

    # Build an inverted index from word to candidates, most frequent first, so that each tag only
    # scans a prefix of each posting list.
    word_keys = words.astype(np.int64) * len(tags)
    candidate_ranks = (is_candidate.cumsum() - is_candidate)[parent_rows]
    postings = np.flatnonzero(is_candidate[parent_rows])
    postings = postings[np.argsort(words[postings], kind="stable")]
    posting_keys = (word_keys + candidate_ranks)[postings]
    posting_tags = candidate_ranks[postings]
    posting_weights = weights[postings]
    starts = np.searchsorted(posting_keys, word_keys)
    sizes = np.searchsorted(posting_keys, word_keys + candidate_ranks) - starts

    results = [np.zeros((3, 0), dtype=np.int64)]
    offsets = contexts.offsets.to_pylist()
    for tag_row in np.flatnonzero(~is_candidate).tolist():
        start, end = offsets[tag_row : tag_row + 2]
        posting_indices = expand_ranges(starts[start:end], sizes[start:end])
        candidate_ids = posting_tags[posting_indices]
        tag_weights = np.repeat(weights[start:end], sizes[start:end])
        similarities = np.bincount(
            candidate_ids, tag_weights * posting_weights[posting_indices]
        )
        matches = np.flatnonzero(similarities >= min_similarity - 1 / _SIMILARITY_STEPS)
        if len(matches):
            quantized_scores = (similarities[matches] * _SIMILARITY_STEPS + 0.5).astype(
                np.int64
            )
            is_match = (quantized_scores / _SIMILARITY_STEPS >= min_similarity) & (
                np.bincount(candidate_ids)[matches] > 1
            )
            matches = candidate_rows[matches[is_match]]
            quantized_scores = quantized_scores[is_match]
            top_indices = np.lexsort((name_ranks[matches], -quantized_scores))[:limit]
            results.append(
                [
                    np.full(len(top_indices), tag_row),
                    matches[top_indices],
                    quantized_scores[top_indices],
                ]
            )
    tag_rows, related_rows, quantized_scores = np.hstack(results)
    return pa.table(
        {
            "tag": tags["tag"].take(tag_rows),
            "posts": tags["posts"].take(tag_rows),
            "related_tag": tags["tag"].take(related_rows),
            "related_posts": tags["posts"].take(related_rows),
            "similarity": quantized_scores / _SIMILARITY_STEPS,
        }
    )


def _build_block_pairs(contexts: DataFrame) -> DataFrame:
    """Cross join each ``block`` of tags with every block, including itself, as ``partners``.

    The cross join runs as the materialized blocks are read, so the copies are never written to disk.
    """
    context = F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("context")
    vectors = measure(contexts.groupBy("tag", "posts").agg(context))
    parallelism = contexts.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(
            _TASKS_PER_BLOCK,
            parallelism / _TASKS_PER_BLOCK,
            vectors.size / _BLOCK_BYTES,
        )
    )
    blocks = materialize(
        vectors.frame.withColumn(
            "number", F.pmod(F.xxhash64("tag"), num_blocks).cast("int")
        )
        .repartitionById(num_blocks, "number")
        .groupBy("number")
        .agg(F.collect_list(F.struct("tag", "posts", "context")).alias("block"))
    )
    release(vectors.frame)
    # Each task buffers one right-side block and streams its left-side partition against it.
    streamed_blocks = blocks.select(F.col("block").alias("partners")).coalesce(
        _TASKS_PER_BLOCK
    )
    buffered_blocks = blocks.repartitionById(num_blocks, "number").select("block")
    return streamed_blocks.crossJoin(buffered_blocks.hint("shuffle_replicate_nl"))


def find_similar_tags(
    contexts: DataFrame, min_similarity: float, limit: int
) -> DataFrame:
    """For each ``tag``, return the more frequent tags with the most similar contexts, by ``rank``.

    The search is exact: cosine similarity is computed for every pair sharing at least two words.
    Tags are hash-partitioned into blocks of bounded size, and each block is compared with all blocks
    in a few tasks that emit only each tag's top matches. Shuffled and stored data therefore scales
    with the number of tags, not the number of pairs.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, candidates in zip(batch["block"], batch["partners"]):
                top_matches = _find_top_matches(
                    block.values, candidates.values, min_similarity, limit
                )
                yield from top_matches.to_batches()

    distribute_package(contexts.sparkSession)
    matches = _build_block_pairs(contexts).mapInArrow(
        compare_blocks,
        "tag string, posts long, related_tag string, related_posts long, similarity double",
    )
    return top_n_per_group(
        matches, ["tag"], [F.desc("similarity"), "related_tag"], limit
    ).select("tag", "rank", "related_tag", "similarity", "posts", "related_posts")
