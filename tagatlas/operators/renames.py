"""Suggest tag renames and apply ordered rename rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.ranking import add_row_number, running_total
from tagatlas.operators.trends import tag_rank_order, sum_counts
from tagatlas.scratch import materialize


def _link_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's ``target`` and the ``next_id`` of the next rule that renames that target.

    Each rule is an outgoing edge of its old tag and an incoming edge of its new tag. An incoming
    edge that follows ``k`` outgoing edges of the same tag links to outgoing edge ``k + 1``.
    """
    endpoints = [
        F.struct(F.col(tag_col).alias("tag"), F.lit(is_outgoing).alias("departs"))
        for tag_col, is_outgoing in (("old_tag", 1), ("new_tag", 0))
    ]
    events = rules.select("rename_id", F.inline(F.array(*endpoints)))
    timeline = materialize(
        running_total(events, ["tag"], ["rename_id"], F.col("departs"), "gone")
    )
    outgoing = timeline.filter(F.col("departs") == 1).select(
        "tag", (F.col("gone") - 1).alias("gone"), F.col("rename_id").alias("next_id")
    )
    incoming = lookup_join(
        timeline.filter(F.col("departs") == 0), outgoing, ["tag", "gone"], "left"
    )
    return incoming.select("rename_id", F.col("tag").alias("target"), "next_id")


def resolve_renames(rules: DataFrame) -> DataFrame:
    """Return the final ``target`` of each renamed ``tag`` after applying the rules in order.

    Chains are resolved by pointer jumping: each iteration doubles the distance covered, so a chain
    of a million renames takes twenty. Ids strictly increase along a chain, so there are no cycles.
    """
    rules = rules.filter(F.col("old_tag") != F.col("new_tag"))
    chains = measure(_link_rules(rules))
    is_resolved = F.col("next_id").isNull()
    while not (unresolved := chains.frame.filter(~is_resolved)).isEmpty():
        successors = chains.renamed(
            rename_id="next_id", target="far_target", next_id="far_id"
        )
        advanced = lookup_join(unresolved, successors, "next_id").select(
            "rename_id", "far_target", "far_id"
        )
        chains = measure(chains.frame.filter(is_resolved).union(advanced))

    first_rules = rules.groupBy(F.col("old_tag").alias("tag")).agg(
        F.min("rename_id").alias("rename_id")
    )
    return first_rules.join(chains.frame, "rename_id").select("tag", "target")


def apply_renames(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace each ``tag`` with its final name, keeping the original in ``source_tag``."""
    with_targets = lookup_join(counts, resolve_renames(rules), "tag", "left")
    tag_columns = {"source_tag": F.col("tag"), "tag": F.coalesce("target", "tag")}
    return with_targets.withColumns(tag_columns).drop("target")


def _single_edit_keys(tags: DataFrame) -> DataFrame:
    """Generate a 128-bit blocking key for each single-character deletion or insertion position.

    Two distinct tags share a key if and only if their edit distance is 1.
    """
    prefix_length = F.col("before")
    num_removed = F.col("removed")
    prefix = F.left("tag", prefix_length)
    suffix = F.substr("tag", prefix_length + num_removed + 1)
    return (
        tags.withColumn("removed", F.explode(F.lit([0, 1])))
        .withColumn(
            "before", F.explode(F.sequence(F.lit(0), F.length("tag") - num_removed))
        )
        .select(
            "place",
            F.xxhash64(prefix_length, prefix, suffix).alias("high"),
            F.xxhash64(suffix, prefix, prefix_length).alias("low"),
        )
    )


def spelling_variants(counts: DataFrame, min_length: int = 6) -> DataFrame:
    """For each lowercased tag, suggest the most frequent tag one edit away with a higher count.

    To avoid generating pairs, tags are ranked by frequency and each takes the best rank across its
    blocking keys. A key has at most one tag per Unicode character, which bounds the window size.
    """
    lowercased = counts.withColumn("tag", F.lower("tag")).filter(
        F.length("tag") >= min_length
    )
    ranked_tags = measure(
        add_row_number(sum_counts(lowercased, by=[]), [], tag_rank_order(), "place")
    )
    best_ranks = (
        _single_edit_keys(ranked_tags.frame)
        .withColumn("best", F.min("place").over(Window.partitionBy("high", "low")))
        .filter(F.col("best") < F.col("place"))
        .groupBy("place")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked_tags.renamed(
        place="best", tag="suggested_tag", n="suggested_n"
    )
    return (
        lookup_join(best_ranks.join(ranked_tags.frame, "place"), suggestions, "best")
        .filter(F.col("suggested_n") > F.col("n"))
        .select("tag", "n", "suggested_tag", "suggested_n")
    )
