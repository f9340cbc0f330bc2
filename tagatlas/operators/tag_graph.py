"""Algorithms on the hashtag co-occurrence graph.

Traversals from the anchor tag run on the bipartite tag-basket graph, so their cost scales with the
number of basket memberships rather than the number of tag pairs.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.tags import ANCHOR_TAG
from tagatlas.operators.components import connected_components
from tagatlas.operators.cooccurrence import Baskets, tag_links
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.operators.pairs import explode_pairs
from tagatlas.scratch import cached, materialize, release

# Iterations allowed in one query plan before materializing to truncate its lineage.
_LAYERS_PER_PLAN = 32
_STEPS_PER_PLAN = 5
# AQE does not resize cached partitions, so they are sized explicitly.
_BYTES_PER_TASK = 64 << 20
# Node ID reserved for the source tag; all other tags have non-negative IDs.
_ORIGIN = -1


def tag_groups(baskets: Baskets, min_posts: int = 2) -> DataFrame:
    """Return each linked tag with the minimum tag and the size of its connected component.

    A basket with at least ``min_posts`` posts connects all its tags, so a star graph suffices.
    Only infrequent baskets need their pairs counted.
    """
    is_frequent = F.col("posts") >= min_posts
    star_edges = (
        baskets.frame.filter(is_frequent)
        .withColumn("a", F.array_min("tags"))
        .select("a", F.explode("tags").alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
    infrequent_baskets = baskets._replace(frame=baskets.frame.filter(~is_frequent))
    edges = star_edges.unionByName(
        tag_links(infrequent_baskets, min_posts).drop("together")
    )
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_tag"), F.count("*").alias("group_size")
    )
    nodes = lookup_join(components, component_stats, "component")
    return nodes.select(F.col("node").alias("tag"), "group_tag", "group_size")


def shortest_paths_from(baskets: Baskets, source: str = ANCHOR_TAG) -> DataFrame:
    """Return each tag's BFS distance from ``source`` (``hops``) and minimum predecessor (``via``)."""
    tags = baskets.memberships().select("tag").distinct()
    memberships = (
        baskets.memberships().filter(F.col("size") > 1).select("basket", "tag")
    )
    start = tags.filter(F.col("tag") == source).withColumn(
        "via", F.lit(None).cast("string")
    )

    frontier = measure(start)
    unvisited = memberships
    remaining_baskets = baskets.rows
    hops = 0
    layers = [frontier.frame.withColumn("hops", F.lit(hops))]
    to_release: list[DataFrame] = []
    while frontier.rows:
        hops += 1
        adjacent = lookup_join(unvisited, frontier, "tag", "left_semi")
        expanded = measure(adjacent.groupBy("basket").agg(F.min("tag").alias("via")))
        release(*to_release)
        to_release = [expanded.frame]
        reached = lookup_join(
            lookup_join(memberships, expanded, "basket"), frontier, "tag", "left_anti"
        )
        frontier = measure(reached.groupBy("tag").agg(F.min("via").alias("via")))
        # A basket spans at most two BFS layers, so only those just expanded need to be excluded.
        unvisited = lookup_join(memberships, expanded, "basket", "left_anti")
        if expanded.rows * 10 > remaining_baskets:
            # Most baskets are visited within a few hops; prune them so later hops don't rescan them.
            to_release.append(memberships)
            memberships = unvisited = materialize(unvisited)
            remaining_baskets -= expanded.rows
        layers.append(frontier.frame.withColumn("hops", F.lit(hops)))
        if len(layers) == _LAYERS_PER_PLAN:
            layers = [materialize(reduce(DataFrame.unionByName, layers))]
    release(*to_release, memberships)
    reachable = reduce(DataFrame.unionByName, layers)
    return tags.join(reachable, "tag", "left").select("tag", "hops", "via")


def _node_degrees(memberships: DataFrame) -> DataFrame:
    """Return each tag's degree: the number of distinct tags that share a basket with it.

    A tag in only one basket adds one distinct neighbour to every other tag there, so it is counted
    directly. Only pairs of tags in multiple baskets need to be enumerated and deduplicated.
    """
    in_multiple_baskets = F.col("baskets") > 1
    baskets = materialize(
        memberships.filter(in_multiple_baskets)
        .groupBy("basket", "size")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
    pairs = explode_pairs(baskets.select("tags"), "tags").distinct()
    partial_degrees = [
        memberships.filter(~in_multiple_baskets).select("tag", F.col("size") - 1),
        baskets.select(F.explode("tags"), F.col("size") - F.size("tags")),
        pairs.select(F.explode(F.array("first", "second")), F.lit(1)),
    ]
    link_counts = reduce(DataFrame.union, partial_degrees).toDF("tag", "links")
    return link_counts.groupBy("tag").agg(F.sum("links").alias("links"))


def _iterate_pagerank(memberships: Measured, steps: int, damping: float) -> DataFrame:
    """Run ``steps`` PageRank iterations and return the ``score`` of each numeric ``tag`` ID.

    Baskets are partitioned once and never reshuffled. Each iteration shuffles only one value per
    tag and partition in each direction: the tag's score, and the partition's contribution to it.
    """
    parallelism = memberships.frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, memberships.size // _BYTES_PER_TASK)
    keyed = memberships.frame.withColumn(
        "part", F.pmod(F.hash("basket"), num_partitions)
    ).drop("baskets")
    partitioned = keyed.repartitionById(num_partitions, "part").sortWithinPartitions(
        "part", "basket"
    )

    is_source = F.col("tag") == _ORIGIN
    contribution = F.col("score") / F.col("weight")
    incoming = (
        F.sum(contribution).over(Window.partitionBy("part", "basket")) - contribution
    )
    total_incoming = F.sum("received").over(Window.partitionBy("tag"))
    restart = F.when(is_source, 1 - damping).otherwise(0.0)
    with cached(partitioned) as by_basket:
        partition_tags = by_basket.select("part", "tag").distinct()
        scores = checkpoint = partition_tags.withColumn(
            "score", is_source.cast("double")
        )
        for step in range(steps):
            if step and step % _STEPS_PER_PLAN == 0:
                scores = materialize(scores)
                release(checkpoint)
                checkpoint = scores
            partitioned_scores = scores.repartitionById(num_partitions, "part").hint(
                "shuffle_hash"
            )
            scores = (
                by_basket.join(partitioned_scores, ["part", "tag"])
                .select("part", "tag", (F.col("posts") * incoming).alias("received"))
                .groupBy("part", "tag")
                .agg(F.sum("received").alias("received"))
                .select(
                    "part", "tag", (damping * total_incoming + restart).alias("score")
                )
            )
        scores = materialize(scores.groupBy("tag").agg(F.max("score").alias("score")))
    release(checkpoint)
    return scores


def personalised_pagerank(
    baskets: Baskets, source: str = ANCHOR_TAG, steps: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute personalised PageRank from ``source``, weighting edges by co-occurrence count.

    In each iteration every tag distributes a ``damping`` fraction of its ``score`` to its
    neighbours, and the source receives the rest. Tags without ``links`` are excluded.
    """
    linked = baskets.memberships().filter(F.col("size") > 1)
    weight = F.sum(F.col("posts") * (F.col("size") - 1)).alias("weight")
    nodes = linked.groupBy(F.col("tag").alias("name")).agg(
        weight, F.count("*").alias("baskets")
    )
    # Encode tags as numeric IDs until the final join, as IDs are much cheaper to shuffle than names.
    node_id = F.when(F.col("name") == source, _ORIGIN).otherwise(
        F.monotonically_increasing_id()
    )
    nodes = measure(nodes.withColumn("tag", node_id))
    encoded = lookup_join(
        linked.withColumnRenamed("tag", "name"), nodes, "name", uses="baskets"
    )
    memberships = measure(encoded.drop("name"))
    return (
        _node_degrees(memberships.frame)
        .join(_iterate_pagerank(memberships, steps, damping), "tag")
        .join(nodes.frame, "tag")
        .select(F.col("name").alias("tag"), "links", "score")
    )
