"""Community detection on the hashtag co-occurrence graph.

Implements the Louvain method (Blondel et al., 2008): move nodes between communities while
modularity improves, contract each community into a single node, and repeat until convergence.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import sum_if
from tagatlas.operators.components import symmetrize_edges
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.scratch import materialize, materialize_with_metrics, release

# Each step moves only a subset of the nodes, so a single stalled step does not end a level.
_MAX_STALLED_STEPS = 2


def _sum_community_weights(edges: DataFrame, membership: Measured) -> DataFrame:
    """Sum the edge weights from each ``node`` to each ``candidate`` community."""
    assignments = membership.reshaped(membership.frame.select("node", "community"))
    neighbours = lookup_join(
        edges, assignments.renamed(node="other", community="candidate"), "other"
    )
    own_community = membership.frame.select("node", "community", F.lit(0))
    candidates = neighbours.select("node", "candidate", "together").union(own_community)
    return candidates.groupBy("node", "candidate").agg(F.sum("together").alias("tie"))


def _move_nodes(
    edges: DataFrame, membership: Measured, total_weight: int, step: int
) -> tuple[Measured, float]:
    """Move nodes to the neighbouring community with the highest modularity gain.

    Moving all nodes at once would make neighbours oscillate. A node may therefore always join a
    higher-volume community, but a lower-volume one only on about half of the steps. Also returns
    the modularity before the move, excluding the constant contribution of edges within nodes.
    """
    volumes = membership.frame.groupBy("community").agg(F.sum("degree").alias("volume"))
    volumes = membership.reshaped(volumes)
    candidates = lookup_join(
        lookup_join(_sum_community_weights(edges, membership), membership, "node"),
        volumes,
        "community",
    )
    candidates = lookup_join(
        candidates, volumes.renamed(community="candidate", volume="joined"), "candidate"
    )

    is_current = F.col("candidate") == F.col("community")
    degree = F.col("degree")
    volume_without_node = F.col("joined") - F.when(is_current, degree).otherwise(0)
    gain = F.col("tie") - degree / total_weight * volume_without_node
    has_higher_volume = F.struct("joined", "candidate") > F.struct(
        "volume", "community"
    )
    is_sampled = F.xxhash64(F.lit(step), "node") % 2 == 0
    best_candidate = F.max(F.struct(gain, is_current, "candidate"))["candidate"]
    node_modularity = (
        sum_if(is_current, F.col("tie") - degree / total_weight * F.col("volume"))
        / total_weight
    )
    updated, metrics = materialize_with_metrics(
        candidates.filter(is_current | has_higher_volume | is_sampled)
        .groupBy("node", degree)
        .agg(best_candidate.alias("community"), node_modularity.alias("merit")),
        modularity=F.round(F.sum("merit"), 9),
    )
    return membership.reshaped(updated), metrics["modularity"] or 0.0


def _optimize_modularity(
    edges: DataFrame, singletons: Measured, total_weight: int, tolerance: float
) -> Measured:
    """Return the best membership found by local moves, or ``singletons`` itself if none is better."""
    membership = singletons
    best = singletons
    best_modularity = float("-inf")
    best_step = 0
    for step in count():
        updated, modularity = _move_nodes(edges, membership, total_weight, step)
        stale = membership
        if modularity > best_modularity + tolerance:
            stale = best
            best = membership
            best_modularity = modularity
            best_step = step
        if stale is not singletons:
            release(stale.frame)
        if step - best_step == _MAX_STALLED_STEPS:
            release(updated.frame)
            return best
        membership = updated


def _contract_graph(edges: DataFrame, assignments: Measured) -> DataFrame:
    """Contract each community into one node, summing the edge weights between communities."""
    edges = lookup_join(
        edges, assignments.renamed(node="other", community="far"), "other"
    )
    cross_edges = lookup_join(edges, assignments, "node").filter(
        F.col("community") != F.col("far")
    )
    return (
        cross_edges.groupBy("community", "far")
        .sum("together")
        .toDF("node", "other", "together")
    )


def _init_singleton_communities(
    nodes: DataFrame, node_col: str, weight_col: str
) -> Measured:
    degrees = nodes.groupBy(F.col(node_col).alias("node")).agg(
        F.sum(weight_col).alias("degree")
    )
    return measure(degrees.withColumn("community", F.col("node")))


def _louvain(edges: DataFrame, total_weight: int, tolerance: float) -> Measured:
    """Run Louvain and return each ``node`` with its ``degree`` and ``community``."""
    membership = singletons = _init_singleton_communities(edges, "node", "together")
    intermediates = [singletons.frame]
    while (
        optimized := _optimize_modularity(edges, singletons, total_weight, tolerance)
    ) is not singletons:
        assignments = optimized.reshaped(optimized.frame.select("node", "community"))
        parents = assignments.renamed(node="community", community="home")
        remapped = lookup_join(membership.frame, parents, "community")
        membership = membership.reshaped(
            remapped.select("node", "degree", F.col("home").alias("community"))
        )
        edges = materialize(_contract_graph(edges, assignments))
        singletons = _init_singleton_communities(optimized.frame, "community", "degree")
        intermediates += [optimized.frame, edges, singletons.frame]
    membership = measure(membership.frame)
    release(*intermediates)
    return membership


def detect_tag_communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Group linked tags into communities, stopping once the modularity gain is at most ``tolerance``.

    Each ``community`` is named after its tag with the highest weighted degree. ``inside_share`` is
    the fraction of a tag's edge weight that falls within its community.
    """
    edges, metrics = materialize_with_metrics(
        symmetrize_edges(links), total=F.sum("together")
    )
    membership = _louvain(edges, metrics["total"], tolerance)
    communities = membership.frame.groupBy("community").agg(
        F.min(F.struct(-F.col("degree"), "node"))["node"].alias("name"),
        F.count("*").alias("size"),
    )
    node_weights = lookup_join(
        lookup_join(_sum_community_weights(edges, membership), membership, "node"),
        communities,
        "community",
    )
    return node_weights.filter(F.col("candidate") == F.col("community")).select(
        F.col("node").alias("tag"),
        F.col("name").alias("community"),
        F.col("size").alias("community_size"),
        (F.col("tie") / F.col("degree")).alias("inside_share"),
    )
