"""Connected components of a graph of any size and diameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.scratch import materialize, release


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge ``a, b`` in both directions as ``node, other``, keeping any extra columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def _merge_with_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hashing node among itself and its neighbours (``into``)."""

    def build_sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("hash"),
            F.col(col_name).alias("name"),
        )

    representative = F.min(F.least(build_sort_key("node"), build_sort_key("other")))[
        "name"
    ]
    return symmetrize_edges(edges).groupBy("node").agg(representative.alias("into"))


def _contract_graph(edges: DataFrame, mapping: Measured) -> DataFrame:
    """Relabel edge endpoints using ``mapping``, then drop self-loops and duplicate edges."""
    edges = lookup_join(edges, mapping.renamed(node="a", into="x"), "a")
    edges = lookup_join(edges, mapping.renamed(node="b", into="y"), "b").filter(
        F.col("x") != F.col("y")
    )
    return edges.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with its ``component``, identified by one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into
    neighbours chosen by a reseeded hash, shrinking each component by a constant factor. The number
    of iterations is thus logarithmic even for one long chain, and each is cheaper than the last.
    """
    remaining = measure(edges.select("a", "b"))
    mappings = []
    while remaining.rows or not mappings:
        mappings.append(
            measure(_merge_with_neighbours(remaining.frame, seed=len(mappings)))
        )
        previous = remaining
        remaining = measure(_contract_graph(remaining.frame, mappings[-1]))
        release(previous.frame)

    labels = mappings[0].frame.withColumnRenamed("into", "component")
    for mapping in mappings[1:]:
        joined = lookup_join(
            labels, mapping.renamed(node="component"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("into", "component").alias("component")
        )
    labels = materialize(labels)
    release(remaining.frame, *(mapping.frame for mapping in mappings))
    return labels
