"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from gridlapse.runtime import materialize


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` with an edge to the lowest-hash node among itself and its neighbours."""

    def hash_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(iteration), endpoint).alias("lot"), col(endpoint).alias("node")
        )

    min_key = F.min(least(hash_key("a"), hash_key("b")))
    return edges.groupBy(col("a").alias("node")).agg(min_key["node"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .where(col("leader_a") != col("leader_b"))
        .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on an undirected edge (`a`, `b`) with its `component` representative.

    Each iteration shrinks the graph by a constant factor in expectation, so even a long path takes
    a logarithmic number of iterations, and a large component never has to fit in one task.
    """
    bidirectional = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    remaining_edges = materialize(edges.select(inline(bidirectional)))
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(_select_representatives(remaining_edges, len(mappings)))
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = (
            mapping.toDF("node", "leader")
            .join(labels.toDF("leader", "component"), "leader", "left")
            .select("node", coalesce("component", "leader").alias("component"))
        )
    return labels
