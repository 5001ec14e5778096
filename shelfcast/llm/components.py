"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from shelfcast.storage import materialize

_NUM_SALTS = 64


def with_group_minimum(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    *,
    drop_lone: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the minimum of ``value_col`` for each ``key_col`` group.

    With ``drop_lone``, keys with only one distinct value are dropped. Rows are salted by value to
    reduce join skew. A bitmask tracks the salts used by each key, so the aggregate is replicated
    only for those salts and small groups cost no more than they would unsalted.
    """
    salted = df.withColumn("salt", pmod(F.hash(value_col), lit(_NUM_SALTS)))
    groups = salted.groupBy(key_col).agg(
        F.min(value_col).alias(output_col),
        F.max(value_col).alias("maximum"),
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
    )
    if drop_lone:
        groups = groups.filter(col(output_col) != col("maximum"))
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    replicated = groups.select(key_col, output_col, explode(used_salts).alias("salt"))
    return salted.join(replicated, [key_col, "salt"]).drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest reachable node id (the root).

    ``edges`` has two columns of node ids; direction and duplicates are ignored. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until the graph is a star forest, which in
    practice takes a logarithmic number of iterations. The edge count never grows, and each
    iteration is materialized.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return (
        pairs.select(greatest("a", "b"), least("a", "b")).toDF("high", "low").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    aggregates = F.min("neighbour").alias("least"), count("*").alias("degree")
    nodes = _symmetrize_edges(edges).groupBy("node").agg(*aggregates)
    return nodes.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_minimum(
        _symmetrize_edges(edges), "node", "neighbour", "least"
    )
    new_edges = neighbours.filter("neighbour > node").select(
        "neighbour", least("node", "least")
    )
    return new_edges.toDF("high", "low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_minimum(edges, "high", "low", "least")
    return _canonicalize_edges(
        neighbours.select(explode(array("high", "low")), "least")
    )
