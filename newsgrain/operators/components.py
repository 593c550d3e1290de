"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.sources.tables import shared_root

# Small edge tables are read back in few partitions, so that a round writes few tiny files.
EDGES_PER_PARTITION = 200_000


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """(within..., node, component): the smallest node that each node can reach.

    edges: (within..., a, b) of any orderable node type; graphs with different
    `within` values are kept apart. Loops, repeats and rows with a null end add
    nothing; nodes without an edge to another node are not returned.

    Stars are contracted until nothing changes: each node first hands its larger
    neighbours to its smallest one, then each node hands its smaller neighbours
    to the smallest of them. A chain of n nodes takes about log n rounds, and the
    edge table never grows. Each round is checkpointed, so the lineage stays
    short and a lost executor costs one round.
    """
    keys = list(within)
    shared_root(edges.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(*keys, F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while True:
        links = links.coalesce(1 + state[0] // EDGES_PER_PARTITION)
        links = _small_star(_large_star(links, keys), keys).checkpoint()
        previous, state = state, _state(links)
        if state == previous:
            break
    members = links.select(*keys, F.col("high").alias("node"), F.col("low").alias("component"))
    centres = links.select(*keys, F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(centres)


def _state(links: DataFrame) -> tuple:
    """Equal for equal edge tables (up to a hash collision)."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*links.columns))).first())


def _large_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.select(*keys, F.col("high").alias("centre"), F.col("low").alias("other")).unionByName(
        links.select(*keys, F.col("low").alias("centre"), F.col("high").alias("other"))
    )
    smallest = both.groupBy(*keys, "centre").agg(F.least(F.col("centre"), F.min("other")).alias("smallest"))
    return (
        both.where(F.col("other") > F.col("centre"))
        .join(smallest, [*keys, "centre"])
        .select(*keys, F.col("other").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(*keys, "high").agg(F.min("low").alias("smallest"))
    moved = (
        links.join(smallest, [*keys, "high"])
        .where(F.col("low") != F.col("smallest"))
        .select(*keys, F.col("low").alias("high"), F.col("smallest").alias("low"))
    )
    return moved.unionByName(smallest.select(*keys, "high", F.col("smallest").alias("low"))).distinct()
