"""Connected components of an undirected edge list.

The alternating *large-star* / *small-star* method (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) converges in
O(log^2 n) rounds. Each round is a few joins and ``min`` aggregates on the
vertex, so no vertex's neighbourhood is ever gathered into one row. Lineage
is cut after each round with a reliable checkpoint in the session's
checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusweave.session import saved

MAX_ROUNDS = 100


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least member of u's closed
    neighbourhood. ``links`` and the result hold each link once, as
    ``src > dst``."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    out = both.where(F.col("dst") > F.col("src")).join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return out.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    low = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(low, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``vertex, component`` for every vertex that ``edges`` (columns ``src``
    and ``dst`` of one orderable type) links to another one; ``component`` is
    the least vertex of its component. ``edges`` is read once."""
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    links = saved(edges.where(F.col("src") != F.col("dst")).select(larger, smaller).distinct())
    digest = None
    for _ in range(max_rounds):
        links = saved(_small_star(_large_star(links)))
        # Both steps leave a set of stars as it is, so the links have settled
        # once a round ends with the links it began with.
        last, digest = digest, links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if digest == last:
            break
    else:
        raise RuntimeError("connected components did not converge")
    centres = links.select(F.col("dst").alias("vertex"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("vertex"), F.col("dst").alias("component")).unionByName(centres)
