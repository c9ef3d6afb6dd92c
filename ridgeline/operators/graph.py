"""Graph jobs on edge tables: connected components and PageRank.

Both iterate DataFrame joins and aggregates until a fixed point.  Connected components use the
alternating large-star / small-star rounds of Kiveris et al. (2014), whose round count grows with the
logarithm of the graph size rather than its diameter.  Each iteration's result is written
with ``checkpoint()`` to the cluster's checkpoint folder, which keeps the plan small, lets a lost
executor be recovered from the last iteration instead of the first, and costs one extra write per
iteration.  The only values that reach the Spark driver are per-iteration scalars (rows changed,
rank mass), never the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.context import shared_root
from ridgeline.operators.skew import join_groups


def _reliable(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    Connectivity equals that of linking all members pairwise, with one edge per membership instead
    of one per pair; the per-group minimum is a partial aggregate, so a huge group is no hot spot.
    """
    pairs = memberships.select(group, member).filter(F.col(member).isNotNull()).distinct()
    hub = pairs.groupBy(group).agg(F.min(member).alias("_hub"), F.count(F.lit(1)).alias("_size"))
    return (join_groups(pairs.filter(F.col(group).isNotNull()), hub, group, member, "_size")
            .select(F.col(member).alias("src"), F.col("_hub").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def _undirected(df: DataFrame) -> DataFrame:
    """Edges as (u, v) with u < v, self-loops and repeats removed."""
    return (df.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest member of that node's neighbourhood."""
    both = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count(F.lit(1)).alias("size"))
    return _undirected(join_groups(both.filter(F.col("b") > F.col("a")), smallest, "a", "b")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("v").alias("a")).agg(F.min("u").alias("m"), F.count(F.lit(1)).alias("size"))
    moved = (join_groups(edges.select("u", F.col("v").alias("a")), smallest, "a", "u")
             .select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _undirected(moved.unionByName(smallest.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, component, component_size`` of an undirected graph (alternating large-star and
    small-star rounds, which converge in a logarithmic number of rounds even on long paths).

    ``edges`` has ``src, dst``; ``nodes`` has ``node`` (isolated nodes are their own component).  At
    the fixed point every component is a star around its smallest node, which labels the component.
    Each round is checkpointed; convergence is detected by comparing edge counts and contents.
    """
    current = _reliable(_undirected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    size = current.count()
    for _ in range(max_rounds):
        new = _reliable(_small_star(_large_star(current)))
        new_size = new.count()
        if new_size == size and new.exceptAll(current).limit(1).count() == 0:
            current = new
            break
        current, size = new, new_size
    else:
        raise RuntimeError("connected components did not converge")
    centre = current.select(F.col("v").alias("node"), F.col("u").alias("label"))
    labels = (nodes.select("node").distinct().join(centre, "node", "left")
              .select("node", F.coalesce("label", "node").alias("label")))
    labels = _reliable(labels)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return join_groups(labels, sizes, "label", "node", "component_size").select("node", F.col("label").alias("component"), "component_size")


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iterations: int = 500) -> DataFrame:
    """``node, rank``: the fixed point of weighted PageRank with uniform teleport.

    ``edges`` has ``src, dst, weight``; a node without out-edges spreads its rank uniformly.
    r(b) = (1 - d)/V + d * (sum_a r(a) w(a,b)/out(a) + dangling/V).  Iterates until the L1 change
    falls below ``tol``; each iteration is one join, one aggregate and one scalar action (the L1
    change and the rank mass of nodes without out-edges).
    """
    nodes = _reliable(nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()))
    v = nodes.count()
    if v == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # What is sent in every iteration are numbers in place of names, and plain weights, which compress well.
    links = _reliable(edges.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("a")), "src")
                      .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("b")), "dst", "left").select("a", "b", "weight"))
    out = links.groupBy("a").agg(F.sum("weight").alias("out"))
    ranks = _reliable(nodes.join(out, F.col("id") == F.col("a"), "left").select("id", "out", F.lit(1.0 / v).alias("rank")))
    unlinked = F.sum(F.when(F.col("out").isNull(), F.col("rank")).otherwise(0.0)).alias("dangling")
    dangling = ranks.agg(unlinked).first()[0] or 0.0
    for _ in range(max_iterations):
        shares = ranks.filter("out is not null").select(F.col("id").alias("a"), (F.col("rank") / F.col("out")).alias("share"))
        contrib = links.join(shares, "a").groupBy("b").agg(F.sum(F.col("share") * F.col("weight")).alias("_in"))
        base = (1.0 - damping) / v + damping * dangling / v
        new = _reliable(ranks.join(contrib, F.col("id") == F.col("b"), "left").select(
            "id", "out", (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"), F.col("rank").alias("_old")))
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"), unlinked).first()
        ranks, dangling = new.drop("_old"), float(stats["dangling"] or 0.0)
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    return nodes.join(ranks, "id").select("node", "rank")
