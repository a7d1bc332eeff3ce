"""Iterative graph algorithms on DataFrames: weighted PageRank, connected
components and reach within two hops.

Each iteration is a join of the current node values with the edge list and a
grouped aggregate, so work is spread by node and edge key.  Lineage is cut
every few iterations with ``checkpoint()`` into the session's checkpoint
folder, which must be shared storage on a cluster; that also lets a job that
loses an executor resume from the last checkpoint rather than from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import shared_dir


def _bit(position) -> F.Column:
    """A long with only the given bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank with edge weights and dangling mass spread evenly.

    ``nodes(node)``, ``edges(src, dst, weight)``.  Iterates
    ``s(v) = (1-d)/N + d * (sum_u s(u) w(u,v)/W(u) + dangling/N)`` until the
    largest change in one iteration is below ``tolerance`` (tested every
    ``check_every`` iterations, so it may run a few more).  Returns
    ``(node, score)``.

    Every node also links to itself with share 0, so one join and one grouped
    aggregate per iteration carry both the inflow and the node's previous
    score; each iteration reads the previous one once and the plan grows
    linearly between checkpoints.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score")).limit(0)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = edges.join(out_weight, on="src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"), F.lit(False).alias("is_self")
    )
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("is_self"))
    links = _cut(shares.unionByName(selves))
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    scores = nodes.join(has_out, on="node", how="left").select(
        "node",
        F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("score"),
        F.lit(None).cast("double").alias("change"),
    )
    scores = _cut(scores)
    teleport = (1.0 - damping) / n
    everything = Window.partitionBy()
    iterations = 0
    while iterations < max_iterations:
        for _ in range(check_every):
            spread = (
                scores.join(links, scores["node"] == links["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.sum(F.col("score") * F.col("share")).alias("inflow"),
                    F.max(F.when(F.col("is_self"), F.col("score"))).alias("previous"),
                    F.max(F.when(F.col("is_self"), F.col("has_out"))).alias("has_out"),
                )
            )
            dangling = F.sum(F.when(~F.col("has_out"), F.col("previous"))).over(everything)
            new_score = F.lit(teleport) + F.lit(damping) * (
                F.col("inflow") + F.coalesce(dangling, F.lit(0.0)) / F.lit(float(n))
            )
            scores = spread.select("node", "has_out", new_score.alias("score"), "previous").select(
                "node", "has_out", "score", F.abs(F.col("score") - F.col("previous")).alias("change")
            )
            iterations += 1
        scores = _cut(scores)
        largest = scores.agg(F.max("change")).first()[0]
        if largest is not None and largest < tolerance:
            return scores.select("node", "score")
    raise RuntimeError(f"scores still change by {largest} after {max_iterations} iterations; wanted {tolerance}")


def connected_components(nodes: DataFrame, edges: DataFrame, check_every: int = 4) -> DataFrame:
    """Smallest node id reachable from each node, ignoring edge direction.

    ``nodes(node)``, ``edges(src, dst)``.  Minimum-label propagation: every
    node takes the smallest label among itself and its neighbours until no
    label changes; the number of rounds is the graph's diameter.  Each node
    also links to itself, so one join and one grouped minimum per round carry
    the node's own label too.  Returns ``(node, component)``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    links = _cut(both.unionByName(selves).distinct())
    labels = _cut(nodes.select("node", F.col("node").alias("component"), F.lit(True).alias("changed")))
    while True:
        for _ in range(check_every):
            labels = (
                labels.join(links, labels["node"] == links["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.min("component").alias("component"),
                    F.max(F.when(F.col("src") == F.col("dst"), F.col("component"))).alias("previous"),
                )
                .select("node", "component", (F.col("component") != F.col("previous")).alias("changed"))
            )
        labels = _cut(labels)
        if labels.where(F.col("changed")).limit(1).count() == 0:
            return labels.select("node", "component")


def inner_nodes(roots: DataFrame, edges: DataFrame, check_every: int = 3) -> DataFrame:
    """Nodes that others hang on in a tree of shortest ways from the roots, as ``(node)``.

    ``roots(node)`` holds one node of each connected part, ``edges(src, dst)`` every edge in both
    directions.  A node that is not returned is a leaf of its part's tree, so the part
    stays connected without it.
    """
    edges = _cut(edges)
    nodes = edges.select(F.col("src").alias("node")).distinct().join(roots.withColumn("depth", F.lit(0)), "node", "left")
    depths = _cut(nodes)
    while not depths.where(F.col("depth").isNull()).isEmpty():
        for _ in range(check_every):
            reached = depths.join(edges, depths["node"] == edges["src"]).select(F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"))
            depths = depths.unionByName(reached).groupBy("node").agg(F.min("depth").alias("depth"))
        depths = _cut(depths)
    above = depths.select(F.col("node").alias("src"), F.col("depth").alias("above"))
    ways = edges.join(above, "src").join(depths.withColumnRenamed("node", "dst"), "dst").where(F.col("above") == F.col("depth") - 1)
    return ways.groupBy("dst").agg(F.min("src").alias("node")).select("node").distinct()


def two_hop_reach(edges: DataFrame, word_bits: int = 64) -> DataFrame:
    """Per source node: distinct direct targets and distinct nodes within two hops (itself excluded).

    ``edges(src, dst)`` must be distinct.  Target sets are held as bitmaps cut
    into 64-bit words: each node's direct targets become ``(node, word,
    bits)`` rows, and a source's two-hop set is the bitwise OR of its
    neighbours' words.  Work grows with edges times nodes / 64, never with the
    pairs of in- and out-edges at a hub.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    index = nodes.select("node", (F.row_number().over(Window.orderBy("node")) - 1).alias("idx"))
    index = _cut(index)
    targets = edges.join(index.select(F.col("node").alias("dst"), F.col("idx").alias("dst_idx")), on="dst")
    words = targets.groupBy("src", (F.col("dst_idx") / word_bits).cast("long").alias("word")).agg(
        F.bit_or(_bit(F.col("dst_idx") % word_bits)).alias("bits")
    )
    words = _cut(words)
    # Reach through a neighbour: the neighbour's own target words.
    via = edges.join(words.withColumnRenamed("src", "dst"), on="dst").select("src", "word", "bits")
    reach = words.unionByName(via).groupBy("src", "word").agg(F.bit_or("bits").alias("bits"))
    own = index.select(
        F.col("node").alias("src"),
        (F.col("idx") / word_bits).cast("long").alias("word"),
        _bit(F.col("idx") % word_bits).alias("self_bit"),
    )
    reach = reach.join(own, on=["src", "word"], how="left").select(
        "src", F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce(F.col("self_bit"), F.lit(0).cast("long"))))).alias(
            "n"
        )
    )
    two = reach.groupBy("src").agg(F.sum("n").cast("long").alias("two_legs"))
    one = edges.groupBy("src").agg(F.count(F.lit(1)).alias("one_leg"))
    return one.join(two, on="src", how="left").select(
        "src", "one_leg", F.coalesce("two_legs", F.lit(0).cast("long")).alias("two_legs")
    )
