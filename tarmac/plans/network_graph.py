"""The route network as a graph: hub importance, connected parts and two-leg reach.

Flights are first folded into one weighted edge per directed airport pair,
so the iterative work runs on the route network (hundreds of airports,
thousands of routes), not on flight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components, inner_nodes, two_hop_reach, weighted_pagerank
from tarmac.operators.ranking import rank_rows
from tarmac.sources.tables import shared_dir


def route_edges(flights: DataFrame, origin: str = "ORIGIN_AIRPORT", destination: str = "DESTINATION_AIRPORT") -> DataFrame:
    """Directed edges ``(src, dst, weight)``: flights per pair with both ends known."""
    o, d = F.col(origin), F.col(destination)
    return (
        flights.where(o.isNotNull() & d.isNotNull())
        .groupBy(o.alias("src"), d.alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def airport_nodes(flights: DataFrame) -> DataFrame:
    """Every airport named as an origin or a destination, also where the other end is unknown."""
    ends = F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    return flights.select(F.explode(ends).alias("node")).where(F.col("node").isNotNull()).distinct()


def airport_hub_rank(flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Airports ranked by weighted PageRank over routes, weights being flight counts."""
    edges = route_edges(flights)
    scores = weighted_pagerank(airport_nodes(flights), edges, damping=damping, tolerance=tolerance)
    named = scores.select(F.col("node").alias("iata_code"), "score")
    ranked = rank_rows(named, [("score", True), ("iata_code", False)], name="position")
    return ranked.select("iata_code", "score", "position")


def route_network_components(flights: DataFrame) -> DataFrame:
    """Each airport's connected part of the network (direction ignored) and the part's size.

    A part is named by its smallest airport code.
    """
    edges = route_edges(flights)
    labels = connected_components(airport_nodes(flights), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="component").select(F.col("node").alias("iata_code"), "component", "size")


def airport_two_leg_reach(f: DataFrame) -> DataFrame:
    """Per origin of an operated route: airports reachable nonstop and with at most one connection."""
    operated = f.where(F.col("cancelled") == 0)
    edges = route_edges(operated, "origin_airport", "destination_airport").select("src", "dst")
    reach = two_hop_reach(edges)
    return reach.select(F.col("src").alias("iata_code"), "one_leg", "two_legs")


def critical_airports(flights: DataFrame, min_flights: int = 50) -> DataFrame:
    """Airports whose closure would cut others off, with the parts that remain and the airports outside the largest.

    Two airports are linked by at least ``min_flights`` flights, both directions together.  Only
    airports that others hang on in a tree of shortest ways from the best linked one can cut
    any off.  Each of these is closed in a copy of its part of the network, and the
    connected parts of all copies are found at once, so the copies are spread over the tasks.
    """
    shared_dir(flights.sparkSession)
    ends = [end("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias(name) for end, name in ((F.least, "src"), (F.greatest, "dst"))]
    known = flights.where(F.col("ORIGIN_AIRPORT") != F.col("DESTINATION_AIRPORT"))
    links = known.groupBy(*ends).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_flights)
    links = links.select("src", "dst").checkpoint()
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    parts = connected_components(nodes.select("node"), links)
    roots = parts.join(nodes, "node").groupBy("component").agg(F.max(F.struct("links", "node"))["node"].alias("node"))
    inner = inner_nodes(roots.select("node"), both).join(nodes.where(F.col("links") > 1), "node", "left_semi")
    closed = parts.join(inner, "node").select(F.col("node").alias("closed"), "component").checkpoint()

    def copy(*ends: str) -> DataFrame:
        """Nodes or links once for each airport closed in their part, without those at that airport."""
        rows = both if len(ends) > 1 else nodes.withColumnRenamed("node", ends[0])
        copies = rows.join(parts.withColumnRenamed("node", ends[0]), ends[0]).join(closed, "component")
        for end in ends:
            copies = copies.where(F.col(end) != F.col("closed"))
        return copies.select(*[F.struct("closed", F.col(end).alias("airport")).alias(end) for end in ends])

    remaining = connected_components(copy("node"), copy("src", "dst"))
    sizes = remaining.groupBy(F.col("node.closed").alias("iata_code"), "component").agg(F.count(F.lit(1)).alias("size"))
    pieces = sizes.groupBy("iata_code").agg(F.count(F.lit(1)).alias("pieces"), (F.sum("size") - F.max("size")).alias("cut_off"))
    return pieces.where(F.col("pieces") > 1)
