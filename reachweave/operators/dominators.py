"""Graph dominators: nodes that lie on every path from the origins to another node."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachweave.plans.joins import lookup_endpoints
from reachweave.plans.propagation import Label, propagate
from reachweave.plans.workspace import Sized, aggregate


def count_dominated_nodes(origins: Sized, edges: Sized) -> DataFrame:
    """Return each dominator `node` with `cut_off`, the number of other nodes no origin can reach without it.

    A node's candidate dominators (`gates`) are the nodes on one shortest path to it. An edge from a
    node whose own path diverges at some position bypasses all candidates from that position on, and a
    bypass propagates along every edge whose endpoints share the candidate. Candidates that are never
    bypassed are the dominators. This takes two traversals rather than one per removed node.
    """
    workspace = edges.workspace
    path_label = Label(
        "way",
        send="struct(way.hops + 1 AS hops, array_append(way.gates, src) AS gates)",
    )
    seeds = origins.select(
        "node", "struct(0 AS hops, cast(array() AS array<bigint>) AS gates) AS way"
    )
    shortest_paths = (
        propagate(seeds, edges, [path_label]).select("node", "way.gates").save()
    )

    reachable_edges = lookup_endpoints(
        edges.where("src <> dst"), shortest_paths
    ).select(
        "src",
        "dst",
        "size(array_intersect(dst_gates, array_append(src_gates, src))) AS shared_gates",
        "size(dst_gates) AS all_gates",
    )
    reachable_edges = reachable_edges.save()
    bypass_starts_df = aggregate(
        reachable_edges.df.where("shared_gates < all_gates"),
        ["dst", "all_gates"],
        "min(shared_gates) AS first_place",
    )
    positions_df = bypass_starts_df.selectExpr(
        "explode(sequence(first_place, all_gates - 1)) AS place", "dst AS node"
    )
    bypass_seeds = workspace.save(positions_df)
    bypassed = propagate(
        bypass_seeds, reachable_edges, keys=["place"], condition="place < shared_gates"
    )

    candidates_df = shortest_paths.df.selectExpr(
        "node", "posexplode(gates) AS (place, gate)"
    )
    dominators_df = candidates_df.join(bypassed.df, ["node", "place"], "anti")
    return aggregate(
        dominators_df.selectExpr("gate AS node"), ["node"], "count(1) AS cut_off"
    )
