"""Operators for deep, narrow hierarchies, where traversing one hop per pass would take hundreds of passes.

Edges point from child to parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachweave.operators.relations import (
    PAIR_COLUMNS,
    bidirectional_edges,
    degrees,
    nodes,
)
from reachweave.operators.search import nearest, reach_from
from reachweave.plans.joins import join, lookup, lookup_endpoints
from reachweave.plans.workspace import Sized, aggregate

# Pointer jumps per pass. Each pass multiplies the distance covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3

# A node with more parents than this is searched once, rather than once per descendant.
MANY_PARENTS = 64


def find_roots(edges: Sized) -> DataFrame:
    """Return every `node` with its nearest `root` and its `depth`, or nulls if it only leads to cycles.

    Single-parent chains are first compressed by pointer jumping, so the search for the nearest
    root visits only branch nodes. The state never exceeds one row per node.
    """
    chains = _find_chain_ends(edges)
    branch_nodes = chains.where("hops = 0").select("node AS src")
    chain_ends = chains.where("ended").select("node AS dst", "ahead", "hops")
    branch_edges = lookup(
        lookup(edges, branch_nodes, ["src"], "semi"), chain_ends, ["dst"]
    )
    shortcuts = branch_edges.select("src", "ahead AS dst", "hops + 1 AS length").save()
    nearest_roots = nearest(chains.where("is_root"), shortcuts).select(
        "node AS ahead", "target", "hops AS rest"
    )
    return lookup(chains, nearest_roots, ["ahead"], "left").df.selectExpr(
        "node", "target AS root", "hops + rest AS depth"
    )


def find_nearest_common_ancestors(pairs: Sized, edges: Sized) -> Sized:
    """Given distinct pairs, find the common ancestor (`meeting_node`) that minimises `src_hops + dst_hops`.

    Ties are broken by smallest ID, and each endpoint is its own ancestor at 0 hops. Pairs with no common
    ancestor are omitted. The search visits only the endpoints and their ancestors. It stops at nodes
    with many parents: each of these is searched once and acts as a proxy for all its descendant endpoints.
    """
    workspace = edges.workspace
    node_degrees = degrees(edges).save(hubs=f"count_if(out_degree > {MANY_PARENTS})")
    pairs = lookup_endpoints(
        pairs.select(*PAIR_COLUMNS), node_degrees.select("node"), "semi"
    ).save()
    query_nodes = nodes(pairs).save()
    if not node_degrees.metrics["hubs"]:
        return _match_nearest_ancestors(pairs, _find_ancestors(query_nodes, edges))

    hubs = node_degrees.where(
        f"out_degree > {MANY_PARENTS}", rows=node_degrees.metrics["hubs"]
    ).select("node")
    local_ancestors = _find_ancestors(
        query_nodes, lookup(edges, hubs.rename(node="src"), ["src"], "anti").save()
    )
    reached_hubs = lookup(
        local_ancestors, hubs.rename(node="dst"), ["dst"], "semi"
    ).save()
    ancestors = lookup(local_ancestors, hubs.rename(node="src"), ["src"], "anti").union(
        _find_ancestors(reached_hubs.select("dst AS node").distinct().save(), edges)
    )
    proxies = reached_hubs.union(local_ancestors.where("hops = 0")).distinct().save()
    candidates = pairs
    for endpoint in PAIR_COLUMNS:
        endpoint_proxies = proxies.select(
            f"src AS {endpoint}",
            f"dst AS {endpoint}_stand_in",
            f"hops AS {endpoint}_before",
        )
        candidates = workspace.save(join(candidates, endpoint_proxies, [endpoint]))
    candidates = candidates.rename(
        src="first", dst="second", src_stand_in="src", dst_stand_in="dst"
    )
    matches = lookup(
        candidates,
        _match_nearest_ancestors(
            candidates.select(*PAIR_COLUMNS).distinct().save(), ancestors.save()
        ),
        PAIR_COLUMNS,
    )
    paths_df = matches.df.selectExpr(
        "first",
        "second",
        "meeting_node",
        "src_before + src_hops",
        "dst_before + dst_hops",
    )
    return _select_best_per_pair(paths_df, pairs)


def _find_ancestors(start_nodes: Sized, edges: Sized) -> Sized:
    """Return (`src`, `dst`, `hops`) rows pairing each start node with itself and each of its ancestors."""
    ancestors = (
        reach_from(start_nodes, edges)
        .select("origin AS src", "node AS dst", "hops")
        .where("src <> dst")
    )
    return ancestors.union(
        start_nodes.select("node AS src", "node AS dst", "0L AS hops")
    ).save()


def _select_best_per_pair(paths_df: DataFrame, pairs: Sized) -> Sized:
    """Select the (src, dst, common ancestor, src hops, dst hops) row with the fewest total hops per pair."""
    columns = ["meeting_node", "src_hops", "dst_hops"]
    shortest_expr = f"min(struct(src_hops + dst_hops, {', '.join(columns)})) AS best"
    shortest_df = aggregate(
        paths_df.toDF(*PAIR_COLUMNS, *columns), PAIR_COLUMNS, shortest_expr
    )
    return Sized(shortest_df, pairs.rows, pairs.workspace).select(
        *PAIR_COLUMNS, *(f"best.{name}" for name in columns)
    )


def _match_nearest_ancestors(pairs: Sized, ancestors: Sized) -> Sized:
    """Find each pair's nearest common ancestor, expanding only the endpoint with fewer ancestors."""
    workspace = pairs.workspace
    ancestor_counts = (
        ancestors.rename(src="node")
        .aggregate(["node"], "count(1) AS above")
        .at_most(2 * pairs.rows)
    )
    oriented_pairs = lookup_endpoints(pairs, ancestor_counts).select(
        "src",
        "dst",
        "if(src_above <= dst_above, src, dst) AS near",
        "if(src_above <= dst_above, dst, src) AS far",
    )
    candidates = workspace.save(
        join(
            oriented_pairs,
            ancestors.select("src AS near", "dst AS node", "hops AS near_hops"),
            ["near"],
        )
    )
    common_ancestors = lookup(
        candidates,
        ancestors.select("src AS far", "dst AS node", "hops AS far_hops"),
        ["far", "node"],
    )
    hop_exprs = (
        f"if(near = {endpoint}, near_hops, far_hops)" for endpoint in PAIR_COLUMNS
    )
    return _select_best_per_pair(
        common_ancestors.df.selectExpr(*PAIR_COLUMNS, "node", *hop_exprs), pairs
    )


def _find_chain_ends(edges: Sized) -> Sized:
    """Return every `node` with its nearest branch node or root (`ahead`), possibly itself, and the `hops` to it.

    `ended` is false for a chain that enters a cycle with no branch node. Distances to a chain end are
    contiguous, so iteration has converged once a pass resolves no new chains.
    """
    parents = bidirectional_edges(edges).select(
        "src AS node", "if(backward, NULL, dst) AS parent"
    )
    pointers = parents.aggregate(
        ["node"], "count(parent) AS parents", "min(parent) AS parent"
    ).select(
        "node",
        "parents = 0 AS is_root",
        "if(parents = 1, parent, node) AS ahead",
        "bigint(parents = 1) AS hops",
        "parents <> 1 AS ended",
    )
    chains = pointers.save(ended="count_if(ended)")
    prev_ended_count = 0
    while prev_ended_count < chains.metrics["ended"] < chains.rows:
        next_pointers = chains.select(
            "node AS ahead", "ahead AS further", "hops AS more", "ended AS ends"
        )
        next_chains = chains
        for _ in range(JUMPS_PER_PASS):
            next_chains = lookup(next_chains, next_pointers, ["ahead"]).select(
                "node",
                "is_root",
                "further AS ahead",
                "hops + more AS hops",
                "ends AS ended",
            )
        prev_chains = chains
        chains = next_chains.save(ended="count_if(ended)")
        prev_ended_count = prev_chains.metrics["ended"]
        edges.workspace.discard(prev_chains)
    return chains
