"""Strongly and weakly connected components, in space that scales with edges rather than reachable pairs.

All functions return every `node` with its `component`, identified by its minimum node ID, and the
`component_size`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from reachweave.operators.relations import bidirectional_edges, degrees, nodes
from reachweave.operators.search import spread
from reachweave.operators.short_lists import BoundedReachLists
from reachweave.plans.joins import lookup, lookup_endpoints
from reachweave.plans.propagation import Label, Propagation
from reachweave.plans.workspace import MaterializedTable, Sized

# Number of random node orderings evaluated together in each sweep for strongly connected components.
ORDERS_PER_SWEEP = 4


def strong_components(
    edges: Sized, reach_lists: BoundedReachLists
) -> MaterializedTable:
    """Compute strongly connected components from the graph's completed bounded reach lists.

    Nodes on cycles share a component if and only if their lists contain the same nodes, so such a component
    is no larger than a list. Components containing an overflowed node are found by forward-backward sweeps
    instead. Outgoing edges of condensed islands are not required.
    """
    if condensed := reach_lists.condensed:
        reach_lists = reach_lists._replace(lists=condensed.other_lists)
    cyclic_nodes = reach_lists.lists.select(
        "src AS node", "sort_array(flatten(levels)) AS reached"
    ).where("array_contains(reached, node)")
    if reach_lists.overflowed.rows:
        cyclic_nodes = cyclic_nodes.save(pairs="coalesce(sum(size(reached)), 0)")
    members = (
        nodes(edges)
        .select("node", "node AS component", "1L AS component_size")
        .union(
            cyclic_nodes.select(
                "node",
                "min(node) OVER (PARTITION BY reached) AS component",
                "count(1) OVER (PARTITION BY reached) AS component_size",
            )
        )
    )
    if condensed:
        link_targets = condensed.links.select(
            "dst AS node", "dst AS component", "1L AS component_size"
        )
        members = members.union(condensed.members).union(link_targets)
    if reach_lists.overflowed.rows:
        candidates = _find_candidate_nodes(
            reach_lists.overflowed.rename(src="node"), cyclic_nodes
        )
        if candidates.rows > 1:
            # Non-candidates have no incoming edges after this semi join, so the sweeps prune them automatically.
            incoming_edges = lookup(
                edges, candidates.rename(node="dst"), ["dst"], "semi"
            )
            members = reduce(
                Sized.union, _iter_sweep_components(incoming_edges), members
            )
    return members.aggregate(
        ["node"], "min(component) AS component", "max(component_size) AS component_size"
    ).save()


def weak_components(edges: Sized) -> Sized:
    """Compute weakly connected components, ignoring edge direction.

    At each level, every node merges into the minimum-rank node in its neighbourhood under a new random ordering.
    The graph shrinks by a constant factor, so the number of levels is logarithmic in the component size,
    regardless of diameter (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    links = edges.select("src", "dst")
    levels: list[Sized] = []
    while links.rows or not levels:
        levels.append(_find_local_leaders(links, draw=len(levels)))
        cross_links = lookup_endpoints(links, levels[-1]).where(
            "src_leader <> dst_leader"
        )
        contracted = cross_links.select(
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        links = contracted.distinct().save()
    members = levels[-1].select("node", f"{len(levels)} AS level", "leader")
    for level in range(len(levels) - 1, 0, -1):
        final_leaders = members.select("node AS leader", "level", "leader AS top")
        members = lookup(levels[level - 1], final_leaders, ["leader"], "left").select(
            "node",
            f"coalesce(level, {level}) AS level",
            "coalesce(top, leader) AS leader",
        )
    return _assign_component_ids(members.save(), ["level", "leader"])


def _random_rank_sql(draw: int, node_expr: str) -> str:
    """Return a SQL expression for a node's rank in the random ordering seeded by `draw`.

    xxhash64 is injective on a single 64-bit value, so equal ranks imply the same node.
    """
    return f"xxhash64({draw}, {node_expr})"


def _find_local_leaders(links: Sized, draw: int) -> Sized:
    neighbours = bidirectional_edges(links).select("src", "dst")
    propagation = Propagation(neighbours, [Label("leader")])
    seeds = neighbours.select(
        "src AS node",
        f"least({_random_rank_sql(draw, 'src')}, {_random_rank_sql(draw, 'dst')}) AS leader",
    )
    for _ in propagation.passes(seeds):
        if propagation.hops:
            break
    return propagation.result().as_scan()


def _find_candidate_nodes(
    overflowed: Sized, cyclic_nodes: MaterializedTable
) -> MaterializedTable:
    """Return the overflowed nodes and the cyclic nodes that reach one, and so may share its component."""
    exploded_df = cyclic_nodes.df.selectExpr("node", "explode(reached) AS dst")
    pairs = Sized(
        exploded_df, cyclic_nodes.metrics["pairs"], cyclic_nodes.workspace, is_scan=True
    )
    upstream = lookup(pairs, overflowed.rename(node="dst"), ["dst"], "semi").select(
        "node"
    )
    return overflowed.union(upstream).distinct().save()


def _iter_sweep_components(edges: Sized) -> Iterator[Sized]:
    """Yield the strongly connected component members found by each sweep; acyclic nodes may be omitted.

    A sweep ranks the nodes randomly and computes each node's minimum upstream and downstream rank.
    When both belong to the same node, that pivot identifies the component. Members of a component
    always receive the same ranks, so an edge whose endpoints have different ranks cannot be on a cycle
    and is dropped before the next sweep.
    """
    remaining_edges = edges.select("src", "dst").where("src <> dst").save()
    for first_draw in count(0, ORDERS_PER_SWEEP):
        walk_counts = (
            degrees(remaining_edges)
            .where("in_degree > 0")
            .select("node", "double(in_degree) * out_degree AS walks")
        )
        walk_counts = walk_counts.save(
            inner="count_if(walks > 0)", busiest="max(struct(walks, node)).node"
        )
        inner_nodes = walk_counts.where(
            "walks > 0", rows=walk_counts.metrics["inner"]
        ).select("node")
        if not inner_nodes.rows:
            return
        sink_nodes = walk_counts.where(
            "walks = 0", rows=walk_counts.rows - inner_nodes.rows
        ).select("node")
        remaining_edges = _filter_inner_edges(inner_nodes, sink_nodes, remaining_edges)
        labels = _run_sweep(
            inner_nodes,
            remaining_edges,
            range(first_draw, first_draw + ORDERS_PER_SWEEP),
            walk_counts.metrics["busiest"],
        )
        yield _assign_component_ids(labels.where("draw IS NOT NULL"), ["draw", "pivot"])
        if not labels.metrics["open"]:
            return
        unassigned = labels.where("draw IS NULL", rows=labels.metrics["open"]).select(
            "node", "ranks"
        )
        remaining_edges = (
            lookup_endpoints(remaining_edges, unassigned)
            .where("src_ranks = dst_ranks")
            .select("src", "dst")
            .save()
        )


def _filter_inner_edges(
    inner_nodes: Sized, sink_nodes: Sized, edges: Sized
) -> MaterializedTable:
    """Return the edges between `inner_nodes`. Every `dst` is in one of the two sets, so join against the smaller."""
    outgoing_edges = lookup(edges, inner_nodes.rename(node="src"), ["src"], "semi")
    filter_nodes, join_type = (
        (sink_nodes, "anti")
        if sink_nodes.rows < inner_nodes.rows
        else (inner_nodes, "semi")
    )
    return (
        lookup(outgoing_edges, filter_nodes.rename(node="dst"), ["dst"], join_type)
        .select("src", "dst")
        .save()
    )


def _run_sweep(
    inner_nodes: Sized, edges: Sized, draws: range, hub_node: int
) -> MaterializedTable:
    """Return a hash of each node's `ranks`, and the first `draw` and `pivot` that resolve its component, if any.

    `hub_node` ranks first in every ordering. Otherwise, each lower rank that reached it would trigger
    another round of propagation through the surrounding graph.
    """
    orders = range(len(draws))
    # XOR with a constant keeps ranks unique, and this constant gives the hub node the minimum bigint.
    rank_exprs = (
        f"{_random_rank_sql(draw, 'node')} ^ {_random_rank_sql(draw, f'bigint({hub_node})')} ^ {-(2**63)}L"
        for draw in draws
    )
    ranked = inner_nodes.select(
        "node", *(f"{rank} AS rank_{order}" for order, rank in enumerate(rank_exprs))
    )
    seeds = ranked.select("false AS backward", "*").union(
        ranked.select("true AS backward", "*")
    )
    arcs = bidirectional_edges(edges, one_scan=True)
    min_ranks = spread(
        seeds, arcs, [Label(f"rank_{order}") for order in orders], keys=["backward"]
    )
    ranks_by_node = min_ranks.aggregate(
        ["node"],
        *(f"min(if(backward, NULL, rank_{order})) AS up_{order}" for order in orders),
        *(f"min(if(backward, rank_{order}, NULL)) AS down_{order}" for order in orders),
    )
    return ranks_by_node.select(
        "node",
        f"xxhash64({', '.join(f'up_{order}, down_{order}' for order in orders)}) AS ranks",
        f"CASE {' '.join(f'WHEN up_{order} = down_{order} THEN {draws[order]}' for order in orders)} END AS draw",
        f"CASE {' '.join(f'WHEN up_{order} = down_{order} THEN up_{order}' for order in orders)} END AS pivot",
    ).save(open="count_if(draw IS NULL)")


def _assign_component_ids(members: Sized, group_cols: list[str]) -> Sized:
    component_ids = members.aggregate(
        group_cols, "min(node) AS component", "count(1) AS component_size"
    )
    return lookup(members, component_ids, group_cols).select(
        "node", "component", "component_size"
    )
