"""Graph searches from selected nodes. Cost scales with their reachable sets, not with the full transitive closure.

Origins and targets are tables of distinct `node` values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from reachweave.operators.relations import reverse_edges
from reachweave.operators.short_lists import shortcuts
from reachweave.plans.joins import lookup
from reachweave.plans.propagation import Label, propagate
from reachweave.plans.workspace import Sized

HOPS = Label("hops", send="hops + length")


def spread(
    seeds: Sized,
    edges: Sized,
    labels: Sequence[Label],
    keys: Sequence[str] = (),
    settled: Sized | None = None,
) -> Sized:
    """Propagate labels that use no edge attribute other than `length`.

    If that column is missing, edges have unit length and deep graphs are traversed using shortcut edges.
    """
    if "length" in edges.df.columns:
        return propagate(seeds, edges, labels, keys=keys, settled=settled)
    group_cols = [key for key in keys if key in edges.df.columns]
    unit_edges = edges.select(*group_cols, "src", "dst", "1 AS length")
    find_shortcuts = partial(shortcuts, edges, group_cols)
    return propagate(
        seeds,
        unit_edges,
        labels,
        keys=keys,
        settled=settled,
        find_shortcuts=find_shortcuts,
    )


def reach_from(origins: Sized, edges: Sized) -> Sized:
    """Return the minimum `hops` from each `origin` to every reachable `node`, including itself only via a cycle."""
    seeds = _first_hop_edges(origins, edges).select("origin", "node", "1L AS hops")
    return spread(seeds, edges, [HOPS], keys=["origin"])


def min_hops_from_origins(origins: Sized, edges: Sized) -> Sized:
    """Return the minimum `hops` from any origin to every reachable `node`; origins are at 0 hops."""
    return spread(origins.select("node", "0L AS hops"), edges, [HOPS])


def nearest(targets: Sized, edges: Sized) -> Sized:
    """Return the nearest `target` and its distance in `hops` for every `node` that can reach a target.

    Ties are broken by smallest id. Edges may have a positive `length`. A single multi-source search runs
    backward from all targets and keeps one row per node.
    """
    nearest_label = Label(
        "way", send="struct(way.hops + length AS hops, way.target AS target)"
    )
    seeds = targets.select("node", "struct(0L AS hops, node AS target) AS way")
    return spread(seeds, reverse_edges(edges), [nearest_label]).select(
        "node", "way.target", "way.hops"
    )


def lowest_cost(origins: Sized, edges: Sized) -> Sized:
    """Return the minimum `total` edge `cost` from each `origin` to every other reachable `node`.

    Costs must be non-negative.
    """
    seeds = _first_hop_edges(origins, edges).select("origin", "node", "cost AS total")
    totals = propagate(
        seeds,
        edges,
        [Label("total", send="total + cost")],
        keys=["origin"],
        condition="dst <> origin",
    )
    return totals.where("node <> origin")


def earliest_arrival(origins: Sized, temporal_edges: Sized) -> Sized:
    """Return the earliest arrival time, `reached_at`, from each `origin` to every other reachable `node`.

    A temporal edge can be traversed only at its `seen_at` time. Timestamps along a path must be
    non-decreasing.
    """
    seeds = _first_hop_edges(origins, temporal_edges).select(
        "origin", "node", "seen_at AS reached_at"
    )
    arrivals = propagate(
        seeds,
        temporal_edges,
        [Label("reached_at", send="seen_at")],
        keys=["origin"],
        condition="seen_at >= reached_at AND dst <> origin",
    )
    return arrivals.where("node <> origin")


def _first_hop_edges(origins: Sized, edges: Sized) -> Sized:
    return lookup(edges, origins.select("node AS src"), ["src"], "semi").rename(
        src="origin", dst="node"
    )
