"""Node features derived from the edges incident to a node or its direct neighbours."""

from __future__ import annotations

from reachweave.operators.relations import bidirectional_edges, degrees
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized

# A sketch keeps a neighbourhood's 256 smallest hashes, which bounds its size even for high-degree nodes.
SKETCH_BITS = 8

_DIRECTION_FILTERS = {"next": "NOT backward", "previous": "backward"}

DEGREE_FEATURES = tuple(
    [f"{side}_nodes" for side in _DIRECTION_FILTERS]
    + [
        f"{side}_{agg}_{direction}"
        for side in _DIRECTION_FILTERS
        for agg in ("sum", "max", "min")
        for direction in ("out", "in")
    ]
)


def compute_degree_features(edges: Sized) -> Sized:
    """Compute `DEGREE_FEATURES` per `node`: successor and predecessor counts, and aggregates of their degrees."""
    neighbours = lookup(
        bidirectional_edges(edges), degrees(edges).save().rename(node="dst"), ["dst"]
    ).rename(src="node")
    return neighbours.aggregate(
        ["node"],
        *(
            f"count_if({condition}) AS {side}_nodes"
            for side, condition in _DIRECTION_FILTERS.items()
        ),
        *(
            f"coalesce({agg}(if({condition}, {direction}_degree, NULL)), 0) AS {side}_{agg}_{direction}"
            for side, condition in _DIRECTION_FILTERS.items()
            for agg in ("sum", "max", "min")
            for direction in ("out", "in")
        ),
    )


def build_two_hop_sketches(edges: Sized, query_nodes: Sized) -> Sized:
    """Build theta sketches of each query node's outgoing (`ahead`) and incoming (`behind`) neighbourhoods.

    Each sketch covers all nodes within two hops, including the query node itself.
    """
    adjacency = bidirectional_edges(edges)
    one_hop_sketches = adjacency.aggregate(
        ["backward", "src"], f"theta_sketch_agg(dst, {SKETCH_BITS}) AS beyond"
    )
    neighbours = lookup(
        adjacency, query_nodes.rename(node="src"), ["src"], "semi"
    ).select("backward", "src AS node", "dst")
    for backward in ("false", "true"):
        neighbours = neighbours.union(
            query_nodes.select(f"{backward} AS backward", "node", "node AS dst")
        )

    def build_sketch_expr(condition: str) -> str:
        neighbour_sketch = (
            f"theta_union_agg(if({condition}, beyond, NULL), {SKETCH_BITS})"
        )
        return f"theta_union(theta_sketch_agg(node, {SKETCH_BITS}), {neighbour_sketch}, {SKETCH_BITS})"

    return lookup(
        neighbours, one_hop_sketches.rename(src="dst"), ["backward", "dst"], "left"
    ).aggregate(
        ["node"],
        f"{build_sketch_expr('NOT backward')} AS ahead",
        f"{build_sketch_expr('backward')} AS behind",
    )
