"""Filter out most unreachable pairs using bounded-size summaries, with no false negatives.

Results are exact within a strongly connected component. If one component reaches another, two conditions
hold in both the original and the reversed graph, and a pair is rejected if its summaries violate either:

- The source precedes the target in every topological order. The orderings used here are depths under random
  weights, which distinguish even nodes with identical ancestors and descendants.
- The source's reachable set contains the target's. Sets are compared using theta sketches, which store small
  sets in full and a uniform sample of larger ones.
"""

from __future__ import annotations

from typing import NamedTuple

from reachweave.functions.summaries import may_contain, overlap_sketch
from reachweave.operators.condensation import Condensation
from reachweave.operators.estimates import summarize_both_ways
from reachweave.operators.relations import PAIR_COLUMNS, bidirectional_edges
from reachweave.operators.search import spread
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import lookup, lookup_endpoints, join_one_to_one
from reachweave.plans.propagation import Label
from reachweave.plans.workspace import Sized

# The first ordering is the unweighted topological level. The others use random weights.
NUM_ORDERINGS = 10

# A sketch holds at most 2^SKETCH_BITS hashes of 8 bytes each.
SKETCH_BITS = 10

_DEPTH_COLUMNS = [f"depth_{i}" for i in range(NUM_ORDERINGS)]


class ReachFilters(NamedTuple):
    """`members` has node, component and cyclic columns. The others have a row per component (`node`) and direction."""

    members: Sized
    depths: Sized
    sketches: Sized


def build_filters(graph: Condensation, sketch_bits: int = SKETCH_BITS) -> ReachFilters:
    """Summarize each component's ancestors and, in `backward` rows, its descendants. Both include the component."""
    edges = bidirectional_edges(graph.acyclic_links)
    sketch = overlap_sketch(sketch_bits)
    nodes = bidirectional_edges(graph.components).select("backward", "node")
    weights = [
        f"{_weight_sql(i, 'node')} AS {name}" for i, name in enumerate(_DEPTH_COLUMNS)
    ]
    depth_labels = [
        Label(name, "max", f"{name} + {_weight_sql(i, 'dst')}")
        for i, name in enumerate(_DEPTH_COLUMNS)
    ]
    self_sketches = nodes.select("*", "node AS member").aggregate(
        ["backward", "node"], *sketch.build
    )
    # Weights are positive, so the longest weighted path to a node starts at a node with no incoming edges.
    roots = join_one_to_one(
        nodes,
        edges.select("backward", "dst AS node").distinct(),
        ["backward", "node"],
        "anti",
    )
    depths, reach_sketches = run_concurrently(
        edges.workspace.spark,
        lambda: spread(
            roots.select("*", *weights),
            edges.select("*", "1 AS length"),
            depth_labels,
            keys=["backward"],
        ),
        lambda: summarize_both_ways(graph.acyclic_links, sketch).rename(
            downstream="backward"
        ),
    )
    sketches = self_sketches.union(reach_sketches).aggregate(
        ["backward", "node"], *(x.merged for x in sketch.labels)
    )
    return ReachFilters(graph.cyclic_members, depths, sketches.at_most(nodes.rows))


def screen_requests(requests: Sized, filters: ReachFilters) -> Sized:
    """Add `maybe_reachable` to (`src`, `dst`) rows. Sketches are joined only for pairs that pass the order check."""
    enriched = lookup_endpoints(requests, filters.members, "left").save()
    candidates = enriched.where("src_component <> dst_component").select(
        "src_component AS src", "dst_component AS dst"
    )
    order_condition = " AND ".join(
        f"src_{name} < dst_{name}" for name in _DEPTH_COLUMNS
    )
    ordered = _filter_pairs(candidates.distinct(), filters.depths, order_condition)
    contained = _filter_pairs(
        ordered, filters.sketches, may_contain("dst_sketch", "src_sketch")
    )
    passed = contained.select(
        "src AS src_component", "dst AS dst_component", "true AS passed"
    )
    return lookup(enriched, passed, ["src_component", "dst_component"], "left").select(
        *requests.df.columns,
        "if(src_component = dst_component, src_cyclic, passed IS NOT NULL) AS maybe_reachable",
    )


def _weight_sql(ordering: int, node_col: str) -> str:
    """Build SQL for a pseudorandom weight from 1 to 2^24. Widely varying weights make the orderings differ the most."""
    return (
        f"bigint(pow(2, pmod(xxhash64({ordering}, backward, {node_col}), 24000) / 1000))"
        if ordering
        else "1L"
    )


def _filter_pairs(pairs: Sized, summaries: Sized, condition: str) -> Sized:
    """Keep pairs whose endpoint summaries satisfy `condition` in both the original and the reversed graph."""
    value_cols = [
        name for name in summaries.df.columns if name not in ("backward", "node")
    ]
    oriented = bidirectional_edges(pairs)
    for side in PAIR_COLUMNS:
        prefixed = summaries.select(
            "backward",
            f"node AS {side}",
            *(f"{name} AS {side}_{name}" for name in value_cols),
        )
        oriented = lookup(oriented, prefixed, ["backward", side])
    matched = oriented.where(condition).select(
        "if(backward, dst, src) AS src", "if(backward, src, dst) AS dst"
    )
    return (
        matched.aggregate(PAIR_COLUMNS, "count(1) AS ways")
        .where("ways = 2")
        .select(*PAIR_COLUMNS)
        .save()
    )
