"""Closure rounds with one row per pair, for nodes that may reach any number of others."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reachweave.operators.recurrence import Recurrence
from reachweave.plans.joins import (
    VisitedSet,
    fits_broadcast,
    join,
    lookup,
    prefilter_by_keys,
)
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

log = logging.getLogger(__name__)

# Approximate number of frontier pairs sampled to estimate the cost of a stride.
SAMPLE_PAIRS = 2_000

# Approximate startup overhead of a pass, expressed in joined rows per core.
PASS_OVERHEAD_ROWS = 100_000

# Reshuffling up to this many known pairs is cheaper than running a job to cache them.
FEW_KNOWN_PAIRS = 1_000_000


def compute_closure_pairs(
    edges: MaterializedTable, recurrence: Recurrence, by: Sequence[str] = ()
) -> Sized:
    """Compute the transitive closure of distinct edges with `hops` = 1. Each pass materializes only new pairs."""
    workspace = edges.workspace
    layers = {1: edges}
    source_nodes = edges.select(*by, "src AS dst").distinct()

    def get_pairs_within(hops: int) -> Sized:
        covering_depth = min(depth for depth in layers if depth >= hops)
        pairs = workspace.combine(
            [layer for depth, layer in layers.items() if depth <= covering_depth]
        )
        return pairs if covering_depth == hops else pairs.where(f"hops <= {hops}")

    depth, frontier = 1, edges
    with VisitedSet([*by, "src", "dst"]) as visited:
        while frontier.rows and depth < recurrence.max_hops:
            known_pairs = get_pairs_within(depth)
            visited.add(layers[depth])
            strides = recurrence.strides(
                list(layers), lambda hops: fits_broadcast(get_pairs_within(hops))
            )
            stride = _choose_cheapest_stride(
                strides, frontier, get_pairs_within(strides[-1]), known_pairs.rows, by
            )
            next_layer = new_pairs(
                known_pairs,
                known_pairs if recurrence.extends_all_pairs else frontier,
                get_pairs_within(stride),
                by,
                visited,
            )
            depth += stride
            layers[depth] = workspace.save(
                next_layer, frontier=f"count_if(hops = {depth})"
            )
            frontier = layers[depth].where(
                f"hops = {depth}", rows=layers[depth].metrics["frontier"]
            )
            if not fits_broadcast(frontier) and fits_broadcast(source_nodes):
                # Most of a hub's pairs end at sink nodes; pruning them shrinks or eliminates the next pass.
                frontier = workspace.measure(
                    lookup(frontier, source_nodes, [*by, "dst"], "semi").df
                )
            log.debug("%d more pairs within %d hops", layers[depth].rows, depth)
    return get_pairs_within(depth)


def new_pairs(
    known_pairs: Sized,
    base_pairs: Sized,
    step_pairs: Sized,
    by: Sequence[str] = (),
    visited: VisitedSet | None = None,
) -> DataFrame:
    """Extend `base_pairs` by `step_pairs` and return the pairs not in `known_pairs`, with their minimum hops.

    The shuffle key is the whole pair, so hubs cannot create hot keys. A large set of known pairs stays in
    the partitions of `visited`. A small set is unioned into the aggregation with 0 hops, which needs no cache.
    """
    pair_key = [*by, "src", "dst"]
    left = base_pairs.select(*by, "src", "dst AS via", "hops")
    right = step_pairs.select(*by, "src AS via", "dst", "hops AS further")
    walks = join(left, right, [*by, "via"]).selectExpr(
        *pair_key, "hops + further AS hops"
    )
    if visited and known_pairs.rows > FEW_KNOWN_PAIRS:
        return visited.without(aggregate(walks, pair_key, "min(hops) AS hops"))
    existing = prefilter_by_keys(known_pairs, base_pairs, [*by, "src"]).df.selectExpr(
        *pair_key, "0L AS hops"
    )
    return aggregate(walks.union(existing), pair_key, "min(hops) AS hops").where(
        "hops > 0"
    )


def _choose_cheapest_stride(
    strides: list[int],
    frontier: Sized,
    step_pairs: Sized,
    known_pair_count: int,
    by: Sequence[str],
) -> int:
    """Return the stride with the lowest estimated cost per hop.

    Sparse, deep graphs end up doubling, while dense ones advance hop by hop until their frontier shrinks.
    The estimate joins a small sample of the frontier; it affects only performance, never the result.
    """
    if len(strides) == 1:
        return strides[0]
    sample_fraction = min(1.0, SAMPLE_PAIRS / frontier.rows)
    frontier_sample = frontier.df.selectExpr(*by, "dst AS src").sample(
        sample_fraction, seed=0
    )
    matches_by_hops = (
        step_pairs.df.join(broadcast(frontier_sample), [*by, "src"])
        .groupBy("hops")
        .count()
        .collect()
    )
    fixed_cost = (
        known_pair_count
        + PASS_OVERHEAD_ROWS
        * step_pairs.workspace.spark.sparkContext.defaultParallelism
    )

    def estimate_cost_per_hop(stride: int) -> float:
        return (
            fixed_cost
            + sum(matches for hops, matches in matches_by_hops if hops <= stride)
            / sample_fraction
        ) / stride

    return min(strides, key=estimate_cost_per_hop)
