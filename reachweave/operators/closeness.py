"""Closeness centrality metrics. Only node counts per distance are stored, never all reachable pairs."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame

from reachweave.functions.summaries import counting_sketch, distinct_count
from reachweave.operators.estimates import summarize_downstream
from reachweave.operators.recurrence import Recurrence
from reachweave.operators.search import reach_from
from reachweave.operators.short_lists import build_reach_lists
from reachweave.plans.joins import join, lookup
from reachweave.plans.workspace import MaterializedTable, Sized, Workspace, aggregate

# Each search batch targets this many reachable pairs per edge, with a floor of MIN_BATCH_PAIRS in total.
BATCH_PAIRS_PER_EDGE = 16
MIN_BATCH_PAIRS = 500_000


def compute_closeness(edges: Sized) -> DataFrame:
    """Return `max_hops` and `mean_hops` to other reachable nodes, and `harmonic` centrality, per `node`.

    Reciprocal distances are summed as decimals so that the result does not depend on row order.
    """
    reach_lists = build_reach_lists(edges, Recurrence())
    hop_counts = reach_lists.lists.df.selectExpr(
        "src AS node", "posexplode(levels) AS (place, level)"
    ).selectExpr(
        "node",
        "place + 1L AS hops",
        "size(level) - bigint(array_contains(level, node)) AS nodes",
    )
    if reach_lists.overflowed.rows:
        hop_counts = hop_counts.unionByName(
            _count_hops_in_batches(reach_lists.overflowed, edges)
        )
    return aggregate(
        hop_counts.where("nodes > 0"),
        ["node"],
        "max(hops) AS max_hops",
        "sum(hops * nodes) / sum(nodes) AS mean_hops",
        "double(sum(cast(nodes / hops AS decimal(38, 20)))) AS harmonic",
    )


def _count_hops_in_batches(sources: Sized, edges: Sized) -> DataFrame:
    """Count the other `nodes` at each distance (`hops`) from every source, searching the sources in batches."""
    workspace = edges.workspace
    source_groups = _group_equivalent_sources(sources, edges)
    origins = source_groups.where(
        "node = origin", rows=source_groups.metrics["origins"]
    ).select("node")
    num_batches = _estimate_batch_count(origins, edges)
    hop_counts = []
    self_distances = []
    for batch_id in range(num_batches):
        with Workspace(workspace.spark) as batch_workspace:
            batch_origins = batch_workspace.save(
                origins.df.where(f"pmod(xxhash64(node), {num_batches}) = {batch_id}")
            )
            pairs = reach_from(batch_origins, replace(edges, workspace=batch_workspace))
            hop_counts.append(
                workspace.save(
                    aggregate(pairs.df, ["origin", "hops"], "count(1) AS nodes")
                )
            )
            self_distances.append(
                workspace.save(
                    lookup(pairs, source_groups, ["origin", "node"], "semi").df
                )
            )
    source_counts = workspace.save(
        join(source_groups, workspace.combine(hop_counts), ["origin"])
    )
    self_counts = workspace.combine(self_distances).select("node", "hops", "1L AS own")
    return lookup(source_counts, self_counts, ["node", "hops"], "left").df.selectExpr(
        "node", "hops", "nodes - coalesce(own, 0) AS nodes"
    )


def _group_equivalent_sources(sources: Sized, edges: Sized) -> MaterializedTable:
    """Map each source `node` to a representative `origin`, so sources with the same neighbours share one search.

    Neighbour sets are compared by their size and two independent 64-bit digests.
    """
    signature_expr = "struct(count(1) AS size, bit_xor(xxhash64(1, dst)) AS first, bit_xor(xxhash64(2, dst)) AS second)"
    signatures = (
        lookup(edges, sources, ["src"], "semi")
        .aggregate(["src"], f"{signature_expr} AS neighbours")
        .save()
    )
    origins = signatures.aggregate(["neighbours"], "min(src) AS origin")
    source_groups = lookup(signatures, origins, ["neighbours"]).select(
        "src AS node", "origin"
    )
    return source_groups.save(origins="count_if(node = origin)")


def _estimate_batch_count(origins: Sized, edges: Sized) -> int:
    """Choose the batch count from a sketch estimate of reachable pairs. This affects batching, never the result."""
    pairs_per_batch = max(BATCH_PAIRS_PER_EDGE * edges.rows, MIN_BATCH_PAIRS)
    if origins.rows * edges.rows <= pairs_per_batch:
        return 1
    sketches = lookup(
        summarize_downstream(edges, counting_sketch(register_bits=6)),
        origins,
        ["node"],
        "semi",
    )
    estimated_pairs = sketches.df.selectExpr(
        f"sum({distinct_count('sketch')})"
    ).first()[0]
    return min(math.ceil(estimated_pairs / pairs_per_batch), origins.rows)
