"""Transitive closure: all reachable node pairs with their shortest-path lengths.

See `reachweave.operators.recurrence` for the methods. With any method, nodes with small reachable sets
are stored as bounded reach lists, and the rest as one row per pair, distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql.functions import col, expr

from reachweave.operators.pair_rounds import compute_closure_pairs
from reachweave.operators.recurrence import Recurrence
from reachweave.operators.short_lists import (
    BoundedReachLists,
    build_reach_lists,
    unfold,
)
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate


class RoundStats(NamedTuple):
    round_no: int
    new_pairs: int
    total_pairs: int


@dataclass(frozen=True)
class Closure:
    """Transitive closure result. `pairs` has the graph grouping columns, if any, plus `src`, `dst` and `hops`."""

    pairs: Sized
    longest: int
    recurrence: Recurrence

    @property
    def total_pairs(self) -> int:
        return self.pairs.rows

    @property
    def converged(self) -> bool:
        """Whether a round within the limit added no new pairs. If not, the closure may be incomplete."""
        return (
            self.recurrence.max_rounds is None
            or self._last_growing_round < self.recurrence.max_rounds
        )

    @property
    def rounds(self) -> int:
        """The number of rounds, including the final one that added no new pairs if the closure converged."""
        return (
            self._last_growing_round + 1
            if self.converged
            else self.recurrence.max_rounds
        )

    @cached_property
    def trace(self) -> list[RoundStats]:
        """The new and cumulative pair counts for each round."""
        counts_by_round = dict(
            self.pairs.df.groupBy(expr(self.recurrence.found_round)).count().collect()
        )
        new_pair_counts = [
            counts_by_round.get(round_no, 0) for round_no in range(self.rounds + 1)
        ]
        return [
            RoundStats(*row)
            for row in zip(
                range(self.rounds + 1), new_pair_counts, accumulate(new_pair_counts)
            )
        ][1:]

    @property
    def _last_growing_round(self) -> int:
        return self.recurrence.round_of(max(self.longest, 1))


def transitive_closure(
    edges: Sized,
    method: str = "delta",
    max_rounds: int | None = None,
    *,
    by: Sequence[str] = (),
    fuse_rounds: bool = True,
) -> Closure:
    """Compute the transitive closure of distinct edges. (v, v) is included only if v lies on a cycle.

    `max_rounds` limits the number of rounds, covering paths of up to `max_rounds + 1` hops, or
    `2 ** max_rounds` with doubling. Columns in `by` group the edges into independent graphs, which
    are all processed in the same passes. `fuse_rounds` lets the delta and broadcast methods run several
    rounds in one Spark pass; pairs and round numbers are the same either way.
    """
    recurrence = Recurrence(method, max_rounds, fuse_rounds)
    return complete_closure(
        build_reach_lists(edges, recurrence, by), edges, recurrence, by
    )


def complete_closure(
    reach_lists: BoundedReachLists,
    edges: Sized,
    recurrence: Recurrence,
    by: Sequence[str] = (),
) -> Closure:
    """Complete the closure by adding the pairs for nodes whose reach lists overflowed."""
    if not reach_lists.overflowed.rows:
        return Closure(reach_lists.pairs, reach_lists.longest, recurrence)
    overflow_pairs = compute_overflow_pairs(reach_lists, edges, recurrence, by)
    return Closure(
        reach_lists.pairs.union(overflow_pairs),
        max(reach_lists.longest, overflow_pairs.metrics["longest"]),
        recurrence,
    )


def compute_overflow_pairs(
    reach_lists: BoundedReachLists,
    edges: Sized,
    recurrence: Recurrence,
    by: Sequence[str] = (),
) -> MaterializedTable:
    """Compute the pairs whose source overflowed its reach list, with the maximum hop count as the `longest` metric.

    The closure is computed only over the outgoing edges of those nodes. When a path reaches a node
    that has a reach list, the list supplies the remaining destinations.
    """
    out_edges = lookup(edges, reach_lists.overflowed, [*by, "src"], "semi").select(
        *by, "src", "dst", "1L AS hops"
    )
    flagged_edges = lookup(
        out_edges,
        reach_lists.overflowed.select(*by, "src AS dst", "true AS stays"),
        [*by, "dst"],
        "left",
    )
    flagged_edges = flagged_edges.save(staying="count(stays)")
    subgraph_pairs = flagged_edges.select(*out_edges.df.columns)
    if flagged_edges.metrics["staying"]:
        subgraph_pairs = compute_closure_pairs(subgraph_pairs.save(), recurrence, by)
    extended_pairs = unfold(
        lookup(
            subgraph_pairs.rename(dst="via", hops="so_far"),
            reach_lists.lists.rename(src="via"),
            [*by, "via"],
        ).df
    )
    walks = subgraph_pairs.df.union(
        extended_pairs.selectExpr(*by, "src", "dst", "so_far + hops AS hops")
    )
    shortest_paths = aggregate(
        walks.where(col("hops") <= recurrence.max_hops),
        [*by, "src", "dst"],
        "min(hops) AS hops",
    )
    return edges.workspace.save(shortest_paths, longest="coalesce(max(hops), 0)")


def count_matches(closure: Closure) -> int:
    """Count the join matches of (a, b) with (b, c) that the method's definition implies across all rounds.

    In each round, an intermediate node contributes its incoming pair count times its outgoing pair count.
    Summing these products gives the exact total without materializing the join.
    """
    if not closure.rounds:
        return 0
    method = closure.recurrence.method
    endpoints = closure.pairs.df.selectExpr(
        f"{closure.recurrence.found_round} AS found",
        "stack(2, src, true, dst, false) AS (node, starts)",
    )
    degrees = aggregate(
        endpoints,
        ["node", "found"],
        "count_if(NOT starts) AS ending",
        "count_if(starts) AS starting",
    )
    left_filter = (
        "found < round_no"
        if method in ("single_step", "doubling")
        else "found = round_no - 1"
    )
    right_filter = "found < round_no" if method == "doubling" else "found = 0"
    degrees_by_round = degrees.repartition("node").selectExpr(
        "*", f"explode(sequence(1, {closure.rounds})) AS round_no"
    )
    match_counts = aggregate(
        degrees_by_round.where(f"{left_filter} OR {right_filter}"),
        ["node", "round_no"],
        f"sum(if({left_filter}, ending, 0)) * sum(if({right_filter}, starting, 0)) AS matches",
    )
    return match_counts.selectExpr("coalesce(sum(matches), 0)").first()[0]
