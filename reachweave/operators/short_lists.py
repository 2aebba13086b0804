"""Transitive closure for nodes with small reachable sets, stored as one bounded list per node.

A closure can be stored only if most nodes reach few others. For those nodes, joining on lists shuffles one
row per frontier pair instead of one per match, which is several times cheaper.

Lists are capped at MAX_LIST entries, so no group holds more than MAX_LIST lists. A node whose list would
exceed the cap overflows, as does any node that depends on its list. The exact closure of overflowed nodes
is computed, one row per pair, by `reachweave.operators.pair_rounds`.

Nodes with similar lists mostly look up the same lists next. In a large graph they are co-located by the partition
key `home`, the MinHash of their lists, so each required list is shuffled once per key instead of per frontier pair.
Before that, `reachweave.operators.islands` completes the lists that can be computed locally.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from reachweave.operators.islands import compute_island_closures
from reachweave.operators.recurrence import Recurrence
from reachweave.plans.joins import fits_broadcast, lookup
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

log = logging.getLogger(__name__)

MAX_LIST = 512

# A node's expected match count is its frontier size times its list size. Above this limit it also overflows:
# it is most likely in a large dense region, and the next pass would only confirm that.
MAX_EXPECTED_MATCHES = 32_768

# If the average expected match count of active nodes exceeds this, the next pass uses a shorter stride.
MATCH_BUDGET = 1_024

# Target number of pairs extended per task. Partition keys with more than a small fraction of that are salted.
ENDPOINTS_PER_TASK = 200_000
ENDS_PER_HOME = 20_000

_PARTITION_KEY_SQL = (
    "array_min(transform(array_append(flatten(levels), src), node -> xxhash64(node)))"
)

_CONDENSED_METRICS = {
    "condensed": "count(condensed)",
    "targets": "coalesce(sum(array_size(condensed.targets)), 0)",
    "reach": "coalesce(sum(array_size(condensed.reach)), 0)",
}

# `own` holds a node's levels and `gathered` holds those of its frontier nodes. Each new level is the union of
# level i of the gathered lists, minus already visited nodes. On a chain the lists are simply concatenated.
_EXTENDED_LEVELS = """
CASE WHEN overflowed THEN NULL
     WHEN size(gathered) = 0 THEN own
     WHEN size(gathered) = 1 AND NOT arrays_overlap(flatten(own), flatten(gathered[0])) THEN concat(own, gathered[0])
     ELSE filter(
         aggregate(
             sequence(0, array_max(transform(gathered, list -> size(list))) - 1),
             own,
             (known, i) -> array_append(
                 known,
                 array_except(flatten(transform(gathered, list -> coalesce(get(list, i), array()))), flatten(known)))),
         level -> size(level) > 0)
END"""


class CondensedWeakComponents(NamedTuple):
    """Strongly connected components within small weakly connected components, in the schemas used by `Condensation`.

    `links` and `reach` hold all rows whose source is one of these components. `other_lists` covers all other nodes.
    `needed_links` is the transitive reduction: the inter-component links not implied by a longer path.
    """

    members: Sized
    links: Sized
    needed_links: Sized
    reach: Sized
    other_lists: Sized


class BoundedReachLists(NamedTuple):
    """`lists` holds the BFS `levels` of each `src`: the nodes at 1 hop, at 2 hops, and so on.

    `overflowed` holds the remaining nodes that have an outgoing edge.
    """

    lists: Sized
    overflowed: Sized
    total_pairs: int
    longest: int
    condensed: CondensedWeakComponents | None = None

    @property
    def pairs(self) -> Sized:
        return Sized(
            unfold(self.lists.df), self.total_pairs, self.lists.workspace, is_scan=True
        )


def unfold(rows: DataFrame) -> DataFrame:
    """Explode the `levels` column into one row per `dst`, with its distance in `hops`."""
    other_cols = [name for name in rows.columns if name != "levels"]
    by_level = rows.selectExpr(*other_cols, "posexplode(levels) AS (place, level)")
    return by_level.selectExpr(
        *other_cols, "explode(level) AS dst", "place + 1L AS hops"
    )


def build_reach_lists(
    edges: Sized, recurrence: Recurrence, by: Sequence[str] = ()
) -> BoundedReachLists:
    """Extend the reach lists until each one is complete, has overflowed or is at the hop limit."""
    return _ReachListBuilder(edges, recurrence, by).run().result()


def build_condensed_lists(edges: Sized) -> BoundedReachLists:
    """Build all lists with no hop limit. In a large graph, small weakly connected components are also `condensed`."""
    builder = _ReachListBuilder(edges, Recurrence(), (), condense=True).run()
    return builder.result()._replace(condensed=builder.condensed())


def build_weak_component_lists(edges: Sized) -> BoundedReachLists:
    """Build lists only for a large graph's small weakly connected components, with the component id in `home`.

    All other nodes with an outgoing edge are reported as overflowed.
    """
    initial = _ReachListBuilder(edges, Recurrence(), ()).passes[0]
    incomplete_count = initial.metrics["open"] + initial.metrics["overflowed"]
    return BoundedReachLists(
        initial.where(
            "size > 0 AND NOT open", rows=initial.rows - incomplete_count
        ).select("home", "src", "levels"),
        initial.where("size = 0 OR open", rows=incomplete_count).select("src"),
        initial.metrics["finished_pairs"],
        initial.metrics["longest"],
    )


def shortcuts(edges: Sized, by: Sequence[str] = ()) -> Sized:
    """Build shortcut edges with a `length` of 8, 16, 32, ... hops where the graph is sparse enough for short lists."""
    passes = edges.workspace.combine(
        _ReachListBuilder(edges, Recurrence("doubling"), by).run().passes
    )
    df = passes.df.where("open AND depth >= 8")
    return edges.workspace.save(
        df.selectExpr(
            *by, "src", "explode(element_at(levels, -1)) AS dst", "depth AS length"
        )
    )


class _ReachListBuilder:
    """Build reach lists iteratively. Each pass writes only lists that were `open`; finished ones are not rewritten."""

    def __init__(
        self,
        edges: Sized,
        recurrence: Recurrence,
        by: Sequence[str],
        condense: bool = False,
    ):
        self._workspace = edges.workspace
        self._recurrence = recurrence
        self._by = list(by)
        self._source = [*by, "src"]
        self.passes: list[MaterializedTable] = []
        self._bytes_within: dict[int, int] = {}

        hubs = edges.aggregate(self._source, f"count(1) > {MAX_LIST} AS is_hub").where(
            "is_hub"
        )
        flagged_edges = lookup(
            edges, hubs.at_most(edges.rows // MAX_LIST), self._source, "left"
        )
        adjacency_sql = "if(max(is_hub), NULL, array(collect_list(if(is_hub, NULL, dst)))) AS levels"
        lists = aggregate(flagged_edges.df, self._source, adjacency_sql)
        # Rounds can all run at once only for a delta recurrence that allows fusion and has no hop limit.
        if recurrence == Recurrence() and not fits_broadcast(edges):
            adjacency_lists = self._workspace.save(lists)
            self._save(
                compute_island_closures(
                    adjacency_lists, edges.rows, MAX_LIST, by, condense=condense
                ),
                depth=1,
            )
            self._workspace.discard(adjacency_lists)
        else:
            self._save(lists, depth=1)

    def run(self) -> _ReachListBuilder:
        while self.passes[-1].metrics["open"]:
            self._extend()
        return self

    def _extend(self) -> None:
        last_pass = self.passes[-1]
        depths = list(self._bytes_within)
        *shorter_strides, stride = self._recurrence.strides(
            depths, lambda depth: fits_broadcast(self._step(depth))
        )
        if shorter_strides and last_pass.metrics["expected_matches"] > MATCH_BUDGET:
            stride = shorter_strides[-1]
        active_lists = last_pass.where("open", rows=last_pass.metrics["open"])
        step = self._step(stride)
        if self._recurrence.extends_all_pairs:
            frontier_sql = "flatten(levels)"
            frontier_size = last_pass.metrics["open_pairs"]
            active_lists = active_lists.select(
                *self._source, "levels", "home", "size AS ends"
            )
        else:
            frontier_sql = "element_at(levels, -1)"
            frontier_size = last_pass.metrics["frontier"]
        frontier_df = active_lists.df.selectExpr(
            *self._source, f"explode({frontier_sql}) AS via"
        )
        frontier = Sized(frontier_df, frontier_size, self._workspace, is_scan=True)
        has_low_overlap = depths == [1] or frontier_size == active_lists.rows
        if has_low_overlap or fits_broadcast(frontier):
            matched = lookup(frontier, step, [*self._by, "via"]).df.selectExpr(
                *self._source, "levels", "NULL AS own"
            )
            rows = matched.union(
                active_lists.df.selectExpr(*self._source, "NULL", "levels")
            )
        else:
            rows = self._matched_at_homes(
                active_lists, frontier_sql, frontier_size, step
            )
        grouped = aggregate(
            rows,
            rows.drop("levels", "own").columns,
            "collect_list(levels) AS gathered",
            "flatten(collect_list(own)) AS own",
            "max(levels IS NULL AND own IS NULL) AS overflowed",
        )
        self._save(
            grouped.selectExpr(*self._source, f"{_EXTENDED_LEVELS} AS levels"),
            depths[-1] + stride,
        )

    def _matched_at_homes(
        self, active_lists: Sized, frontier_sql: str, frontier_size: int, step: Sized
    ) -> DataFrame:
        """Return each node's `own` list and its frontier's `levels`, partitioned so that grouping needs no shuffle."""
        hot_keys = active_lists.aggregate(
            ["home"], f"ceil(sum(ends) / {ENDS_PER_HOME}) AS slices"
        ).where("slices > 1")
        requests = lookup(
            active_lists, hot_keys.save(), ["home"], "left"
        ).df.selectExpr(
            "hash(home, pmod(xxhash64(src), coalesce(slices, 1))) AS home",
            *self._source,
            "levels",
            "true AS asks",
        )
        keys = self._workspace.save(
            requests.selectExpr(
                "home", *self._by, f"explode({frontier_sql}) AS via"
            ).distinct()
        )
        fetched = lookup(keys, step, [*self._by, "via"]).df.selectExpr(
            "home", *self._by, "via", "levels", "false"
        )
        num_partitions = max(
            self._workspace.spark.sparkContext.defaultParallelism,
            frontier_size // ENDPOINTS_PER_TASK,
        )
        colocated = requests.union(fetched).repartition(num_partitions, "home")
        # A node's own list stays in the row with a null `via`. A fetched list sorts before the rows that request it.
        by_via = colocated.selectExpr(
            "*",
            f"explode(if(asks, concat({frontier_sql}, array(NULL)), array(src))) AS via",
        )
        pruned = by_via.selectExpr(
            "home",
            *self._source,
            "via",
            "asks",
            "if(asks AND via IS NOT NULL, NULL, levels) AS list",
        )
        window = f"(PARTITION BY {', '.join(['home', *self._by, 'via'])} ORDER BY asks ROWS UNBOUNDED PRECEDING)"
        matched = pruned.selectExpr(
            "*",
            f"first(list) OVER {window} AS onward",
            f"first(asks) OVER {window} AS unmet",
        )
        return matched.where("asks AND (via IS NULL OR NOT unmet)").selectExpr(
            "home",
            *self._source,
            "if(via IS NULL, NULL, onward) AS levels",
            "if(via IS NULL, list, NULL) AS own",
        )

    def result(self) -> BoundedReachLists:
        current = self._current()
        overflow_count = self._total("overflowed")
        return BoundedReachLists(
            current.where("size > 0", rows=current.rows - overflow_count).select(
                *self._source, "levels"
            ),
            current.where("size = 0", rows=overflow_count).select(*self._source),
            self._total("finished_pairs"),
            max(saved.metrics["longest"] for saved in self.passes),
        )

    def condensed(self) -> CondensedWeakComponents | None:
        initial = self.passes[0]
        if not (count := initial.metrics.get("condensed")):
            return None
        members = initial.where("condensed.component IS NOT NULL", rows=count)
        targets = initial.df.selectExpr(
            "src",
            "condensed.targets",
            "condensed.implied",
            "explode(array_distinct(condensed.targets)) AS dst",
        )
        links = Sized(
            targets, initial.metrics["targets"], self._workspace, is_scan=True
        )
        link_exprs = [
            "src",
            "dst",
            "bigint(size(targets) - size(array_remove(targets, dst))) AS edges",
        ]
        reach = initial.df.selectExpr(
            "src", "condensed.size AS src_size", "inline(condensed.reach)"
        )
        return CondensedWeakComponents(
            members.select(
                "src AS node", "condensed.component", "condensed.size AS component_size"
            ),
            links.select(*link_exprs),
            links.where("src <> dst AND NOT array_contains(implied, dst)").select(
                *link_exprs
            ),
            Sized(reach, initial.metrics["reach"], self._workspace, is_scan=True),
            self._current()
            .where("size > 0 AND condensed IS NULL", rows=initial.rows - count)
            .select("src", "levels"),
        )

    def _save(self, lists: DataFrame, depth: int) -> None:
        closed_sql, island_sql = (
            ("closed", "island") if "closed" in lists.columns else ("false", "NULL")
        )
        is_condensed = "condensed" in lists.columns
        can_extend = f"{depth < self._recurrence.max_hops} AND NOT {closed_sql}"
        with_sizes = lists.selectExpr(
            "*",
            "size(flatten(levels)) AS size",
            f"if({can_extend} AND size(levels) = {depth}, size(element_at(levels, -1)), 0) AS ends",
        )
        within_limits = f"levels IS NOT NULL AND size <= {MAX_LIST} AND bigint(size) * ends <= {MAX_EXPECTED_MATCHES}"
        bounded = with_sizes.selectExpr(
            *self._source,
            f"if({within_limits}, levels, NULL) AS levels",
            f"if({within_limits}, size, 0) AS size",
            f"{within_limits} AND ends > 0 AS open",
            "ends",
            f"if({within_limits} AND ends > 0 AND {depth} > 1, {_PARTITION_KEY_SQL}, {island_sql}) AS home",
            f"{depth} AS depth",
            *(["condensed"] if is_condensed else []),
        )
        saved = self._workspace.save(
            bounded,
            open="count_if(open)",
            overflowed="count_if(size = 0)",
            expected_matches="avg(if(open, size * ends, NULL))",
            frontier="coalesce(sum(if(open, ends, 0)), 0)",
            open_pairs="coalesce(sum(if(open, size, 0)), 0)",
            finished_pairs="coalesce(sum(if(open, 0, size)), 0)",
            levels="coalesce(sum(if(size > 0, size(levels), 0)), 0)",
            longest="coalesce(max(if(open OR size = 0, 0, size(levels))), 0)",
            **(_CONDENSED_METRICS if is_condensed else {}),
        )
        self.passes.append(saved)
        pair_count = self._total("finished_pairs") + saved.metrics["open_pairs"]
        # In Spark's row format an id takes just over 8 bytes, and each array adds about 24 bytes of overhead.
        self._bytes_within[depth] = 9 * pair_count + 24 * (
            self._total("levels") + self.passes[0].rows
        )
        log.debug(
            "%d pairs in short lists within %d hops, %d lists open",
            pair_count,
            depth,
            saved.metrics["open"],
        )

    def _current(self) -> Sized:
        is_latest = f"NOT open OR depth = {max(self._bytes_within)}"
        # The first pass may have more columns than the others, so it determines the schema.
        return self._workspace.combine([*self.passes[1:], self.passes[0]]).where(
            is_latest, rows=self.passes[0].rows
        )

    def _step(self, stride: int) -> Sized:
        lists = self._current().select(
            *self._by, "src AS via", f"slice(levels, 1, {stride}) AS levels"
        )
        return lists.with_payload(
            next(size for depth, size in self._bytes_within.items() if depth >= stride)
        )

    def _total(self, metric: str) -> int:
        return sum(saved.metrics[metric] for saved in self.passes)
