"""Propagate labels along edges until convergence.

Searches, shortest distances, levels and reachability summaries all use this loop with different
labels. Only the frontier (nodes whose labels just changed) sends messages, and each pass writes
only the rows it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reachweave.plans.joins import (
    RepeatedJoin,
    can_prefilter_by,
    fits_broadcast,
    prefilter_by_keys,
)
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

# Up to this many state rows, startup overhead dominates the cost of a pass. If the edges can
# also be broadcast, each pass then runs several hops.
SMALL_STATE_ROWS = 500_000
HOPS_PER_SMALL_PASS = 4

# Once this many passes have been saved, the next pass compacts them into one table.
MAX_SAVED_PASSES = 24

# After this many hops, a run has already cost more than computing shortcut edges would.
HOPS_BEFORE_SHORTCUTS = 28


@dataclass(frozen=True)
class Label:
    """A column that is propagated along edges.

    `merge` names the aggregate function that combines values, such as min or bit_or, and
    `arguments` are its extra arguments; it must be insensitive to order and duplicates. `send` is
    the SQL expression for the message sent over an edge and may use the edge's columns; by default
    the value is sent unchanged. `compare` is the SQL expression used to detect changes, and `gauge`
    is one for a numeric metric tracked over the run; in both, {0} is a placeholder for the value.
    """

    name: str
    merge: str = "min"
    send: str | None = None
    compare: str = "{0}"
    gauge: str = "0"
    arguments: tuple[int, ...] = ()

    @property
    def sent(self) -> str:
        return self.send or self.name

    @property
    def merged(self) -> str:
        return f"{self._merge_of(self.name)} AS {self.name}"

    @property
    def before(self) -> str:
        return (
            f"{self._merge_of(f'if(_offered, NULL, {self.name})')} AS _old_{self.name}"
        )

    @property
    def growth(self) -> str:
        return (
            f"{self.gauge.format(self.name)} - {self.gauge.format(f'_old_{self.name}')}"
        )

    @property
    def changed(self) -> str:
        return f"NOT {self.compare.format(self.name)} <=> {self.compare.format(f'_old_{self.name}')}"

    def _merge_of(self, value: str) -> str:
        return f"{self.merge}({', '.join([value, *map(str, self.arguments)])})"


class Propagation:
    """A single label propagation run, usually started through `propagate`.

    Rows are identified by `keys` and `node`. Keys are processed independently, so each can represent
    a separate search. A key that is also a column of `edges` selects which edges are traversed.
    `condition` is a SQL predicate on a labelled row and an edge that decides whether to traverse the edge.
    `settled` holds labels from an earlier run: they suppress messages that do not improve on them,
    but are neither sent nor returned unless they improve.
    """

    def __init__(
        self,
        edges: Sized,
        labels: Sequence[Label],
        keys: Sequence[str] = (),
        condition: str = "true",
        settled: Sized | None = None,
    ):
        self._workspace = edges.workspace
        self._labels = labels
        self._keys = list(keys)
        self._condition = condition
        self._ids = [*keys, "node"]
        self._columns = self._ids + [label.name for label in labels]
        self._search_keys = [key for key in keys if key not in edges.df.columns]
        self._join_on = [key for key in keys if key in edges.df.columns] + ["src"]
        self.edges = RepeatedJoin(edges, self._join_on)
        self._settled = (
            settled.select(*self._columns, "false AS _keep") if settled else None
        )
        self._log: list[MaterializedTable] = []
        self._outdated_rows = 0
        self.hops = 0

    def passes(
        self, seeds: Sized, hops_per_pass: int = HOPS_PER_SMALL_PASS
    ) -> Iterator[int]:
        """Run until convergence. After each pass, yield the total increase in the gauges from its last hop."""
        with self.edges:
            if self._settled and self._settled.rows > SMALL_STATE_ROWS:
                last_pass = self._run_sparse_pass(seeds, self._settled)
            else:
                last_pass = self._run_pass(
                    seeds.df, self._settled, seeds.rows, hops_per_pass
                )
            yield last_pass.metrics["growth"]
            while not self.finished:
                senders = last_pass.where("_changed", rows=last_pass.metrics["senders"])
                self.hops += 1
                last_pass = self._next_pass(senders, hops_per_pass)
                yield last_pass.metrics["growth"]

    @property
    def finished(self) -> bool:
        return not self._log[-1].metrics["senders"]

    def result(self) -> Sized:
        """Return the current labels, one row per key and node."""
        state = self._workspace.combine(self._log).select(*self._columns)
        if not self._outdated_rows:
            return state
        return state.aggregate(self._ids, *(label.merged for label in self._labels))

    def _offers(self, senders: Sized) -> DataFrame:
        frontier = senders.select(
            *self._keys, "node AS src", *(label.name for label in self._labels)
        )
        joined_df = self.edges.join(frontier, unique_keys=not self._search_keys)
        return joined_df.where(self._condition).selectExpr(
            *self._keys,
            "dst AS node",
            *(f"{label.sent} AS {label.name}" for label in self._labels),
        )

    def _next_pass(self, senders: Sized, hops_per_pass: int) -> MaterializedTable:
        messages_df = self._offers(senders)
        changelog = self._workspace.combine(self._log)
        state_row_count = changelog.rows + (self._settled.rows if self._settled else 0)
        is_sparse = state_row_count > max(SMALL_STATE_ROWS, 10 * senders.rows)
        should_compact = len(self._log) >= MAX_SAVED_PASSES or (
            4 * self._outdated_rows > changelog.rows and not is_sparse
        )
        state = changelog.select(*self._columns, f"{should_compact} AS _keep")
        if self._settled:
            state = state.union(self._settled)
        if should_compact:
            compacted = self._run_pass(messages_df, state, senders.rows, hops_per_pass)
            self._workspace.discard(changelog)
            self._log, self._outdated_rows = [compacted], 0
            return compacted
        if is_sparse and can_prefilter_by(senders.select(*self._ids)):
            merged_df = aggregate(
                messages_df, self._ids, *(label.merged for label in self._labels)
            )
            return self._run_sparse_pass(self._workspace.save(merged_df), state)
        if self._search_keys:
            state = prefilter_by_keys(state, senders, self._search_keys)
        return self._run_pass(messages_df, state, senders.rows, hops_per_pass)

    def _run_sparse_pass(self, messages: Sized, state: Sized) -> MaterializedTable:
        """Run one hop, shuffling only the state rows that receive a message. Further hops would need the full state."""
        return self._run_pass(
            messages.df,
            prefilter_by_keys(state, messages, self._ids),
            messages.rows,
            hops_per_pass=1,
        )

    def _run_pass(
        self,
        messages_df: DataFrame,
        state: Sized | None,
        senders: int,
        hops_per_pass: int,
    ) -> MaterializedTable:
        combined_df = messages_df.selectExpr(
            *self._columns, "false AS _keep", "true AS _offered", "false AS _known"
        )
        if state:
            combined_df = combined_df.union(
                state.df.selectExpr(*self._columns, "_keep", "false", "true")
            )
        if max(
            senders, state.rows if state else 0
        ) <= SMALL_STATE_ROWS and fits_broadcast(self.edges.fixed):
            # Even a few searches can reach the same hub at once, so their rows must not be coalesced into one partition.
            num_partitions = self._workspace.spark.sparkContext.defaultParallelism
            for _ in range(hops_per_pass - 1):
                if self._search_keys:
                    combined_df = combined_df.repartition(num_partitions, *self._ids)
                combined_df = self._stay_and_send(self._merge(combined_df))
                self.hops += 1
        pass_result = self._workspace.save(
            self._merge(combined_df).where("_changed OR _keep").drop("_keep"),
            growth="coalesce(sum(_growth), 0)",
            senders="count_if(_changed)",
            replaced="count_if(_known)",
        )
        self._log.append(pass_result)
        self._outdated_rows += pass_result.metrics["replaced"]
        return pass_result

    def _merge(self, rows: DataFrame) -> DataFrame:
        """Aggregate to one row per key and node. `_changed` flags rows updated in this hop, `_keep` flags
        rows to write even if unchanged, and `_known` flags rows that existed before this pass.
        """
        merged_df = aggregate(
            rows,
            self._ids,
            *(label.merged for label in self._labels),
            *(label.before for label in self._labels),
            "min(_offered) AS _first",
            "max(_offered) AS _offered",
            "max(_keep) AS _keep",
            "max(_known) AS _known",
        )
        growth_expr = " + ".join(["0L", *(label.growth for label in self._labels)])
        changed_expr = " OR ".join(
            ["_first", *(label.changed for label in self._labels)]
        )
        return merged_df.selectExpr(
            "*", f"if(_offered, {growth_expr}, 0) AS _growth"
        ).selectExpr(
            *self._columns,
            f"_offered AND ({changed_expr}) AS _changed",
            "_growth",
            "_keep",
            "_known",
        )

    def _stay_and_send(self, state_df: DataFrame) -> DataFrame:
        """Return all state rows plus the messages sent by changed rows, reading `state_df` only once."""
        exploded_df = state_df.selectExpr(
            "*", "explode(if(_changed, array(NULL, node), array(NULL))) AS src"
        )
        joined_df = exploded_df.join(
            broadcast(self.edges.fixed.df), self._join_on, "left"
        )
        return joined_df.where(
            f"src IS NULL OR (dst IS NOT NULL AND ({self._condition}))"
        ).selectExpr(
            *self._keys,
            "coalesce(dst, node) AS node",
            *(
                f"if(src IS NULL, {label.name}, {label.sent}) AS {label.name}"
                for label in self._labels
            ),
            "src IS NULL AND (_keep OR _changed) AS _keep",
            "src IS NOT NULL AS _offered",
            "src IS NULL AND _known AS _known",
        )


def propagate(
    seeds: Sized,
    edges: Sized,
    labels: Sequence[Label] = (),
    *,
    keys: Sequence[str] = (),
    condition: str = "true",
    settled: Sized | None = None,
    find_shortcuts: Callable[[], Sized] | None = None,
) -> Sized:
    """Return the final labels of the seeds and of every node reachable from them; see `Propagation`.

    `find_shortcuts` is called once if the graph turns out to be deep. It returns additional edges,
    each of which propagates the same labels as some walk in the graph.
    """
    propagation = Propagation(edges, labels, keys, condition, settled)
    for _ in propagation.passes(seeds):
        if (
            find_shortcuts
            and propagation.hops >= HOPS_BEFORE_SHORTCUTS
            and not propagation.finished
        ):
            propagation.edges.extend(find_shortcuts())
            find_shortcuts = None
    return propagation.result()
