"""Reachability between strongly connected components, and the aggregates derived from it.

Most pairs in a large transitive closure form dense blocks. A component with n nodes contributes n * n pairs,
and everything upstream of a hub reaches everything downstream of it. Counts and sums over the closure
are computed once per component, and once per group of components with the same downstream or
upstream hubs, without enumerating the pairs in any block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reachweave.operators.closure import compute_overflow_pairs, transitive_closure
from reachweave.operators.components import strong_components
from reachweave.operators.recurrence import Recurrence
from reachweave.operators.relations import (
    PAIR_COLUMNS,
    bidirectional_edges,
    compose,
    degrees,
    reverse_edges,
)
from reachweave.operators.search import spread
from reachweave.operators.short_lists import BoundedReachLists, build_condensed_lists
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import join, lookup, lookup_endpoints, join_one_to_one
from reachweave.plans.propagation import Label
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

# With at most this many overflowed nodes, enumerating their pairs is cheaper than searching for hubs.
FEW_OVERFLOWED = 32

# Hub threshold on a component's outgoing links plus two-link walks through it. The top component is always a hub.
HUB_WALKS = 256

# Hub sets are stored as bitmasks. Pairs through lower-ranked hubs beyond this limit are enumerated as usual.
MAX_HUBS = 1_024


class HubGroups(NamedTuple):
    """Components grouped by their downstream `hubs`, including themselves (`backward`), and by their upstream hubs.

    `blocks` pairs a downstream hub set (`src`) with an upstream hub set (`dst`) if they intersect.
    Every component in the `src` group then reaches every component in the `dst` group.
    """

    groups: Sized
    blocks: Sized
    words: Sequence[str]

    def share_a_hub(self, first: str, second: str) -> str:
        """Return a SQL predicate for whether two hub sets intersect, treating null as the empty set."""
        intersection = " | ".join(
            f"({first}.{word} & {second}.{word})" for word in self.words
        )
        return f"coalesce({intersection}, 0) <> 0"

    def at(self, endpoint: str, *, backward: bool, name: str) -> Sized:
        return self.groups.where(f"backward = {backward}").select(
            f"node AS {endpoint}", f"hubs AS {name}"
        )


class SplitReach(NamedTuple):
    """Component reachability, split into explicitly `listed` pairs and pairs connected through a hub."""

    listed: Sized
    sides: HubGroups | None


class Condensation:
    """A graph with each strongly connected component contracted to one node. Properties are computed lazily."""

    def __init__(self, edges: Sized):
        self._edges = edges

    @cached_property
    def members(self) -> MaterializedTable:
        """Every `node` with its `component` and the `component_size`."""
        return strong_components(self._other_edges, self.short_lists)

    @property
    def cyclic_members(self) -> Sized:
        """Every `node` with its `component`, flagged `cyclic` if the component has multiple nodes or a self-loop."""
        self_loops = (
            self._edges.where("src = dst")
            .select("src AS node", "true AS has_loop")
            .distinct()
            .save()
        )
        flagged = join_one_to_one(self.members, self_loops, ["node"], "left")
        return flagged.select(
            "node", "component", "component_size > 1 OR has_loop <=> true AS cyclic"
        )

    @property
    def components(self) -> Sized:
        """Every component as a `node`, with its `size`."""
        return self.members.where("node = component").select(
            "node", "component_size AS size"
        )

    @cached_property
    def links(self) -> MaterializedTable:
        """The number of `edges` from one component to another, or within a cyclic component."""
        links = self.other_links
        condensed = self.short_lists.condensed
        return (links.union(condensed.links) if condensed else links).save()

    @cached_property
    def other_links(self) -> Sized:
        """The links whose source component is outside the condensed islands."""
        component_edges = lookup_endpoints(
            self._other_edges, self.members.select("node", "component")
        )
        return component_edges.select(
            "src_component AS src", "dst_component AS dst"
        ).aggregate(PAIR_COLUMNS, "count(1) AS edges")

    @property
    def acyclic_links(self) -> Sized:
        return self.links.where("src <> dst").select(*PAIR_COLUMNS)

    @property
    def reach(self) -> Sized:
        """All pairs of components where a node of `src` reaches a node of `dst`."""
        return self.sized_reach.select(*PAIR_COLUMNS)

    @cached_property
    def sized_reach(self) -> Sized:
        """The `reach` pairs with `src_size` and `dst_size`. Only each component representative's list is exploded.

        Overflowed nodes may form large components, so they are expanded along component links rather than
        their own edges. A single overflowed node cannot form one, so computing the links is skipped in that case.
        """
        reach_lists = self.short_lists
        sources = self.components.rename(node="src", size="src_size")
        lists = (
            reach_lists.condensed.other_lists
            if reach_lists.condensed
            else reach_lists.lists
        )
        lists = lists.select("src", "sort_array(flatten(levels)) AS reached")
        # Cyclic nodes with identical lists share a component, and only the minimum ID can be its representative.
        cyclic_lists = lists.where("array_contains(reached, src)").aggregate(
            ["reached"], "min(src) AS src"
        )
        lists = (
            lists.where("NOT array_contains(reached, src)")
            .union(cyclic_lists)
            .at_most(lists.rows)
        )
        lists = join_one_to_one(lists, sources, ["src"]).save(
            pairs="coalesce(sum(size(reached)), 0)"
        )
        exploded_df = lists.df.selectExpr("src", "src_size", "explode(reached) AS dst")
        pairs = Sized(
            exploded_df, lists.metrics["pairs"], lists.workspace, is_scan=True
        )
        if reach_lists.overflowed.rows:
            overflow_pairs = compute_overflow_pairs(
                reach_lists,
                self.links if reach_lists.overflowed.rows > 1 else self._edges,
                Recurrence(),
            )
            pairs = pairs.union(
                lookup(overflow_pairs.select(*PAIR_COLUMNS), sources, ["src"]).save()
            )
        pairs = lookup(
            pairs, self.components.rename(node="dst", size="dst_size"), ["dst"]
        ).save()
        return (
            pairs.union(reach_lists.condensed.reach) if reach_lists.condensed else pairs
        )

    @cached_property
    def split_reach(self) -> SplitReach:
        """The `reach` pairs, split at hubs when the hub search is worthwhile. No listed pair is connected via a hub."""
        if self.short_lists.overflowed.rows <= FEW_OVERFLOWED:
            return SplitReach(self.reach, None)
        pairs, hub_groups = self.split_at_hubs
        pairs = lookup(
            pairs, hub_groups.at("src", backward=True, name="ahead"), ["src"], "left"
        )
        pairs = lookup(
            pairs, hub_groups.at("dst", backward=False, name="behind"), ["dst"], "left"
        )
        return SplitReach(
            pairs.where(f"NOT {hub_groups.share_a_hub('ahead', 'behind')}")
            .select(*PAIR_COLUMNS)
            .save(),
            hub_groups,
        )

    @cached_property
    def split_at_hubs(self) -> SplitReach:
        """The `reach` pairs, listing only those reachable without starting at or passing through a hub.

        A listed pair may also be connected via a hub. Exclude these to avoid double counting, as `split_reach` does.
        """
        hubs = _select_hubs(self.acyclic_links)
        hub_groups = _group_by_hubs(hubs, self.acyclic_links)
        non_hub_links = lookup(
            self.links, hubs.rename(node="src"), ["src"], "left"
        ).where("bit IS NULL OR src = dst")
        return SplitReach(
            transitive_closure(non_hub_links.select(*PAIR_COLUMNS).save()).pairs.select(
                *PAIR_COLUMNS
            ),
            hub_groups,
        )

    def sum_over_reach(
        self, weights: Sized, by: Sequence[str] = (), *, backward_too: bool
    ) -> DataFrame:
        """Sum the weights of all reachable components, grouped by `component` and the columns in `by`.

        `weights` has one row per `component` and `by`. Rows flagged `backward` sum over upstream components
        instead. `has_own` indicates that the component is cyclic, so its own weights are included.
        """
        listed_pairs, hub_groups = self.split_reach
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in weights.df.columns
            if name not in ("component", *by)
        ]
        workspace, weights = weights.workspace, weights.rename(component="dst")

        def join_weights(arcs: Sized) -> DataFrame:
            return (
                join(arcs, weights, ["dst"])
                if by
                else lookup(arcs, weights, ["dst"]).df
            )

        weighted_df = join_weights(
            bidirectional_edges(listed_pairs)
            if backward_too
            else listed_pairs.select("*", "false AS backward")
        )
        if hub_groups:
            dst_groups = (
                hub_groups.groups
                if backward_too
                else hub_groups.groups.where("NOT backward")
            )
            group_totals_df = aggregate(
                join_weights(dst_groups.rename(node="dst")),
                ["backward", "hubs", *by],
                *sum_exprs,
            )
            block_totals_df = join(
                bidirectional_edges(hub_groups.blocks),
                workspace.save(group_totals_df).rename(hubs="dst"),
                ["backward", "dst"],
            )
            reachable_totals = workspace.save(
                aggregate(block_totals_df, ["backward", "src", *by], *sum_exprs)
            ).rename(src="hubs")
            src_groups = hub_groups.groups.select(
                "NOT backward AS backward", "node AS src", "hubs"
            )
            hub_totals_df = join(
                src_groups, reachable_totals, ["backward", "hubs"]
            ).drop("hubs")
            weighted_df = weighted_df.unionByName(
                hub_totals_df, allowMissingColumns=True
            )
        totals_df = aggregate(
            weighted_df,
            ["backward", "src", *by],
            *sum_exprs,
            "count_if(src = dst) > 0 AS has_own",
        )
        return totals_df.withColumnRenamed("src", "component")

    @cached_property
    def short_lists(self) -> BoundedReachLists:
        """Bounded reach lists for the nodes with small reachable sets."""
        return build_condensed_lists(self._edges)

    @cached_property
    def _other_edges(self) -> Sized:
        """The outgoing edges of nodes whose component is outside the condensed islands."""
        reach_lists = self.short_lists
        if not reach_lists.condensed:
            return self._edges
        listed_edges_df = reach_lists.condensed.other_lists.df.selectExpr(
            "src", "explode(levels[0]) AS dst"
        )
        overflow_edges = lookup(
            self._edges, reach_lists.overflowed, ["src"], "semi"
        ).select(*PAIR_COLUMNS)
        return self._edges.workspace.save(listed_edges_df.union(overflow_edges.df))


def compute_condensed_closure(graph: Condensation) -> DataFrame:
    """Return the transitive closure as component pairs, each with the number of `node_pairs` it represents."""
    return graph.sized_reach.df.selectExpr(
        "src AS src_component",
        "dst AS dst_component",
        "src_size * dst_size AS node_pairs",
    )


def reach_counts(graph: Condensation) -> Sized:
    """Count how many nodes each `node` `reaches` and is `reached_by`."""
    if graph.split_reach.sides:
        sizes_df = graph.sum_over_reach(
            graph.components.rename(node="component"), backward_too=True
        )
    else:
        unpivot_expr = "stack(2, src, false, dst_size, dst, true, src_size) AS (component, backward, size)"
        sizes_df = graph.sized_reach.df.selectExpr(unpivot_expr)
    counts_df = aggregate(
        sizes_df,
        ["component"],
        "sum(if(backward, 0, size)) AS reaches",
        "sum(if(backward, size, 0)) AS reached_by",
    )
    return _join_totals_to_members(graph, counts_df)


def sum_over_reachable(
    graph: Condensation, values: Sized, *, keep: Sequence[str] = ()
) -> Sized:
    """Sum the columns of a table keyed by `node` over the distinct nodes reachable from each node.

    `on_cycle` is 1 when a node reaches itself, so its own values are included in its sums.

    With `keep`, the table must already have each node's `component`, or null for nodes outside the graph.
    The sums are then returned on the input rows alongside the `keep` columns, avoiding all joins on `node`.
    """
    member_values = (
        values.as_scan()
        if keep
        else lookup(values, graph.members.select("node", "component"), ["node"])
    )
    value_cols = [
        name for name in values.df.columns if name not in ("node", "component", *keep)
    ]
    weights = member_values.aggregate(
        ["component"], *(f"sum({name}) AS {name}" for name in value_cols)
    )
    totals_df = graph.sum_over_reach(weights, backward_too=False)
    members = member_values.select("node", "component", *keep) if keep else None
    return _join_totals_to_members(
        graph,
        totals_df.selectExpr("component", *value_cols, "int(has_own) AS on_cycle"),
        members,
    )


def compute_reach_loss(removed_nodes: Sized, edges: Sized) -> DataFrame:
    """Return the nodes that reach fewer of the remaining nodes after dropping `removed_nodes`.

    Neither `reach_before` nor `reach_after` counts the removed nodes themselves.
    """

    def count_remaining_reach(graph_edges: Sized, name: str) -> Sized:
        graph = Condensation(graph_edges)
        remaining_nodes = lookup(graph.members, removed_nodes, ["node"], "anti").select(
            "node", f"1L AS {name}"
        )
        return sum_over_reachable(graph, remaining_nodes).select("node", name).save()

    remaining_edges = (
        lookup_endpoints(edges, removed_nodes, "anti").select(*PAIR_COLUMNS).save()
    )
    before, after = run_concurrently(
        edges.workspace.spark,
        partial(count_remaining_reach, edges, "reach_before"),
        partial(count_remaining_reach, remaining_edges, "reach_after"),
    )
    comparison_df = lookup(
        lookup(before, removed_nodes, ["node"], "anti"), after, ["node"], "left"
    ).df.fillna(0, "reach_after")
    return comparison_df.where("reach_after < reach_before")


def count_reach_between_zones(
    graph: Condensation, zones: Sized, *, is_placed: bool = False
) -> DataFrame:
    """Count reachable pairs and their distinct endpoints by source and destination zone, excluding self-pairs.

    `zones` maps every `node` in the graph to a `zone`. Nodes that share a component and a zone
    are equivalent, so they are aggregated into one group with a count. Set `is_placed` only if
    `zones` already has each node's `component`.
    """
    member_zones = (
        zones
        if is_placed
        else lookup(zones, graph.members.select("node", "component"), ["node"])
    )
    groups = member_zones.aggregate(["component", "zone"], "count(1) AS nodes").save()
    target_groups = groups.rename(zone="far_zone", nodes="far_nodes")
    reachable_counts = groups.workspace.save(
        graph.sum_over_reach(target_groups, ["far_zone"], backward_too=True)
    )
    zone_pairs_df = join(groups, reachable_counts, ["component"]).selectExpr(
        "if(backward, far_zone, zone) AS src_zone",
        "if(backward, zone, far_zone) AS dst_zone",
        "backward",
        "nodes",
        "far_nodes - int(has_own AND zone = far_zone) AS others",
    )
    return aggregate(
        zone_pairs_df.where("others > 0"),
        ["src_zone", "dst_zone"],
        "sum(if(backward, 0, nodes * others)) AS pairs",
        "sum(if(backward, 0, nodes)) AS src_nodes",
        "sum(if(backward, nodes, 0)) AS dst_nodes",
    )


def transitive_reduction(graph: Condensation) -> DataFrame:
    """Return the links between components that are not implied by a longer path.

    Condensed islands are already reduced, so only the other links are joined with the reachable pairs.
    """
    (listed_pairs, hub_groups), condensed = (
        graph.split_reach,
        graph.short_lists.condensed,
    )
    links = (graph.other_links.save() if condensed else graph.links).where("src <> dst")
    indirect_pairs_df = compose(links, listed_pairs.where("src <> dst"))
    if hub_groups:
        # A link is also redundant if any successor of its source is or reaches a hub upstream of its destination.
        successor_hubs = lookup(
            links, hub_groups.at("dst", backward=True, name="ahead"), ["dst"]
        )
        mask_union_sql = ", ".join(
            f"bit_or(ahead.{word}) AS {word}" for word in hub_groups.words
        )
        links_with_hubs = lookup(
            links,
            successor_hubs.aggregate(["src"], f"struct({mask_union_sql}) AS beyond"),
            ["src"],
        )
        links_with_hubs = lookup(
            links_with_hubs,
            hub_groups.at("dst", backward=False, name="behind"),
            ["dst"],
        )
        indirect_pairs_df = indirect_pairs_df.union(
            links_with_hubs.df.where(hub_groups.share_a_hub("beyond", "behind")).select(
                *PAIR_COLUMNS
            )
        )
    reduced_df = aggregate(
        links.df.union(indirect_pairs_df.selectExpr(*PAIR_COLUMNS, "0L")),
        PAIR_COLUMNS,
        "min(edges) AS edges",
    ).where("edges > 0")
    if condensed:
        reduced_df = reduced_df.union(condensed.needed_links.df)
    return reduced_df.selectExpr(
        "src AS src_component", "dst AS dst_component", "edges"
    )


def compute_dependency_levels(graph: Condensation) -> DataFrame:
    """Return every `node` with its `level_no`: the length of the longest path of links from its component."""
    reversed_links = reverse_edges(graph.acyclic_links)
    sinks = lookup(
        graph.components,
        reversed_links.select("dst AS node").distinct(),
        ["node"],
        "anti",
    )
    levels = spread(
        sinks.select("node", "0L AS level_no"),
        reversed_links,
        [Label("level_no", "max", "level_no + length")],
    )
    return _join_totals_to_members(graph, levels.rename(node="component").df).df


def _select_hubs(links: Sized) -> MaterializedTable:
    """Return each hub `node` of a DAG with a unique `bit` index. The window covers at most `MAX_HUBS` rows."""
    walk_counts_df = degrees(links).df.selectExpr(
        "node", "(in_degree + 1D) * out_degree AS walks"
    )
    top_nodes_df = walk_counts_df.orderBy(desc("walks"), "node").limit(MAX_HUBS)
    indexed_df = top_nodes_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY true ORDER BY walks DESC, node) - 1 AS bit",
    )
    return links.workspace.save(
        indexed_df.where(f"bit = 0 OR walks >= {HUB_WALKS}").drop("walks")
    )


def _group_by_hubs(hubs: MaterializedTable, links: Sized) -> HubGroups:
    """Group components by hub set in a single traversal, keeping one row per component and direction."""
    workspace = hubs.workspace
    words = [f"word_{index}" for index in range(max(hubs.rows - 1, 0) // 64 + 1)]
    mask_exprs = (
        f"if(bit DIV 64 = {index}, shiftleft(1L, bit % 64), 0L) AS {word}"
        for index, word in enumerate(words)
    )
    hub_masks = hubs.select("node", *mask_exprs)
    successors = lookup(links, hub_masks.rename(node="src"), ["src"]).select(
        "false AS backward", "dst AS node", *words
    )
    seeds = successors.union(hub_masks.select("true AS backward", "*"))
    arcs = bidirectional_edges(links, one_scan=True)
    propagated_masks = spread(
        seeds, arcs, [Label(word, "bit_or") for word in words], keys=["backward"]
    )
    groups = propagated_masks.select(
        "backward", "node", f"struct({', '.join(words)}) AS hubs"
    ).save()

    word_expr = f"array({', '.join(f'hubs.{word}' for word in words)})[int(bit DIV 64)]"
    set_bits_expr = f"explode(filter(sequence(0, {hubs.rows - 1}), bit -> getbit({word_expr}, bit % 64) = 1)) AS bit"
    hub_bits = workspace.save(
        groups.df.select("backward", "hubs").distinct().selectExpr("*", set_bits_expr)
    )
    src_sets = hub_bits.where("backward").select("hubs AS src", "bit")
    dst_sets = hub_bits.where("NOT backward").select("hubs AS dst", "bit")
    return HubGroups(
        groups,
        workspace.save(
            join(src_sets, dst_sets, ["bit"]).select(*PAIR_COLUMNS).distinct()
        ),
        words,
    )


def _join_totals_to_members(
    graph: Condensation, totals: DataFrame, members: Sized | None = None
) -> Sized:
    """Join `totals` (one row per component) to the member nodes, filling missing totals with zero."""
    total_cols = [name for name in totals.columns if name != "component"]
    members = members or graph.members.select("node", "component")
    joined = lookup(
        members,
        Sized(totals, graph.members.rows, members.workspace),
        ["component"],
        "left",
    )
    return joined.select(
        *members.df.drop("component").columns,
        *(f"coalesce({name}, 0) AS {name}" for name in total_cols),
    )
