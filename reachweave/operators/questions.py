"""Answer batches of reachability queries ("does src reach dst?") without computing a closure.

All queries run together as bidirectional searches. A query finishes as soon as its two searches meet,
either frontier is exhausted or its hop limit is reached. Each pass expands the side with fewer edges
to traverse, or both sides if their costs are similar.

Two optimizations keep the cost from growing as query count times graph size. When many queries are about
to expand the same hub, they all stop there and share the distances from a single search from that hub.
If the searches still grow large, the reachability index prunes the queries with unreachable destinations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from reachweave.operators.condensation import Condensation
from reachweave.operators.hub_index import HubIndex, ask_index, build_index
from reachweave.operators.relations import (
    IS_VALID_PAIR,
    PAIR_COLUMNS,
    bidirectional_edges,
    degrees,
)
from reachweave.plans.joins import (
    RepeatedJoin,
    fits_broadcast,
    join,
    lookup,
    lookup_endpoints,
)
from reachweave.plans.propagation import Label, propagate
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

# A side pauses while its frontier edge count exceeds both CHEAP_EDGES and IMBALANCE_FACTOR times the
# other side's. Sides of similar cost expand together, which halves the number of passes.
CHEAP_EDGES = 32
IMBALANCE_FACTOR = 3

# Queries stop at a node if at least this many would together traverse more than this fraction of all edges from it.
HUB_QUERY_THRESHOLD = 4
HUB_SHARE = 0.5

# Build the index once the visited row count exceeds this multiple of the combined edge and query count.
VISITS_BEFORE_INDEX = 4


class SearchGraph(NamedTuple):
    """A graph prepared for search: node `degrees`, and `arcs` in both directions with each target's degree."""

    degrees: Sized
    arcs: Sized
    index: HubIndex | None = None

    @classmethod
    def of(cls, edges: Sized | SearchGraph) -> SearchGraph:
        if isinstance(edges, SearchGraph):
            return edges
        node_degrees = degrees(edges).save()
        arcs = lookup(
            bidirectional_edges(edges), node_degrees.rename(node="dst"), ["dst"]
        ).select(
            "backward",
            "src AS here",
            "dst AS there",
            "if(backward, in_degree, out_degree) AS edges_there",
            *(name for name in edges.df.columns if name not in PAIR_COLUMNS),
        )
        return cls(node_degrees, arcs.save())


class SearchResult(NamedTuple):
    """The best `walks` found, and the `stops` where searches ended early.

    A stop holds the query key, the direction (`backward`), the node (`here`), the `hops` to it, its
    untraversed `edges`, and whether it `is_hub` or was only pending at the time. For a query without
    stops, the walk is the shortest. For the others, any shorter walk passes through a hub.
    """

    walks: Sized
    stops: Sized | None


def find_shortest_walks(
    questions: Sized, edges: Sized | SearchGraph, *, routes: bool = False
) -> Sized:
    """Return the `hops` of the shortest non-empty walk for each query that has one.

    `questions` holds distinct rows of `src`, `dst` and `max_hops` (null for no limit). With `routes`,
    a `route` column lists the nodes of one such walk.
    """
    graph = SearchGraph.of(edges)
    walks, stops = search_both_ends(questions, graph, routes=routes)
    if not stops:
        return walks
    hubs = stops.where("is_hub").select("here AS node").distinct().save()
    candidates = walks.df.unionByName(
        _find_walks_via_hubs(questions, hubs, graph, routes)
    )
    shortest = aggregate(
        candidates,
        PAIR_COLUMNS,
        f"min(struct({', '.join(walks.df.columns[2:])})) AS best",
    )
    return questions.workspace.save(shortest.select(*PAIR_COLUMNS, "best.*"))


def search_both_ends(
    questions: Sized,
    graph: SearchGraph,
    *,
    context: Sequence[str] = (),
    usable: str = "true",
    routes: bool = False,
    stop_at_hubs: bool = True,
) -> SearchResult:
    """Run a bidirectional search for each query, keyed by its pair and any `context` columns.

    `usable` is a SQL predicate over the context and edge columns that selects the edges a query may traverse.
    """
    workspace = questions.workspace
    edge_count = graph.arcs.rows // 2
    search = _BidirectionalSearch(
        graph.degrees, [*PAIR_COLUMNS, *context], usable, routes
    )
    visited = search.start(questions)
    statuses = [search.judge(visited)]
    stops = []
    index_applied = False
    with RepeatedJoin(graph.arcs, ["backward", "here"]) as arcs:
        while (metrics := statuses[-1].metrics)["open"]:
            active_queries = (
                statuses[-1]
                .where("go_out OR go_in", rows=metrics["open"])
                .select(*search.key, "go_out", "go_in")
            )
            if not index_applied and visited.rows > VISITS_BEFORE_INDEX * (
                edge_count + questions.rows
            ):
                active_queries, index_applied = (
                    _filter_reachable_queries(active_queries, graph),
                    True,
                )
            rows, tables_to_discard = lookup(visited, active_queries, search.key), [
                visited
            ]
            if not fits_broadcast(active_queries):
                # Materialize the rows: they are read several times, and each read would repeat the shuffle.
                tables_to_discard.append(rows := rows.save())
            frontier = search.frontier(rows, metrics["frontier"])
            if stop_at_hubs and metrics["heavy_edges"] > HUB_SHARE * edge_count:
                hubs = _find_hot_hubs(frontier, HUB_SHARE * edge_count)
                if hubs.rows:
                    stops.append(_find_hub_stops(hubs, frontier, search.key))
                    frontier = lookup(frontier, hubs, ["backward", "here"], "anti")
            visited = search.advance(rows, frontier, arcs)
            workspace.discard(*tables_to_discard)
            statuses.append(search.judge(visited))
    answered_count = sum(status.metrics["answered"] for status in statuses)
    answered = workspace.combine(statuses).where(
        "hops <= max_hops", rows=answered_count
    )
    walks = answered.select(*search.key, "hops", *(["route"] if routes else []))
    return SearchResult(walks, workspace.combine(stops) if stops else None)


def find_shortest_cycles(edges: Sized) -> Sized:
    """Return every `node` that reaches itself, with its minimum `cycle_length`.

    Nodes with a short reachability list are looked up in that list. For the others, a self-loop has
    length 1, and a strongly connected component that is a simple cycle has a length equal to its size.
    Only the remaining nodes are searched, each within its component.
    """
    graph = Condensation(edges)
    short_lists = graph.short_lists
    cycles = short_lists.pairs.where("src = dst", rows=short_lists.lists.rows).select(
        "src", "hops"
    )
    if short_lists.overflowed.rows:
        self_loops = lookup(
            edges.where("src = dst"), short_lists.overflowed, ["src"], "semi"
        ).select("src", "1L AS hops")
        internal_edges = lookup_endpoints(edges, graph.members).where(
            "src_component = dst_component AND src <> dst"
        )
        internal_edges = internal_edges.select(
            *PAIR_COLUMNS, "src_component AS component"
        ).save()
        members = lookup(
            lookup(short_lists.overflowed, self_loops, ["src"], "anti"),
            graph.members.rename(node="src"),
            ["src"],
        )
        cyclic_nodes = lookup(
            members,
            internal_edges.aggregate(["component"], "count(1) AS edges"),
            ["component"],
        )
        cyclic_nodes = cyclic_nodes.save(tangled="count_if(edges > component_size)")
        cycles = cycles.union(self_loops).union(
            cyclic_nodes.where("edges = component_size").select("src", "edges AS hops")
        )
        unresolved_nodes = cyclic_nodes.where(
            "edges > component_size", rows=cyclic_nodes.metrics["tangled"]
        )
        if unresolved_nodes.rows:
            questions = unresolved_nodes.select(
                "src", "src AS dst", "int(NULL) AS max_hops"
            )
            cycles = cycles.union(
                find_shortest_walks(
                    questions, internal_edges.select(*PAIR_COLUMNS)
                ).select("src", "hops")
            )
    return cycles.select("src AS node", "hops AS cycle_length")


def answer_requests(requests: Sized, edges: Sized | SearchGraph) -> Sized:
    """Add `reachable` and `hops` to rows that have `src`, `dst` and `max_hops`.

    Requests for the same pair share one search, which uses the largest of their hop limits.
    """
    max_hops_sql = "if(count(max_hops) = count(1), max(max_hops), NULL) AS max_hops"
    return join_reachability(
        requests,
        find_shortest_walks(
            requests.where(IS_VALID_PAIR).aggregate(PAIR_COLUMNS, max_hops_sql), edges
        ),
    )


def join_reachability(
    requests: Sized, walks: Sized, key: Sequence[str] = ("src", "dst")
) -> Sized:
    """Join requests to shortest walks to add `reachable` and `hops`. `reachable` is null if either endpoint is null."""
    within_limit_sql = "coalesce(shortest <= coalesce(max_hops, shortest), false)"
    return lookup(requests, walks.select(*key, "hops AS shortest"), key, "left").select(
        *requests.df.columns,
        f"if(src IS NULL OR dst IS NULL, NULL, {within_limit_sql}) AS reachable",
        f"if({within_limit_sql}, shortest, NULL) AS hops",
    )


def _filter_reachable_queries(questions: Sized, graph: SearchGraph) -> Sized:
    edges = (
        graph.arcs.where("NOT backward")
        .select("here AS src", "there AS dst")
        .distinct()
    )
    index = graph.index or build_index(Condensation(edges.save()))
    return (
        ask_index(index, questions)
        .where("reachable")
        .select(*questions.df.columns)
        .save()
    )


def _find_hot_hubs(frontier: Sized, edge_threshold: float) -> MaterializedTable:
    candidates = frontier.where(f"moves AND edges > {CHEAP_EDGES}").aggregate(
        ["backward", "here"],
        f"count(1) >= {HUB_QUERY_THRESHOLD} AND sum(edges) > {edge_threshold} AS is_hub",
    )
    return candidates.where("is_hub").save()


def _find_hub_stops(hubs: Sized, frontier: Sized, key: list[str]) -> MaterializedTable:
    high_degree_rows = frontier.where(f"edges > {CHEAP_EDGES}").select(
        *key, "backward", "here", "hops", "edges"
    )
    flagged = lookup(high_degree_rows, hubs, ["backward", "here"], "left").save()
    return lookup(flagged, flagged.where("is_hub").select(*key), key, "semi").save()


def _find_walks_via_hubs(
    questions: Sized, hubs: Sized, graph: SearchGraph, routes: bool
) -> DataFrame:
    """Find each query's walks through a hub, using one forward and one backward search per hub."""
    route_sql = ", array_append(way.route, dst) AS route" if routes else ""
    path_label = Label("way", send=f"struct(way.hops + 1 AS hops{route_sql})")
    arcs = graph.arcs.select("backward", "here AS src", "there AS dst")
    initial_path_sql = (
        f"struct(0L AS hops{', array(node) AS route' if routes else ''}) AS way"
    )
    initial_paths = hubs.select("node AS hub", "node", initial_path_sql)
    first_hops = lookup(arcs, initial_paths.rename(node="src"), ["src"])
    seeds = first_hops.select(
        "backward", "hub", "dst AS node", f"{path_label.sent} AS way"
    )
    hub_paths = propagate(seeds, arcs, [path_label], keys=["backward", "hub"]).as_scan()

    def get_endpoint_paths(endpoint: str, direction_sql: str) -> Sized:
        paths = (
            hub_paths.where(direction_sql)
            .select("hub", "node", "way")
            .union(initial_paths)
        )
        return paths.rename(node=endpoint, way=f"{endpoint}_way")

    paths_to_hubs = questions.workspace.save(
        join(questions, get_endpoint_paths("src", "backward"), ["src"])
    )
    walks = join(
        paths_to_hubs, get_endpoint_paths("dst", "NOT backward"), ["hub", "dst"]
    ).selectExpr(
        *PAIR_COLUMNS,
        "max_hops",
        "src_way.hops + dst_way.hops AS hops",
        *(
            [
                "concat(reverse(src_way.route), slice(dst_way.route, 2, int(dst_way.hops))) AS route"
            ]
            if routes
            else []
        ),
    )
    return walks.where("hops BETWEEN 1 AND coalesce(max_hops, hops)").drop("max_hops")


class _BidirectionalSearch:
    """The steps of a bidirectional breadth-first search.

    There is one visited row per query and `node`. It holds the hops from the source (`out_hops`)
    and to the destination (`in_hops`) where known, and the node's untraversed edge count in each
    direction (`out_edges`, `in_edges`). The destination is stored as a null node to distinguish
    it from the source in cycle queries.
    """

    def __init__(self, node_degrees: Sized, key: list[str], usable: str, routes: bool):
        self.key = key
        self._usable = usable
        self._routes = routes
        self._degrees = node_degrees

    def start(self, questions: Sized) -> MaterializedTable:
        """Seed both endpoints of each query whose source has an outgoing edge and destination an incoming edge."""
        with_limits = questions.select(
            *self.key, f"coalesce(bigint(max_hops), {2**63 - 1}) AS max_hops"
        )
        candidates = lookup_endpoints(with_limits, self._degrees).where(
            "src_out_degree > 0 AND dst_in_degree > 0"
        )
        endpoints = candidates.df.selectExpr(
            "*", "explode(array(false, true)) AS backward"
        )
        return questions.workspace.save(
            self._visits(
                endpoints,
                node="if(backward, NULL, src)",
                hops="0L",
                edges="if(backward, dst_in_degree, src_out_degree)",
                route="cast(array() AS array<bigint>)",
            )
        )

    def judge(self, visited: MaterializedTable) -> MaterializedTable:
        """Return one status row per active or answered query, with its result so far and the sides to expand."""
        route_sql = (
            "concat(out_way.route, array(coalesce(node, dst)), reverse(in_way.route))"
        )
        shortest_walk_sql = f"min(if(out_hops + in_hops IS NULL, NULL, struct(out_hops + in_hops AS hops, {route_sql} AS route)))"
        totals = visited.aggregate(
            [*self.key, "max_hops"],
            "min(out_hops + in_hops) AS hops",
            "max(out_hops) + max(in_hops) AS covered",
            "sum(out_edges) AS out_edges",
            "sum(in_edges) AS in_edges",
            "count_if(out_edges > 0) AS out_nodes",
            "count_if(in_edges > 0) AS in_nodes",
            *(
                f"sum(if({side}_edges > {CHEAP_EDGES}, {side}_edges, 0)) AS {side}_heavy"
                for side in ("out", "in")
            ),
            *([f"{shortest_walk_sql}.route AS route"] if self._routes else []),
        )
        is_active_sql = (
            "hops IS NULL AND covered < max_hops AND out_edges > 0 AND in_edges > 0"
        )
        statuses = totals.select(
            "*",
            f"{is_active_sql} AND out_edges <= greatest({CHEAP_EDGES}, {IMBALANCE_FACTOR} * in_edges) AS go_out",
            f"{is_active_sql} AND in_edges <= greatest({CHEAP_EDGES}, {IMBALANCE_FACTOR} * out_edges) AS go_in",
        )
        return statuses.where("go_out OR go_in OR hops <= max_hops").save(
            open="count_if(go_out OR go_in)",
            answered="count(hops)",
            frontier="sum(if(go_out OR go_in, out_nodes + in_nodes, 0))",
            heavy_edges="sum(if(go_out, out_heavy, 0) + if(go_in, in_heavy, 0))",
        )

    def frontier(self, rows: Sized, frontier_size: int) -> Sized:
        """Return active queries' visited rows with untraversed `edges`; `moves` flags those to expand in this pass."""
        by_direction = rows.df.selectExpr(
            "*", "explode(array(false, true)) AS backward"
        ).selectExpr(
            *self.key,
            "max_hops",
            "backward",
            "coalesce(node, dst) AS here",
            "if(backward, in_hops, out_hops) AS hops",
            "if(backward, in_edges, out_edges) AS edges",
            "if(backward, go_in, go_out) AS moves",
            *(["if(backward, in_way, out_way).route AS route"] if self._routes else []),
        )
        return Sized(
            by_direction.where("edges > 0"), frontier_size, rows.workspace, rows.is_scan
        )

    def advance(
        self, rows: Sized, frontier: Sized, arcs: RepeatedJoin
    ) -> MaterializedTable:
        """Expand the selected sides of active queries by one hop and merge the result into their visited `rows`."""
        new_visits = self._visits(
            arcs.join(frontier.where("moves")).where(self._usable),
            node="if(backward, there, nullif(there, dst))",
            hops="hops + 1",
            edges="edges_there",
            route="array_append(route, here)",
        )
        previous_visits = rows.df.selectExpr(
            *(name for name in new_visits.columns if not name.endswith("_edges")),
            "if(go_out AND out_edges > 0, 0, out_edges) AS out_edges",
            "if(go_in AND in_edges > 0, 0, in_edges) AS in_edges",
        )
        group_key = [*self.key, "max_hops", "node"]
        min_exprs = [
            f"min({name}) AS {name}"
            for name in new_visits.columns
            if name not in group_key
        ]
        return rows.workspace.save(
            aggregate(previous_visits.unionByName(new_visits), group_key, *min_exprs)
        )

    def _visits(
        self, rows: DataFrame, node: str, hops: str, edges: str, route: str
    ) -> DataFrame:
        """Build visited rows for the direction given by `backward`, leaving the other direction's columns null."""
        exprs = {"hops": hops, "edges": edges}
        if self._routes:
            exprs["way"] = f"struct({hops} AS hops, {route} AS route)"
        return rows.selectExpr(
            *self.key,
            "max_hops",
            f"{node} AS node",
            *(
                f"if(backward, NULL, {expr}) AS out_{name}"
                for name, expr in exprs.items()
            ),
            *(
                f"if(backward, {expr}, NULL) AS in_{name}"
                for name, expr in exprs.items()
            ),
        )
