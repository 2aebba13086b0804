"""Impact analysis: how many pairs a proposed link would add to the transitive closure.

A link from u to v connects everything upstream of u to everything downstream of v. Each set is a union
of cells: individual components, and groups of components connected to that endpoint via a hub. New pairs are
counted per pair of cells, so neither large components nor hub groups are ever expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachweave.operators.condensation import Condensation, SplitReach
from reachweave.operators.relations import (
    PAIR_COLUMNS,
    bidirectional_edges,
    nodes,
    reverse_edges,
)
from reachweave.plans.joins import (
    join,
    lookup,
    lookup_endpoints,
    prefilter_by_keys,
    join_one_to_one,
)
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate


def compute_link_impact(graph: Condensation, proposed_links: Sized) -> DataFrame:
    """Return the number of `new_pairs` each link would add to the closure, and whether it `closes_cycle`.

    Links must be distinct and are evaluated independently. Either endpoint may be a node not yet in the graph.
    """
    workspace = proposed_links.workspace
    split = graph.split_at_hubs
    mapped_links = (
        lookup_endpoints(
            proposed_links, graph.members.select("node", "component"), "left"
        )
        .select(
            "struct(src, dst) AS link",
            "coalesce(src_component, src) AS src",
            "coalesce(dst_component, dst) AS dst",
        )
        .save()
    )
    query_pairs = mapped_links.select(*PAIR_COLUMNS).distinct().save()
    components = _combine_sizes_and_hubs(
        graph.components.union(nodes(query_pairs).select("node", "1L AS size")),
        split.sides.groups,
    )

    unreachable_filter = "NOT backward AND NOT joined"
    cycle_filter = "backward AND joined"
    reachability = _joined(bidirectional_edges(query_pairs, one_scan=True), split)
    reachability = reachability.save(
        open=f"count_if({unreachable_filter})", returning=f"count_if({cycle_filter})"
    )
    new_links = reachability.where(
        unreachable_filter, rows=reachability.metrics["open"]
    ).select(*PAIR_COLUMNS)
    cells = _build_reach_cells(
        bidirectional_edges(new_links)
        .select("backward", "dst AS src")
        .distinct()
        .save(),
        components,
        split,
    )
    upstream_cells = cells.where("backward").select(
        "src", "cell AS upper", "size AS upper_size"
    )
    downstream_cells = cells.where("NOT backward").select(
        "src AS dst", "cell AS lower", "size AS lower_size"
    )
    cell_pairs_df = join(
        workspace.save(join(new_links, upstream_cells, ["src"])),
        downstream_cells,
        ["dst"],
    )
    non_hub_pairs = workspace.save(
        cell_pairs_df.where(
            f"NOT {split.sides.share_a_hub('upper.hubs', 'lower.hubs')}"
        )
    )
    new_pair_counts = lookup(
        non_hub_pairs,
        _count_listed_cell_pairs(cells, components, split),
        ["upper", "lower"],
        "left",
    ).aggregate(
        PAIR_COLUMNS, "sum(upper_size * lower_size - coalesce(pairs, 0)) AS gain"
    )
    reverse_reachable = reachability.where(
        cycle_filter, rows=reachability.metrics["returning"]
    )
    cycle_links = reverse_edges(reverse_reachable).select(
        *PAIR_COLUMNS, "true AS comes_back"
    )
    impact = lookup(
        lookup(
            mapped_links,
            new_pair_counts.at_most(query_pairs.rows),
            PAIR_COLUMNS,
            "left",
        ),
        cycle_links,
        PAIR_COLUMNS,
        "left",
    )
    return impact.df.selectExpr(
        "link.*",
        "coalesce(gain, 0) AS new_pairs",
        "src = dst OR comes_back IS NOT NULL AS closes_cycle",
    )


def _combine_sizes_and_hubs(sizes: Sized, groups: Sized) -> Sized:
    """Return every `node` with its `size` and `hubs` per direction, unpivoted from one materialized row per node."""
    merged_df = aggregate(
        sizes.df.unionByName(groups.df, allowMissingColumns=True),
        ["node"],
        "max(size) AS size",
        "max(if(backward, hubs, NULL)) AS ahead",
        "max(if(backward, NULL, hubs)) AS behind",
    )
    materialized = sizes.workspace.save(merged_df)
    unpivoted_df = materialized.df.selectExpr(
        "node", "size", "stack(2, true, ahead, false, behind) AS (backward, hubs)"
    )
    return Sized(unpivoted_df, 2 * materialized.rows, sizes.workspace, is_scan=True)


def _joined(pairs: Sized, split: SplitReach) -> Sized:
    """Add a `joined` flag indicating whether each component pair is in the transitive closure."""
    annotated = lookup(
        pairs,
        split.listed.select(*PAIR_COLUMNS, "true AS is_listed"),
        PAIR_COLUMNS,
        "left",
    )
    annotated = lookup(
        annotated, split.sides.at("src", backward=True, name="ahead"), ["src"], "left"
    )
    annotated = lookup(
        annotated, split.sides.at("dst", backward=False, name="behind"), ["dst"], "left"
    )
    reachable_expr = f"is_listed IS NOT NULL OR {split.sides.share_a_hub('ahead', 'behind')} AS joined"
    return annotated.select(*pairs.df.columns, reachable_expr)


def _build_reach_cells(
    endpoints: Sized, components: Sized, split: SplitReach
) -> MaterializedTable:
    """Build disjoint cells covering each endpoint `src` and everything downstream of it (upstream if `backward`).

    A `cell` is a `node` with its `hubs`; a null node represents all components with those hubs. A component
    connected to the endpoint via a hub belongs to such a group, so it gets no singleton cell even if the pair is listed.
    """
    join_keys = ["backward", "src"]
    endpoint_hubs = lookup(
        endpoints,
        components.select("NOT backward AS backward", "node AS src", "hubs AS own"),
        join_keys,
    ).save()
    listed_pairs = prefilter_by_keys(
        bidirectional_edges(split.listed.where("src <> dst"), one_scan=True),
        endpoints,
        join_keys,
    )
    candidates = (
        lookup(listed_pairs, endpoint_hubs, join_keys)
        .union(endpoint_hubs.select("*", "src AS dst"))
        .rename(dst="node")
    )
    singletons = lookup(candidates, components, ["backward", "node"]).where(
        f"NOT {split.sides.share_a_hub('own', 'hubs')}"
    )
    group_sizes = components.aggregate(["backward", "hubs"], "sum(size) AS size")
    connected_groups = lookup(
        bidirectional_edges(split.sides.blocks).rename(src="own", dst="hubs"),
        group_sizes,
        ["backward", "hubs"],
    )
    group_cells_df = join(endpoint_hubs, connected_groups, ["backward", "own"])
    cells_df = singletons.df.unionByName(group_cells_df, allowMissingColumns=True)
    return endpoints.workspace.save(
        cells_df.selectExpr(*join_keys, "struct(node, hubs) AS cell", "size")
    )


def _count_listed_cell_pairs(
    cells: Sized, components: Sized, split: SplitReach
) -> MaterializedTable:
    """Count the listed node `pairs` from each `upper` cell to each `lower` cell that shares no hub with it.

    A component counts as a singleton cell only in the direction in which it appears in `cells`.
    """
    singletons = (
        cells.select("backward", "cell.node", "true AS single")
        .where("node IS NOT NULL")
        .distinct()
    )
    cell_members = join_one_to_one(
        components, singletons, ["backward", "node"], "left"
    ).where("single OR hubs IS NOT NULL")
    cell_members = cell_members.save(
        src="count_if(backward)", dst="count_if(NOT backward)"
    )
    members_by_endpoint = {
        endpoint: cell_members.where(
            condition, rows=cell_members.metrics[endpoint]
        ).rename(node=endpoint, hubs=f"{endpoint}_hubs", size=f"{endpoint}_size")
        for endpoint, condition in (("src", "backward"), ("dst", "NOT backward"))
    }
    pairs = split.listed
    for endpoint, members in members_by_endpoint.items():
        pairs = prefilter_by_keys(pairs, members, [endpoint])
    for endpoint, members in members_by_endpoint.items():
        pairs = lookup(pairs, members.rename(single=f"{endpoint}_single"), [endpoint])
    pairs_df = pairs.df.where(f"NOT {split.sides.share_a_hub('src_hubs', 'dst_hubs')}")
    for endpoint, cell_col in (("src", "upper"), ("dst", "lower")):
        cell_nodes_expr = f"if({endpoint}_single, array({endpoint}, NULL), array(NULL))"
        pairs_df = pairs_df.selectExpr(
            "*",
            f"explode(if({endpoint}_hubs IS NULL, array({endpoint}), {cell_nodes_expr})) AS {cell_col}_node",
        )
        pairs_df = pairs_df.selectExpr(
            "*",
            f"struct({cell_col}_node AS node, {endpoint}_hubs AS hubs) AS {cell_col}",
        )
    return cells.workspace.save(
        aggregate(pairs_df, ["upper", "lower"], "sum(src_size * dst_size) AS pairs")
    )
