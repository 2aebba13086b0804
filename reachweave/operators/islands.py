"""Compute the closure of a large graph's small islands in one pass, shuffling edges but no closure pairs.

An island is a group of connected nodes, ignoring edges into high in-degree nodes and sinks. Each island is
collected into one row, along with the external edges that its walks follow. All rounds then run within
that row. The grouping affects only performance: an island is marked closed only if its row contains every
edge reachable from its nodes, and all other nodes pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachweave.plans.joins import lookup, join_one_to_one, drop_hot_keys
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

# Groups grow exponentially with each merge, so any still separate after this many are unlikely to form a small island.
MAX_MERGES = 12

# A node with an in-degree above this is replicated to its predecessors' islands instead of merging them.
MAX_TIES = 64

# Maximum depth for fetching external edges. Islands whose walks go further fall back to the general closure rounds.
MAX_EXTERNAL_HOPS = 8

# Every node may traverse all of its island's edges, so islands with more edges than this skip the in-row closure.
MAX_ISLAND_EDGES = 8_192

# BFS levels. `onward` holds every node's successors and `first` those of the start node, as indices into `nodes`.
_LEVELS_SQL = """
filter(
    aggregate(
        sequence(1, size(onward)),
        array(first),
        (known, hop) -> if(size(element_at(known, -1)) = 0, known, array_append(known, array_except(
            flatten(transform(element_at(known, -1), place -> coalesce(get(onward, place), array()))),
            flatten(known))))),
    level -> size(level) > 0)"""

# Each node's strongly connected component: for a node on a cycle, the nodes it reaches that have the same reach count.
_COMPONENT_MEMBERS_SQL = """
transform(nodes, (node, i) -> if(
    array_contains(get(reached, i), i),
    filter(reached[i], place -> size(get(reached, place)) = size(reached[i])),
    array(i)))"""

# Indices of a component's successors in other components, and of the nodes downstream of those components.
_EXIT_NODES_SQL = (
    "array_except(flatten(transform(mates[i], place -> onward[place])), mates[i])"
)
_INDIRECT_REACH_SQL = f"flatten(transform({_EXIT_NODES_SQL}, place -> array_except(coalesce(get(reached, place), array()), mates[place])))"

# Skip components that span multiple rows, so that `condensed` is set for either all of their members or none.
_CONDENSED_SQL = f"""
if(onward IS NULL OR array_max(mates[i]) >= size(own), NULL, named_struct(
    'component', names[i],
    'size', bigint(size(mates[i])),
    'targets', if(
        names[i] = list.src,
        transform(flatten(transform(mates[i], place -> onward[place])), place -> names[place]),
        NULL),
    'implied', if(names[i] = list.src, transform(array_intersect({_INDIRECT_REACH_SQL}, {_EXIT_NODES_SQL}), place -> names[place]), NULL),
    'reach', if(
        names[i] = list.src,
        transform(
            filter(reached[i], place -> names[place] = nodes[place]),
            place -> named_struct('dst', nodes[place], 'dst_size', bigint(size(mates[place])))),
        NULL)))"""


def compute_island_closures(
    initial_levels: MaterializedTable,
    edge_count: int,
    max_nodes: int,
    by: Sequence[str] = (),
    *,
    condense: bool = False,
) -> DataFrame:
    """Compute all `levels` for the nodes in each `island` of up to `max_nodes` nodes, and mark them as `closed`.

    `initial_levels` has each `src` with its successors as the only level, or null if there are too many to list.

    With `condense`, the `condensed` struct holds a node's strongly connected `component` and its `size`. The
    component's representative node also has the reachable components (`reach`), the target component of each
    edge (`targets`), and the targets that are also reachable through other components (`implied`).
    """
    workspace = initial_levels.workspace
    source_key = [*by, "src"]
    island_key = [*by, "island"]
    lists = initial_levels.where("levels IS NOT NULL").select(
        *source_key, "levels[0] AS next"
    )
    assigned = join_one_to_one(
        lists, _assign_islands(lists, edge_count, max_nodes, by), source_key, "left"
    ).df.selectExpr(
        *source_key,
        "next",
        "large <=> true AS large",
        "if(large, src, coalesce(island, src)) AS island",
    )
    grouped = aggregate(
        assigned.repartition(*island_key),
        island_key,
        "collect_list(struct(src, next)) AS own",
        "max(large) AS large",
    )
    islands = workspace.save(grouped)
    with_external_nodes = join_one_to_one(
        islands,
        _collect_external_nodes(islands, initial_levels, edge_count, max_nodes, by),
        island_key,
        "left",
    ).df

    within_limits_sql = f"size(nodes) <= {max_nodes} AND size(flatten(lists.next)) <= {MAX_ISLAND_EDGES}"
    successor_indices_sql = "transform(lists.next, next -> transform(next, node -> int(array_position(nodes, node)) - 1))"
    first_levels_sql = "onward" if condense else "slice(onward, 1, size(own))"
    traversed = (
        with_external_nodes.selectExpr(
            "*", "if(guests IS NULL, own, array_union(own, guests)) AS lists"
        )
        .selectExpr("*", "array_union(lists.src, flatten(lists.next)) AS nodes")
        .selectExpr(
            "*",
            f"if(NOT (large OR leads_on <=> true) AND {within_limits_sql}, {successor_indices_sql}, NULL) AS onward",
        )
        .selectExpr(
            "*", f"transform({first_levels_sql}, first -> {_LEVELS_SQL}) AS walks"
        )
    )
    levels_sql = "transform(walks[i], level -> transform(level, place -> nodes[place]))"
    fields_sql = f"'src', list.src, 'levels', if(walks IS NULL, array(list.next), {levels_sql}), 'closed', walks IS NOT NULL"
    if condense:
        fields_sql += f", 'condensed', {_CONDENSED_SQL}"
        traversed = (
            traversed.selectExpr(
                "*", "transform(walks, walk -> flatten(walk)) AS reached"
            )
            .selectExpr("*", f"{_COMPONENT_MEMBERS_SQL} AS mates")
            .selectExpr(
                "*",
                "transform(mates, same -> array_min(transform(same, place -> nodes[place]))) AS names",
            )
        )
    node_levels = traversed.selectExpr(
        *island_key, f"inline(transform(own, (list, i) -> named_struct({fields_sql})))"
    )
    overflowed = initial_levels.df.where("levels IS NULL").selectExpr(
        *source_key, "levels", "false AS closed"
    )
    return node_levels.unionByName(overflowed, allowMissingColumns=True)


def _collect_external_nodes(
    islands: MaterializedTable,
    initial_levels: MaterializedTable,
    edge_count: int,
    max_nodes: int,
    by: Sequence[str],
) -> Sized:
    """Collect the external nodes reachable from each island, with their successors, as `guests`.

    Sets `leads_on` instead if those nodes exceed the size or hop limit, or if one has no adjacency list.
    """
    workspace = islands.workspace
    source_key = [*by, "src"]
    island_key = [*by, "island"]
    lists = initial_levels.select(*source_key, "struct(src, levels[0] AS next) AS list")
    pending = islands.df.where("NOT large").selectExpr(
        *island_key,
        "slice(own, 1, 0) AS guests",
        "array_except(flatten(own.next), own.src) AS wanted",
    )
    frontier_size, iterations = edge_count, []
    while frontier_size or not iterations:
        frontier = Sized(
            pending.selectExpr(*island_key, "explode(wanted) AS src"),
            frontier_size,
            workspace,
            is_scan=True,
        )
        fetched = lookup(frontier, lists, source_key).df.selectExpr(
            *island_key, "list", "true AS fresh"
        )
        merged = aggregate(
            fetched.union(
                pending.selectExpr(*island_key, "explode(guests)", "false")
            ).repartition(*island_key),
            island_key,
            "collect_list(list) AS guests",
            "array_except(flatten(collect_list(if(fresh, list.next, NULL))), collect_list(list.src)) AS wanted",
            "max(list.next IS NULL) AS at_hub",
        )
        exceeds_hops_sql = (
            f"{len(iterations) + 1 >= MAX_EXTERNAL_HOPS} AND size(wanted) > 0"
        )
        exceeds_limits_sql = (
            f"at_hub OR size(guests) + size(wanted) > {max_nodes} OR {exceeds_hops_sql}"
        )
        bounded = merged.selectExpr(
            *island_key,
            f"{exceeds_limits_sql} AS leads_on",
            f"if({exceeds_limits_sql}, NULL, guests) AS guests",
            f"if({exceeds_limits_sql}, array(), wanted) AS wanted",
        )
        iterations.append(
            workspace.save(bounded, asked="coalesce(sum(size(wanted)), 0)")
        )
        pending = iterations[-1].df.where("size(wanted) > 0")
        frontier_size = iterations[-1].metrics["asked"]
    return (
        workspace.combine(iterations)
        .where("size(wanted) = 0", rows=iterations[0].rows)
        .select(*island_key, "leads_on", "guests")
    )


def _assign_islands(
    lists: Sized, edge_count: int, max_nodes: int, by: Sequence[str]
) -> Sized:
    """Assign an `island` to each `src` connected to other nodes, flagging islands over `max_nodes` as `large`.

    Every node starts as the `head` of a group containing itself and its successors. Heads that share a
    `member` are then merged into a new group, with a pseudorandom one of them as its leader.
    """
    workspace = lists.workspace
    member_key = [*by, "member"]
    island_key = [*by, "island"]
    memberships = lists.df.selectExpr(
        *by, "src AS head", "explode(array_append(next, src)) AS member"
    )
    membership_count = edge_count + lists.rows
    merges = []
    while membership_count and len(merges) < MAX_MERGES:
        # Drop hot keys: a member of that many groups is either in no small island or only an endpoint of its walks.
        without_hot_keys = drop_hot_keys(
            Sized(memberships, membership_count, workspace, is_scan=True), member_key
        )
        heads_by_member = aggregate(
            without_hot_keys.repartition(*member_key),
            member_key,
            "collect_set(head) AS heads",
        )
        if not merges:
            heads_by_member = heads_by_member.where(
                f"size(heads) BETWEEN 2 AND {MAX_TIES + 1} AND array_contains(heads, member)"
            ).drop("member")
        merges.append(
            workspace.save(
                heads_by_member,
                ties="coalesce(sum(if(size(heads) > 1, size(heads), 0)), 0)",
            )
        )
        overlaps = merges[-1].df.where("size(heads) > 1")
        membership_count = merges[-1].metrics["ties"]
        memberships = overlaps.selectExpr(
            "*", f"{_leader_sql(len(merges))} AS head"
        ).selectExpr(*by, "head", "explode(heads) AS member")
    labels = lists.where("false", rows=0).select(*by, "src AS member", "src AS island")
    for merge_round in range(len(merges), 1, -1):
        child_labels = merges[merge_round - 1].select(
            *member_key, f"{_leader_sql(merge_round)} AS island"
        )
        parent_labels = labels.rename(member="island", island="top")
        labels = lookup(child_labels, parent_labels, island_key, "left").select(
            *member_key, "coalesce(top, island) AS island"
        )
    labels = labels.rename(member="src").save()
    workspace.discard(*merges)
    large_islands = (
        labels.aggregate(island_key, f"count(1) > {max_nodes} AS large")
        .where("large")
        .save()
    )
    return lookup(labels, large_islands, island_key, "left")


def _leader_sql(draw: int) -> str:
    return f"array_min(transform(heads, node -> struct(xxhash64({draw}, node) AS rank, node AS node))).node"
