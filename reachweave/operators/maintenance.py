"""Incrementally maintain stored results as edges are added and removed, avoiding a full recompute."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from reachweave.operators.closure import transitive_closure
from reachweave.operators.relations import PAIR_COLUMNS
from reachweave.operators.search import HOPS, min_hops_from_origins, spread
from reachweave.operators.short_lists import ENDPOINTS_PER_TASK, MAX_LIST
from reachweave.plans.joins import (
    fits_broadcast,
    join,
    lookup,
    prefilter_by_keys,
    upsert_rows,
)
from reachweave.plans.propagation import Label, propagate
from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

# Above this fraction of changed edges, a full recompute is cheaper than an incremental update.
REPAIR_SHARE = 0.01

# Number of consecutive stored pairs in each audit batch (`run`).
PAIRS_PER_RUN = 8_192


class ClosureUpserts(NamedTuple):
    """The rows to upsert into a closure's `pairs`, and into the `links` that generate them."""

    pairs: Sized
    links: MaterializedTable


def extend_closure(
    stored: Sized, stored_links: Sized, added_edges: Sized
) -> ClosureUpserts:
    """Return the closure rows that the added edges insert or update to an earlier time.

    Edges and pairs have a start time, `since`. A walk takes the latest time of its edges, and a pair
    the earliest time of its walks. An edge that is no earlier than its pair is redundant and is
    excluded from the links. Only pairs whose source reaches an added edge are processed.
    """
    workspace = stored.workspace
    stored_since = prefilter_by_keys(stored, added_edges, PAIR_COLUMNS).select(
        *PAIR_COLUMNS, "since AS stored_since"
    )
    compared = lookup(added_edges, stored_since, PAIR_COLUMNS, "left")
    link_upserts = (
        compared.where("stored_since IS NULL OR since < stored_since")
        .select(*PAIR_COLUMNS, "since")
        .save()
    )
    edges = upsert_rows(stored_links, link_upserts, PAIR_COLUMNS).rename(since="opened")

    incoming_walks = join(
        stored.select("src AS source", "dst AS src", "since AS before"),
        link_upserts,
        ["src"],
    )
    candidates = incoming_walks.selectExpr(
        "source", "dst AS node", "greatest(before, since) AS since"
    ).union(link_upserts.df)
    seeds = workspace.save(
        aggregate(candidates, ["source", "node"], "min(since) AS since")
    )
    settled = stored.select("src AS source", "dst AS node", "since")
    if stored.rows:
        sources = seeds.select("source").distinct().save()
        # Pairs from other sources are harmless, so skip the semi join when a scan filter is available.
        prefiltered = prefilter_by_keys(settled, sources, ["source"])
        settled = (
            lookup(settled, sources, ["source"], "semi")
            if prefiltered is settled
            else prefiltered
        ).save()
    since_label = Label("since", send="greatest(since, opened)")
    pair_upserts = propagate(
        seeds, edges, [since_label], keys=["source"], settled=settled
    )
    return ClosureUpserts(pair_upserts.rename(source="src", node="dst"), link_upserts)


def filter_effective_changes(edges: Sized, link_states: Sized) -> MaterializedTable:
    """Return the rows of `link_states` whose `is_up` differs from the current state in `edges`."""
    existing = prefilter_by_keys(edges, link_states, PAIR_COLUMNS).select(
        *PAIR_COLUMNS, "true AS was_up"
    )
    compared = lookup(link_states, existing, PAIR_COLUMNS, "left")
    return (
        compared.where("is_up <> coalesce(was_up, false)")
        .select(*PAIR_COLUMNS, "is_up")
        .save()
    )


def compute_closure_changes(stored: Sized, link_states: Sized) -> DataFrame:
    """Return `old_hops` and `new_hops` for the closure pairs whose `hops` change under the new link states.

    Only nodes that reach the source of a changed link can be affected. The closure of their outgoing
    edges is recomputed, and walks that reach an unaffected node are extended with its stored pairs.
    """
    stored = stored.as_scan()
    changed_links = filter_effective_changes(
        stored.where("hops = 1").select(*PAIR_COLUMNS), link_states
    )
    upstream = lookup(
        stored, changed_links.select("src AS dst").distinct(), ["dst"], "semi"
    )
    affected = (
        upstream.select("src").union(changed_links.select("src")).distinct().save()
    )

    before = lookup(stored, affected, ["src"], "semi").save()
    unchanged_edges = lookup(
        before.where("hops = 1"), changed_links, PAIR_COLUMNS, "anti"
    )
    recomputed = transitive_closure(
        unchanged_edges.select(*PAIR_COLUMNS).union(
            changed_links.where("is_up").select(*PAIR_COLUMNS)
        )
    ).pairs
    boundary_pairs = lookup(
        recomputed, affected.rename(src="dst"), ["dst"], "anti"
    ).select("src", "dst AS via", "hops")
    extended = join(
        boundary_pairs, stored.select("src AS via", "dst", "hops AS further"), ["via"]
    )
    after = recomputed.df.union(
        extended.selectExpr(*PAIR_COLUMNS, "hops + further AS hops")
    )
    return _diff_hops(before.df, after, PAIR_COLUMNS)


def audit_closure(stored: Sized, edges: Sized) -> DataFrame:
    """Return the pairs whose `stored_hops` differ from their `implied_hops`, using one join and no iteration.

    An edge implies 1 hop, and a stored pair followed by an edge implies one hop more than that pair.
    Only the true closure matches the minimum implied hops everywhere, so an empty result proves the
    table correct. Otherwise the result shows where errors originate, not every downstream error.

    A closure job stores each source's pairs contiguously, so a large table is split into batches that
    each fetch the edges they need. Sources that appear in several batches or none, or that reach a hub,
    fall back to a pairwise join. Row order therefore affects only performance.
    """
    if fits_broadcast(stored):
        return _audit_pairs(stored, edges)
    batched_pairs = stored.select(
        *PAIR_COLUMNS,
        "hops",
        f"monotonically_increasing_id() DIV {PAIRS_PER_RUN} AS run",
    ).save()
    fan_out = edges.aggregate(["src"], f"count(1) > {MAX_LIST} AS at_hub").save(
        hubs="count_if(at_hub)"
    )
    hubs = fan_out.where("at_hub", rows=fan_out.metrics["hubs"]).rename(src="dst")
    source_batches = lookup(batched_pairs, hubs, ["dst"], "left").select(
        "src", "at_hub", "run"
    )
    sources = source_batches.union(fan_out.select("*", "NULL AS run")).aggregate(
        ["src"],
        "count(run) > 0 AND min(run) = max(run) AND count_if(at_hub) = 0 AS in_one_run",
    )
    fallback_sources = sources.where("NOT in_one_run").select("src").save()
    fallback_pairs = (
        lookup(batched_pairs, fallback_sources, ["src"], "semi")
        .union(batched_pairs.where("src IS NULL"))
        .select(*PAIR_COLUMNS, "hops")
    )
    mismatches = _audit_pairs(
        fallback_pairs.save(), edges, lookup(edges, fallback_sources, ["src"], "semi")
    )
    return mismatches.union(
        _audit_runs(
            lookup(
                batched_pairs.where("src IS NOT NULL"),
                fallback_sources,
                ["src"],
                "anti",
            ),
            edges,
        )
    )


def compute_hop_changes(
    stored: Sized, origins: Sized, edges: Sized, changed_links: Sized
) -> DataFrame:
    """Return `old_hops` and `new_hops` for the nodes whose distance from the nearest origin has changed.

    `stored` is the result of `min_hops_from_origins` before applying `changed_links`, and `edges` is
    the updated graph. Distances that may depend on a removed link are invalidated. The search then
    resumes from the boundary of the invalidated region and from the added links.
    """
    if changed_links.rows > REPAIR_SHARE * edges.rows:
        return _diff_hops(stored.df, min_hops_from_origins(origins, edges).df, ["node"])

    def advance_one_hop(links: Sized, distances: Sized) -> Sized:
        joined = lookup(
            links.select(*PAIR_COLUMNS), distances.rename(node="src"), ["src"]
        )
        return joined.select("dst AS node", "hops + 1 AS hops")

    # Add one to the stored distances so that a candidate improves on them exactly when it was a shortest path.
    incremented = stored.select("node", "hops + 1 AS hops")
    invalidated = spread(
        advance_one_hop(changed_links.where("NOT is_up"), stored),
        edges,
        [HOPS],
        settled=incremented,
    )
    invalidated = invalidated.select("node").save()
    valid_distances = lookup(stored, invalidated, ["node"], "anti")
    seed_edges = lookup(edges, invalidated.rename(node="dst"), ["dst"], "semi").select(
        *PAIR_COLUMNS
    )
    seed_edges = seed_edges.union(
        changed_links.where("is_up").select(*PAIR_COLUMNS)
    ).save()
    recomputed = spread(
        advance_one_hop(seed_edges, valid_distances),
        edges,
        [HOPS],
        settled=valid_distances,
    ).save()
    before = lookup(
        stored, invalidated.union(recomputed.select("node")), ["node"], "semi"
    )
    return _diff_hops(before.df, recomputed.df, ["node"])


def _audit_pairs(
    stored: Sized, edges: Sized, source_edges: Sized | None = None
) -> DataFrame:
    """Return hop mismatches for all sources, or for the subset given by `stored` and `source_edges`."""
    extended = join(
        stored.rename(dst="via"), edges.select("src AS via", "dst"), ["via"]
    )
    implied = extended.selectExpr(*PAIR_COLUMNS, "hops + 1 AS hops").union(
        (source_edges or edges).df.selectExpr(*PAIR_COLUMNS, "1L")
    )
    return _diff_hops(stored.df, implied, PAIR_COLUMNS).toDF(
        *PAIR_COLUMNS, "stored_hops", "implied_hops"
    )


def _audit_runs(batched_pairs: Sized, edges: Sized) -> DataFrame:
    """Return hop mismatches for sources within one `run`, shuffling stored pairs once and no implied pairs."""
    workspace = batched_pairs.workspace
    group_key = ["run", "via"]
    endpoints = batched_pairs.df.selectExpr(
        "run", "stack(2, src, true, dst, false) AS (via, is_source)"
    )
    distinct_endpoints = workspace.save(
        aggregate(endpoints, group_key, "max(is_source) AS is_source")
    )
    outgoing_edges = join(
        distinct_endpoints, edges.select("src AS via", "dst AS next"), ["via"]
    )
    num_partitions = max(
        workspace.spark.sparkContext.defaultParallelism,
        batched_pairs.rows // ENDPOINTS_PER_TASK,
    )
    cogrouped = aggregate(
        batched_pairs.rename(dst="via")
        .df.unionByName(outgoing_edges, allowMissingColumns=True)
        .repartition(num_partitions, "run"),
        group_key,
        "collect_list(if(src IS NULL, NULL, struct(src, hops, true AS is_stored))) AS walks",
        "collect_list(next) AS onward",
        "max(is_source) AS is_source",
    )
    # A source's own edges extend its zero-hop walk. A step with a null `next` represents the stored pair itself.
    empty_walk_sql = "struct(via AS src, 0L AS hops, false AS is_stored)"
    walks = cogrouped.selectExpr(
        *group_key,
        "onward",
        f"inline(if(is_source, concat(walks, array({empty_walk_sql})), walks))",
    )
    steps = walks.selectExpr("*", "explode(concat(onward, array(NULL))) AS next")
    compared = aggregate(
        steps.selectExpr("*", "coalesce(next, via) AS dst"),
        ["run", *PAIR_COLUMNS],
        "min(if(next IS NULL AND is_stored, hops, NULL)) AS stored_hops",
        "min(if(next IS NULL, NULL, hops + 1)) AS implied_hops",
    )
    return compared.where("NOT stored_hops <=> implied_hops").drop("run")


def _diff_hops(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    combined = before.selectExpr(*key, "hops AS old_hops", "NULL AS new_hops").union(
        after.selectExpr(*key, "NULL", "hops")
    )
    compared = aggregate(
        combined, key, "min(old_hops) AS old_hops", "min(new_hops) AS new_hops"
    )
    return compared.where("NOT old_hops <=> new_hops")
