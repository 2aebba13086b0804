"""Bow-tie decomposition of a directed graph (Broder et al., 2000)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from reachweave.operators.condensation import Condensation
from reachweave.operators.relations import (
    PAIR_COLUMNS,
    bidirectional_edges,
    reverse_edges,
)
from reachweave.operators.search import spread
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import MaterializedTable, Sized


def assign_bow_tie_regions(graph: Condensation) -> DataFrame:
    """Assign each `node` a `region` relative to the largest strongly connected component (lowest id on ties).

    That component is the 'core'. Nodes that reach it are 'in' and nodes it reaches are 'out'. Of the rest, a
    'tube' is reachable from 'in' and reaches 'out', a 'tendril' meets one of these conditions, and 'other' neither.
    This takes two searches, each with one row per component and direction. The core's own links are used only
    for the first hop, since anything a later walk could reach through the core is already 'in' or 'out'.
    """
    links = graph.acyclic_links
    core = links.workspace.save(
        graph.components.df.orderBy(desc("size"), "node").limit(1), node="min(node)"
    )
    links_with_core_id = replace(
        links, df=links.df.withColumn("core", lit(core.metrics["node"]))
    )
    core_links = links_with_core_id.where("src = core OR dst = core")
    core_neighbors = core_links.select(
        "if(dst = core, src, dst) AS node", "dst = core AS backward"
    )
    arcs = bidirectional_edges(
        links_with_core_id.where("src <> core AND dst <> core")
        .select(*PAIR_COLUMNS)
        .save(),
        one_scan=True,
    )
    core_reach = spread(
        bidirectional_edges(core.select("node")).union(core_neighbors),
        arcs,
        labels=[],
        keys=["backward"],
    )
    peripheral_reach = spread(
        core_reach.select("NOT backward AS backward", "node"),
        arcs,
        labels=[],
        keys=["backward"],
    )
    reach_flags = core_reach.select("*", "true AS near").union(
        peripheral_reach.select("*", "false AS near")
    )
    region_sql = """CASE WHEN count_if(near) = 2 THEN 'core'
                     WHEN max(near) THEN if(max(near AND backward), 'in', 'out')
                     WHEN count(1) = 2 THEN 'tube' ELSE 'tendril' END AS region"""
    component_regions = reach_flags.aggregate(["node"], region_sql).rename(
        node="component"
    )
    node_regions = lookup(graph.members, component_regions, ["component"], "left")
    return node_regions.df.selectExpr("node", "coalesce(region, 'other') AS region")


def add_reciprocal_hub_edges(edges: Sized) -> MaterializedTable:
    """Add a reverse edge for every edge into the node with the highest in-degree (lowest id on ties)."""
    hub = edges.workspace.save(
        edges.df.groupBy("dst").count().orderBy(desc("count"), "dst").limit(1)
    )
    return (
        edges.union(reverse_edges(lookup(edges, hub, ["dst"], "semi")))
        .select(*PAIR_COLUMNS)
        .distinct()
        .save()
    )
