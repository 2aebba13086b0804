"""Persisted reachability indexes for graphs whose closure is too large to materialize."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reachweave.operators.condensation import Condensation, compute_condensed_closure
from reachweave.operators.hub_index import HubIndex, build_index
from reachweave.operators.relations import distinct_edges
from reachweave.operators.screening import SKETCH_BITS, ReachFilters, build_filters
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.workspace import Workspace
from reachweave.sources.output import OutputFolder


def write_condensed_closure(links: DataFrame, output_path: str) -> DataFrame:
    """Write each node's strongly connected component to `components` and component reachability to `pairs`."""
    with Workspace(links.sparkSession) as workspace:
        graph = Condensation(distinct_edges(workspace, links))
        return _write_tables(
            workspace,
            output_path,
            pairs=compute_condensed_closure(graph),
            components=graph.members.df,
        )[0]


def write_index(links: DataFrame, output_path: str) -> None:
    """Write the exact index from `reachweave.operators.hub_index` as `members` and `hubs`."""
    with Workspace(links.sparkSession) as workspace:
        index = build_index(Condensation(distinct_edges(workspace, links)))
        _write_tables(
            workspace, output_path, members=index.members.df, hubs=index.hubs.df
        )


def load_index(workspace: Workspace, path: str) -> HubIndex:
    output = OutputFolder(workspace.spark, path)
    return HubIndex(
        workspace.measure(
            output.read("members", "node bigint, component bigint, cyclic boolean")
        ),
        workspace.measure(
            output.read("hubs", "component bigint, outgoing boolean, hub bigint")
        ),
    )


def write_filters(
    links: DataFrame, output_path: str, sketch_bits: int = SKETCH_BITS
) -> None:
    """Write the filters from `reachweave.operators.screening`: at most five rows of bounded size per node."""
    with Workspace(links.sparkSession) as workspace:
        filters = build_filters(
            Condensation(distinct_edges(workspace, links)), sketch_bits
        )
        _write_tables(
            workspace,
            output_path,
            **{name: table.df for name, table in filters._asdict().items()},
        )


def load_filters(workspace: Workspace, path: str) -> ReachFilters:
    output = OutputFolder(workspace.spark, path)
    reader = workspace.spark.read
    return ReachFilters(
        *(
            workspace.measure(reader.parquet(output.path(name)))
            for name in ReachFilters._fields
        )
    )


def _write_tables(
    workspace: Workspace, output_path: str, **tables: DataFrame
) -> list[DataFrame]:
    output = OutputFolder(workspace.spark, output_path)
    return run_concurrently(
        workspace.spark,
        *(partial(output.write, name, table) for name, table in tables.items()),
    )
