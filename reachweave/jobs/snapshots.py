"""Jobs over a link table containing multiple graph snapshots. Every row must have a snapshot number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from reachweave.functions.lines import TAB
from reachweave.operators.closure import transitive_closure
from reachweave.operators.relations import as_pairs, distinct_edges
from reachweave.operators.timeline import find_consecutive_runs
from reachweave.plans.workspace import Sized, Workspace, aggregate
from reachweave.sources.edge_list import write_edge_list
from reachweave.sources.output import OutputFolder
from reachweave.sources.text_files import read_lines


def write_snapshot_closures(
    links: DataFrame, snapshot: str, output_path: str, snapshot_id: int | None = None
) -> DataFrame:
    """Write each snapshot's closure to its own partition of `pairs` and return all stored pairs.

    If `snapshot_id` is given, only that partition is computed and overwritten.
    """
    output = OutputFolder(links.sparkSession, output_path)
    with Workspace(links.sparkSession) as workspace:
        if snapshot_id is None:
            return output.write(
                "pairs",
                _compute_snapshot_closures(workspace, links, snapshot).df,
                partition_by=[snapshot],
            )
        pairs = _compute_snapshot_closures(
            workspace, links.where(col(snapshot) == snapshot_id), snapshot
        ).df
        with output.replacing(f"pairs/{snapshot}={snapshot_id}") as staging_path:
            pairs.drop(snapshot).write.parquet(staging_path)
        return output.read("pairs", pairs.schema).select(*pairs.columns)


def summarize_snapshots(pairs: DataFrame, snapshot: str) -> DataFrame:
    """Return the node, edge and reachable pair counts and the maximum and mean hops for each snapshot."""
    totals = aggregate(
        pairs,
        [snapshot],
        "count_if(hops = 1) AS edges",
        "count(1) AS total_pairs",
        "max(hops) AS max_hops",
        "sum(hops) / count(1) AS mean_hops",
    )
    endpoints = (
        pairs.where("hops = 1")
        .selectExpr(snapshot, "explode(array(src, dst)) AS node")
        .distinct()
    )
    return aggregate(endpoints, [snapshot], "count(1) AS nodes").join(totals, snapshot)


def write_reachability_history(
    links: DataFrame, snapshot: str, output_path: str
) -> DataFrame:
    """Write a `history` table of the snapshot intervals (`first` to `last`) in which each pair stayed reachable."""
    with Workspace(links.sparkSession) as workspace:
        intervals = find_consecutive_runs(
            _compute_snapshot_closures(workspace, links, snapshot), links, snapshot
        )
        return OutputFolder(links.sparkSession, output_path).write("history", intervals)


def export_snapshots(
    links: DataFrame, snapshot: str, output_path: str, delimiter: str = TAB
) -> DataFrame:
    """Write each snapshot's distinct edges as text under `edges`, then read back and return the lines."""
    output = OutputFolder(links.sparkSession, output_path)
    with output.replacing("edges") as staging_path:
        write_edge_list(
            as_pairs(links, keep=[snapshot]).distinct(),
            staging_path,
            delimiter,
            partition_by=[snapshot],
        )
    snapshot_id = regexp_extract("path", r"=(-?[0-9]+)/[^/]+$", 1).cast(
        links.schema[snapshot].dataType
    )
    return read_lines(links.sparkSession, output.path("edges")).select(
        snapshot_id.alias(snapshot), "line_text"
    )


def _compute_snapshot_closures(
    workspace: Workspace, links: DataFrame, snapshot: str
) -> Sized:
    return transitive_closure(
        distinct_edges(workspace, links, keep=[snapshot]), by=[snapshot]
    ).pairs
