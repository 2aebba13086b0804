"""Transitive closure jobs that read edge-list files or a table and write reachable pairs and a report."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reachweave.functions.lines import IS_DATA_LINE, TAB
from reachweave.operators.closure import (
    Closure,
    RoundStats,
    count_matches,
    transitive_closure,
)
from reachweave.operators.maintenance import audit_closure
from reachweave.operators.relations import IS_VALID_PAIR, distinct_edges, preview
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Workspace
from reachweave.sources.edge_list import EdgeList, load_graph, parse_edge_lines
from reachweave.sources.files import FileSystem
from reachweave.sources.output import OutputFolder, report_table

log = logging.getLogger(__name__)

DEFAULT_MAX_ROUNDS = 99
PREVIEW_ROWS = 1000
COMPARED_METHODS = ("single_step", "delta", "doubling")


@dataclass(frozen=True)
class ClosureReport:
    """Metrics for one closure run. The line counts are None if the input was a table."""

    method: str
    total_pairs: int
    rounds: int
    converged: bool
    trace: list[RoundStats]
    all_lines: int | None = None
    data_lines: int | None = None

    def __str__(self) -> str:
        lines = (
            []
            if self.all_lines is None
            else [f"{self.all_lines} lines, {self.data_lines} of them data lines"]
        )
        lines += [
            f"{self.method} round {round_no}: {added} new pairs, {total} in all"
            for round_no, added, total in self.trace
        ]
        lines.append(
            f"{self.method}: {self.total_pairs} pairs after {self.rounds} rounds"
        )
        if not self.converged:
            lines.append("The round limit ended the run, so pairs may be missing.")
        return "\n".join(lines)

    def to_json(self) -> str:
        return json.dumps(
            {**asdict(self), "trace": [stats._asdict() for stats in self.trace]},
            indent=2,
        )


class ClosureJobResult(NamedTuple):
    """Job output: the stored `pairs` with `found_round` and `hops`, the `report`, and a `preview` in debug mode."""

    pairs: DataFrame
    report: ClosureReport
    preview: DataFrame | None


def close_edge_list(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    method: str = "delta",
    delimiter: str = TAB,
    max_rounds: int | None = DEFAULT_MAX_ROUNDS,
    debug: bool = False,
) -> ClosureJobResult:
    """Compute the transitive closure of edge-list files and write `pairs` and `report.json`.

    Every line is validated before the first round; a malformed line raises MalformedLineError and
    nothing is written. With `debug`, the first pairs of each round and of the final result are
    written to `preview`, with the final result labelled round 0.
    """
    with Workspace(spark) as workspace:
        graph = load_graph(workspace, input_path, delimiter)
        return _write_closure_outputs(
            transitive_closure(graph.edges, method, max_rounds),
            graph,
            output_path,
            debug,
        )


def close_table(
    table: DataFrame,
    src: str,
    dst: str,
    output_path: str,
    *,
    method: str = "delta",
    max_rounds: int | None = None,
    debug: bool = False,
) -> ClosureJobResult:
    """Like `close_edge_list`, but read edges from two integer columns of a table. No round limit by default."""
    with Workspace(table.sparkSession) as workspace:
        edges = distinct_edges(workspace, table, src, dst)
        return _write_closure_outputs(
            transitive_closure(edges, method, max_rounds), None, output_path, debug
        )


def audit_stored_closure(
    closure_path: str,
    links: DataFrame,
    output_path: str,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Validate a closure job's output against a link table and write the `findings`.

    The closure is not recomputed. The result is empty if and only if the stored pairs are the complete
    closure of the links, with correct hop counts; see `audit_closure`.
    """
    spark = links.sparkSession
    with Workspace(spark) as workspace:
        stored_pairs = OutputFolder(spark, closure_path).read(
            "pairs", "src bigint, dst bigint, hops bigint"
        )
        findings = audit_closure(
            workspace.measure(stored_pairs), distinct_edges(workspace, links, src, dst)
        )
        return OutputFolder(spark, output_path).write("findings", findings)


def report_run(closure: Closure, graph: EdgeList | None = None) -> ClosureReport:
    """Build and log the run report, at WARNING level if the run hit the round limit before converging."""
    line_counts = (graph.all_lines, graph.data_lines) if graph else ()
    method = closure.recurrence.method
    report = ClosureReport(
        method,
        closure.total_pairs,
        closure.rounds,
        closure.converged,
        closure.trace,
        *line_counts,
    )
    log.log(logging.INFO if report.converged else logging.WARNING, "%s", report)
    return report


def preview_rounds(closure: Closure, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` pairs found in each round, plus those of the final result as `round_no` 0."""
    by_round = closure.pairs.df.where("hops > 1").selectExpr(
        f"{closure.recurrence.found_round} AS round_no", "src", "dst"
    )
    overall = preview(closure.pairs.df, limit).selectExpr("0L AS round_no", "*")
    return overall.union(preview(by_round, limit, by=["round_no"]))


def compare_methods(
    spark: SparkSession,
    input_path: str,
    *,
    methods: Sequence[str] = COMPARED_METHODS,
    delimiter: str = TAB,
    max_rounds: int | None = DEFAULT_MAX_ROUNDS,
) -> tuple[DataFrame, list[ClosureReport]]:
    """Load an edge list once and run several closure methods concurrently, with round fusion disabled.

    Returns one row per method with its result and its cost in join matches, and each method's report.
    """
    with Workspace(spark) as workspace:
        graph = load_graph(workspace, input_path, delimiter)

        def run_method(method: str) -> tuple[ClosureReport, int]:
            closure = transitive_closure(
                graph.edges, method, max_rounds, fuse_rounds=False
            )
            return report_run(closure, graph), count_matches(closure)

        runs = run_concurrently(
            spark, *(partial(run_method, method) for method in methods)
        )
    rows = [
        (report.method, report.total_pairs, report.rounds, matches, report.converged)
        for report, matches in runs
    ]
    schema = "method string, total_pairs bigint, rounds bigint, matches bigint, converged boolean"
    return report_table(spark, rows, schema), [report for report, _ in runs]


def summarize_closures_by_file(
    workspace: Workspace,
    lines: DataFrame,
    *,
    delimiter: str = TAB,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Treat each file in `lines` as a separate graph and summarize its closure.

    A file with a malformed line gets the status 'failed' and is excluded from the computation. All
    other files are processed together, so many small files need no more Spark jobs than one, and a
    large file is still distributed across the cluster.
    """
    parsed = workspace.save(
        parse_edge_lines(lines, delimiter).selectExpr(
            "file_name",
            "src",
            "dst",
            f"if({IS_DATA_LINE} AND NOT ({IS_VALID_PAIR}), line_no, NULL) AS bad_line",
        )
    )
    file_status = parsed.aggregate(["file_name"], "min(bad_line) AS first_bad_line")
    files = file_status.select("*", "monotonically_increasing_id() AS file_id").save()
    valid_files = files.where("first_bad_line IS NULL").select("file_name", "file_id")
    edges = (
        lookup(parsed.where(IS_VALID_PAIR), valid_files, ["file_name"])
        .select("file_id", "src", "dst")
        .distinct()
    )
    pairs = transitive_closure(edges, max_rounds=max_rounds, by=["file_id"]).pairs
    totals = pairs.aggregate(
        ["file_id"], "count(1) AS pairs", "max(hops) AS longest"
    ).at_most(files.rows)
    return lookup(files, totals, ["file_id"], "left").df.selectExpr(
        "file_name",
        "if(first_bad_line IS NULL, 'ok', 'failed') AS status",
        "first_bad_line",
        "if(first_bad_line IS NULL, coalesce(pairs, 0), NULL) AS total_pairs",
        f"if(first_bad_line IS NULL, least(coalesce(longest, 1), {max_rounds}), NULL) AS rounds",
    )


def _write_closure_outputs(
    closure: Closure, graph: EdgeList | None, output_path: str, debug: bool
) -> ClosureJobResult:
    spark = closure.pairs.workspace.spark
    output = OutputFolder(spark, output_path)
    result = closure.pairs.df.selectExpr(
        "src", "dst", f"{closure.recurrence.found_round} AS found_round", "hops"
    )
    pairs, report = run_concurrently(
        spark,
        partial(output.write, "pairs", result),
        partial(report_run, closure, graph),
    )
    with output.replacing("report.json") as staging_path:
        FileSystem(spark, staging_path).write_text(staging_path, report.to_json())
    return ClosureJobResult(
        pairs,
        report,
        output.write("preview", preview_rounds(closure)) if debug else None,
    )
