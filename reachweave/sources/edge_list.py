"""Load, validate and write edge lists; `reachweave.functions.lines` defines the format."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reachweave.functions.lines import (
    IS_COMMENT_LINE,
    IS_DATA_LINE,
    IS_EMPTY_LINE,
    TAB,
    format_edge_line,
    get_malformed_reason,
    parse_node_id,
)
from reachweave.operators.relations import IS_VALID_PAIR
from reachweave.plans.workspace import Sized, Workspace, aggregate
from reachweave.sources.text_files import add_line_numbers, read_lines


class MalformedLineError(ValueError):
    """Raised when data lines cannot be parsed as edges. Reports the first malformed line and the total count."""

    def __init__(
        self, file_name: str, line_no: int, line_text: str, reason: str, malformed: int
    ):
        super().__init__(
            f"{file_name}, line {line_no}: {reason} in {line_text!r} (malformed lines: {malformed})"
        )
        self.file_name = file_name
        self.line_no = line_no
        self.line_text = line_text
        self.reason = reason


class EdgeList(NamedTuple):
    """The deduplicated edges of a validated edge list, with its total and data line counts."""

    edges: Sized
    all_lines: int
    data_lines: int


def parse_edge_lines(lines: DataFrame, delimiter: str = TAB) -> DataFrame:
    """Add `src` and `dst` columns. At least one is null unless the line is a well-formed data line."""
    return lines.withColumns(
        {"src": parse_node_id(1, delimiter), "dst": parse_node_id(2, delimiter)}
    )


def find_malformed_lines(lines: DataFrame, delimiter: str = TAB) -> DataFrame:
    """Return the distinct lines that fail validation, with a `reason` column."""
    lines_with_reason = parse_edge_lines(lines, delimiter).select(
        "file_name",
        "line_no",
        "line_text",
        get_malformed_reason(delimiter).alias("reason"),
    )
    return lines_with_reason.where("reason IS NOT NULL").distinct()


def count_lines_by_kind(lines: DataFrame) -> DataFrame:
    """Count total, empty, comment and data lines per file without shuffling the line text."""
    line_flags = lines.selectExpr(
        "file_name",
        "line_no",
        f"{IS_EMPTY_LINE} AS empty",
        f"{IS_COMMENT_LINE} AS comment",
    ).distinct()
    return aggregate(
        line_flags,
        ["file_name"],
        "count(1) AS all_lines",
        "count_if(empty) AS empty_lines",
        "count_if(comment) AS comment_lines",
        "count_if(NOT empty AND NOT comment) AS data_lines",
    )


def load_graph(workspace: Workspace, path: str, delimiter: str = TAB) -> EdgeList:
    """Count, parse, validate and deduplicate an edge list in one scan of its files."""
    lines = parse_edge_lines(read_lines(workspace.spark, path), delimiter).selectExpr(
        "src", "dst", f"{IS_DATA_LINE} AS is_data"
    )
    pair_counts = workspace.save(
        aggregate(
            lines,
            ["src", "dst"],
            "count(1) AS lines",
            "count_if(is_data) AS data_lines",
        ),
        edges=f"count_if({IS_VALID_PAIR})",
        all_lines="coalesce(sum(lines), 0)",
        data_lines="coalesce(sum(data_lines), 0)",
        malformed=f"sum(if({IS_VALID_PAIR}, 0, data_lines))",
    )
    metrics = pair_counts.metrics
    _raise_if_malformed(workspace.spark, path, delimiter, metrics["malformed"])
    edges = pair_counts.where(IS_VALID_PAIR, rows=metrics["edges"]).select("src", "dst")
    return EdgeList(edges, metrics["all_lines"], metrics["data_lines"])


def convert_to_parquet(
    spark: SparkSession, input_path: str, output_path: str, delimiter: str = TAB
) -> None:
    """Write one Parquet row per data line to a new directory, validating every line during the write."""
    edges = parse_edge_lines(
        read_lines(spark, input_path).where(IS_DATA_LINE), delimiter
    ).select("src", "dst")
    metrics = Workspace(spark).write(
        edges, output_path, malformed=f"count_if(NOT ({IS_VALID_PAIR}))"
    )
    _raise_if_malformed(spark, input_path, delimiter, metrics["malformed"])


def write_edge_list(
    edges: DataFrame,
    output_path: str,
    delimiter: str = TAB,
    partition_by: Sequence[str] = (),
) -> None:
    """Write one delimited text line per edge to a new directory."""
    edges.select(*partition_by, format_edge_line(delimiter)).write.partitionBy(
        *partition_by
    ).text(output_path)


def _raise_if_malformed(
    spark: SparkSession, path: str, delimiter: str, malformed_count: int
) -> None:
    """Raise `MalformedLineError` if any line is malformed, rescanning for line numbers only on failure."""
    if not malformed_count:
        return
    with Workspace(spark) as workspace:
        numbered_lines = add_line_numbers(workspace, read_lines(spark, path)).df
        first_malformed = (
            find_malformed_lines(numbered_lines, delimiter)
            .orderBy("file_name", "line_no")
            .first()
        )
    raise MalformedLineError(*first_malformed, malformed_count)
