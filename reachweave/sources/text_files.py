"""Convert between text files and line tables.

A line table has one row per line: `file_name`, a 1-based `line_no`, and `line_text`.

Spark controls output file names, so each file is written to a partition directory that encodes
its name and first line number: `piece=<file_name>~<line_no>`. A long file is split into several
such chunks. The readers in this module restore the original file name and line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from reachweave.plans.workspace import Sized, Workspace, aggregate

LINES_PER_CHUNK = 1_000_000

_CHUNK_PATH_PATTERN = r"/piece=([^/]*)~([0-9]+)/[^/]+$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as `line_text` rows with their source path and split offset."""
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_lines`, but stream files as they arrive in a directory."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(input_dir, recursiveFileLookup=True))


def add_line_numbers(
    workspace: Workspace, lines: DataFrame, once_per_name: bool = False
) -> Sized:
    """Number lines in read order and return a line table that includes each chunk's `first_line`.

    Lines are numbered within each file split and offset by the cumulative split sizes, so a large
    file never passes through a single task. Files that share a name are identified by full path,
    unless `once_per_name` is set, which deduplicates them by name.
    """
    indexed_lines = workspace.save(
        lines.withColumn("row_id", monotonically_increasing_id())
    )
    splits = aggregate(
        indexed_lines.df,
        ["path", "offset"],
        "min(row_id) AS first_id",
        "count(1) AS lines",
    )
    path = _percent_decode(col("path"))
    original_name = when(
        path.rlike(_CHUNK_PATH_PATTERN),
        _percent_decode(regexp_extract(path, _CHUNK_PATH_PATTERN, 1)),
    )
    named_splits = splits.withColumns(
        {
            "name": coalesce(original_name, substring_index(path, "/", -1)),
            "first_line": coalesce(
                regexp_extract(path, _CHUNK_PATH_PATTERN, 2).try_cast("long"), lit(1)
            ),
            "whole_path": path,
        }
    )
    split_offsets = named_splits.selectExpr(
        "*",
        "sum(lines) OVER (PARTITION BY name, first_line, path ORDER BY offset) - lines - first_id AS shift",
        "min(path) OVER (PARTITION BY name, first_line) AS first_path",
        "max(path) OVER (PARTITION BY name, first_line) AS last_path",
    )
    if once_per_name:
        file_splits = split_offsets.where("path = first_path").selectExpr(
            "*", "name AS file_name"
        )
    else:
        file_splits = split_offsets.selectExpr(
            "*", "if(first_path = last_path, name, whole_path) AS file_name"
        )
    numbered_lines = indexed_lines.df.join(file_splits, ["path", "offset"]).selectExpr(
        "file_name",
        "first_line + (row_id + shift) AS line_no",
        "line_text",
        "first_line",
    )
    return Sized(numbered_lines, indexed_lines.rows, workspace)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove duplicate rows from a line table."""
    return lines.select("file_name", "line_no", "line_text").distinct()


def write_lines_as_files(
    lines: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write an already deduplicated line table as text files in a new directory."""
    first_line_expr = f"(line_no - 1) DIV {lines_per_piece} * {lines_per_piece} + 1"
    chunked_lines = lines.selectExpr(
        f"concat(file_name, '~', {first_line_expr}) AS piece", "line_no", "line_text"
    )
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    sorted_lines = chunked_lines.repartition(
        num_partitions, "piece"
    ).sortWithinPartitions("piece", "line_no")
    sorted_lines.select("piece", "line_text").write.partitionBy("piece").text(
        output_dir
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
    )


def _percent_decode(text: Column) -> Column:
    """Decode %XX escapes, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
