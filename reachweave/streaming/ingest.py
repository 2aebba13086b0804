"""Ingest edge-list files as they arrive in a directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reachweave.functions.lines import TAB
from reachweave.jobs.edge_tables import (
    MERGED_TABLES,
    count_edge_occurrences_per_file,
    find_new_malformed_lines,
)
from reachweave.operators.relations import PAIR_COLUMNS
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Workspace, aggregate
from reachweave.sources.store import Table
from reachweave.sources.text_files import add_line_numbers
from reachweave.streaming.job import StreamJob


class EdgeListIngest(StreamJob):
    """Maintains distinct `edges` with their occurrence counts, and a `quarantine` of malformed lines.

    Consumes a stream from `read_line_stream`. Files redelivered under an already ingested name are ignored.
    """

    TABLES = {
        **MERGED_TABLES,
        "merged_files": Table("file_name string, first_line bigint"),
    }

    def __init__(self, spark: SparkSession, path: str, delimiter: str = TAB):
        super().__init__(spark, path)
        self._delimiter = delimiter

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        """Compute updates from new files. Counts are additive, so the stored edges need not be read."""
        file_keys = ["file_name", "first_line"]
        lines = add_line_numbers(workspace, batch, once_per_name=True)
        merged_files = self.store.read("merged_files", workspace)
        new_lines = (
            (
                lookup(lines, merged_files, file_keys, "anti")
                if merged_files.rows
                else lines
            )
            .save()
            .df
        )
        edge_counts = count_edge_occurrences_per_file(new_lines, self._delimiter)
        return {
            "edges": aggregate(
                edge_counts,
                PAIR_COLUMNS,
                "true AS inserted",
                "count(1) AS files",
                "sum(listings) AS listings",
            ),
            "quarantine": find_new_malformed_lines(
                self.store, new_lines, self._delimiter
            ),
            "merged_files": new_lines.select(*file_keys).distinct(),
        }
