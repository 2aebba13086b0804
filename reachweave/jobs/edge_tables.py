"""Ingest edge-list text into edge tables, either failing on malformed lines or quarantining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.functions.lines import TAB
from reachweave.operators.relations import IS_VALID_PAIR, PAIR_COLUMNS
from reachweave.plans.joins import lookup, prefilter_by_keys
from reachweave.plans.workspace import Workspace, aggregate
from reachweave.sources.edge_list import (
    convert_to_parquet,
    find_malformed_lines,
    parse_edge_lines,
)
from reachweave.sources.output import OutputFolder
from reachweave.sources.store import Store, Table

MERGED_TABLES = {
    "edges": Table(
        "src bigint, dst bigint, inserted boolean, files bigint, listings bigint",
        keys=["src", "dst"],
        merge={
            "inserted": "min(inserted)",
            "files": "sum(files)",
            "listings": "sum(listings)",
        },
    ),
    "quarantine": Table(
        "file_name string, line_no bigint, line_text string, reason string"
    ),
}

_OCCURRENCE_KEYS = ["src", "dst", "file_name"]


def load_edge_list(
    spark: SparkSession, input_path: str, output_path: str, delimiter: str = TAB
) -> DataFrame:
    """Write each data line as a row of `edges`, including duplicates. Any malformed line fails the load."""
    output = OutputFolder(spark, output_path)
    with output.replacing("edges") as staging_path:
        convert_to_parquet(spark, input_path, staging_path, delimiter)
    return output.read("edges", "src bigint, dst bigint")


class MergedEdges:
    """A deduplicated edge table that raw files are merged into, with a quarantine table for malformed lines.

    Each edge tracks how many merged `files` and lines (`listings`) contain it, and whether it was
    `inserted` by a merge or was part of the initial load.
    """

    TABLES = {
        **MERGED_TABLES,
        "listings": Table(
            "src bigint, dst bigint, file_name string, listings bigint",
            keys=_OCCURRENCE_KEYS,
        ),
    }

    def __init__(self, spark: SparkSession, path: str, delimiter: str = TAB):
        self._spark = spark
        self._delimiter = delimiter
        self.store = Store(spark, path, self.TABLES)

    def begin(self, lines: DataFrame) -> MergedEdges:
        """Load the initial edges from `lines`, unless the store is already initialized."""
        if not self.store.version:
            edges = (
                parse_edge_lines(lines, self._delimiter)
                .where(IS_VALID_PAIR)
                .select("src", "dst")
                .distinct()
            )
            initial = edges.selectExpr(
                "*", "false AS inserted", "0 AS files", "0 AS listings"
            )
            self.store.commit(
                {
                    "edges": initial,
                    "quarantine": find_malformed_lines(lines, self._delimiter),
                },
                begun=True,
            )
        return self

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert the edges in `lines` and return the stored edges.

        Changes are detected by file content. A corrected or extended file adds only its new occurrences
        and still counts as one file per edge. Reprocessing an identical file is a no-op.
        """
        with Workspace(self._spark) as workspace:
            incoming = workspace.save(
                count_edge_occurrences_per_file(lines, self._delimiter)
            )
            stored = prefilter_by_keys(
                self.store.read("listings", workspace), incoming, PAIR_COLUMNS
            ).rename(listings="before")
            updates = (
                lookup(incoming, stored, _OCCURRENCE_KEYS, "left")
                .where("listings > coalesce(before, 0)")
                .save()
                .df
            )
            increments = aggregate(
                updates,
                PAIR_COLUMNS,
                "count_if(before IS NULL) AS files",
                "sum(listings - coalesce(before, 0)) AS listings",
            )
            quarantine = find_new_malformed_lines(self.store, lines, self._delimiter)
            edges = increments.selectExpr("*", "true AS inserted")
            self.store.commit(
                {"edges": edges, "listings": updates, "quarantine": quarantine}
            )
        return self.store.table("edges")


def count_edge_occurrences_per_file(lines: DataFrame, delimiter: str) -> DataFrame:
    """Count the lines that contain each edge in each file, as `listings`."""
    occurrences = (
        parse_edge_lines(lines, delimiter)
        .where(IS_VALID_PAIR)
        .select(*_OCCURRENCE_KEYS, "line_no")
        .distinct()
    )
    return aggregate(occurrences, _OCCURRENCE_KEYS, "count(1) AS listings")


def find_new_malformed_lines(
    store: Store, lines: DataFrame, delimiter: str
) -> DataFrame:
    """Return the malformed lines that are not already quarantined."""
    quarantined = store.table("quarantine")
    return find_malformed_lines(lines, delimiter).join(
        quarantined.hint("merge"), quarantined.columns, "anti"
    )
