"""Incremental maintenance of stored closures, writing only the pairs that change."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reachweave.operators.closure import transitive_closure
from reachweave.operators.maintenance import compute_closure_changes, extend_closure
from reachweave.operators.relations import PAIR_COLUMNS, as_pairs, distinct_edges
from reachweave.operators.timeline import get_latest_link_state, filter_link_changes
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Workspace
from reachweave.sources.store import Store, Table

log = logging.getLogger(__name__)


class IncrementalClosure:
    """A closure that ingests daily batches of new edges and records the date each pair was added."""

    TABLES = {"pairs": Table("src bigint, dst bigint, added_on date, is_link boolean")}

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.store = Store(spark, path, self.TABLES)

    def begin(self, links: DataFrame) -> IncrementalClosure:
        """Commit the closure of the initial edges, unless the store is already initialized."""
        _commit_closure(self.store, links, "NULL AS added_on", "hops = 1 AS is_link")
        return self

    def insert(self, batches: DataFrame) -> dict[date, int]:
        """Insert edges with their batch date in `added_on` and return the number of new pairs per day.

        All days are computed in one traversal: a pair's date is the latest edge date on the path that
        connects it earliest. Days are then committed one by one, oldest first. Stored pairs are treated
        as older than any batch, so replaying all or part of a batch adds nothing.
        """
        with Workspace(self._spark) as workspace:
            dated_edges = as_pairs(
                batches.where("added_on IS NOT NULL"), keep=["added_on"]
            )
            new_edges = workspace.save(
                dated_edges.groupBy(*PAIR_COLUMNS).agg(
                    expr("unix_date(min(added_on)) AS since")
                )
            )
            stored = self.store.read("pairs", workspace).select(
                *PAIR_COLUMNS, f"int({-(2**31)}) AS since", "is_link"
            )
            pairs, links = extend_closure(
                stored,
                stored.where("is_link").select(*PAIR_COLUMNS, "since"),
                new_edges,
            )
            flagged = lookup(
                pairs,
                links.select(*PAIR_COLUMNS, "true AS is_link"),
                PAIR_COLUMNS,
                "left",
            )
            delta = flagged.select(
                *PAIR_COLUMNS,
                "date_from_unix_date(since) AS added_on",
                "is_link <=> true AS is_link",
            ).save()
            insert_counts = {}
            for day in sorted(
                row.added_on for row in delta.df.select("added_on").distinct().collect()
            ):
                insert_counts[day] = self.store.commit(
                    {"pairs": delta.df.where(col("added_on") == day)}
                )["pairs"]
                log.info("%s added %d pairs", day, insert_counts[day])
            return insert_counts

    def pairs(self) -> DataFrame:
        return self.store.table("pairs").drop("is_link")


class DynamicClosure:
    """A closure with hop counts, maintained from a change log of link inserts and deletes."""

    TABLES = {
        "pairs": Table(
            "src bigint, dst bigint, hops bigint",
            keys=PAIR_COLUMNS,
            alive="hops IS NOT NULL",
        )
    }

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, self.TABLES)

    def begin(self, links: DataFrame) -> DynamicClosure:
        """Commit the closure of the initial edges, unless the store is already initialized."""
        _commit_closure(self.store, links, "hops")
        return self

    def apply(self, events: DataFrame, workspace: Workspace) -> DataFrame:
        """Apply a log of link events to the closure and return the changed pairs.

        Each link takes the state of its latest event, so applying the same log is idempotent.
        """
        link_states = workspace.save(
            get_latest_link_state(filter_link_changes(events)).select(
                *PAIR_COLUMNS, "is_up"
            )
        )
        changes = workspace.save(
            compute_closure_changes(self.store.read("pairs", workspace), link_states)
        ).df
        self.store.commit(
            {"pairs": changes.selectExpr(*PAIR_COLUMNS, "new_hops AS hops")}
        )
        change_type = "CASE WHEN old_hops IS NULL THEN 'insert' WHEN new_hops IS NULL THEN 'delete' ELSE 'update' END"
        return changes.selectExpr(
            *PAIR_COLUMNS, f"{change_type} AS change", "old_hops", "new_hops"
        )

    def pairs(self) -> DataFrame:
        return self.store.table("pairs")


def _commit_closure(store: Store, links: DataFrame, *columns: str) -> None:
    if store.version:
        return
    with Workspace(links.sparkSession) as workspace:
        pairs = transitive_closure(distinct_edges(workspace, links)).pairs
        store.commit(
            {"pairs": pairs.df.selectExpr(*PAIR_COLUMNS, *columns)}, begun=True
        )
