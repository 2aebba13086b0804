"""A path-doubling closure that checkpoints every round, so a long run can be stopped and resumed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reachweave.operators.pair_rounds import new_pairs
from reachweave.operators.relations import as_pairs
from reachweave.plans.workspace import Workspace
from reachweave.sources.store import Store, Table

log = logging.getLogger(__name__)

TABLES = {
    "pairs": Table(
        "src bigint, dst bigint, hops bigint, found_round bigint, run_no bigint"
    )
}


class ResumableClosure:
    """A single run against a checkpoint directory. A round is complete only once its pairs are committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.store = Store(spark, path, TABLES)
        self._run_no = self.store.notes.get("run_no", 0) + 1

    @property
    def finished(self) -> bool:
        return self.store.notes.get("finished", False)

    def begin(
        self, table: DataFrame, src: str = "src", dst: str = "dst"
    ) -> ResumableClosure:
        """Commit the edges as round 0, unless the store is already initialized."""
        if not self.store.version:
            self._commit(
                as_pairs(table, src, dst).distinct().selectExpr("*", "1L AS hops"),
                round_no=0,
            )
        return self

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Run the remaining rounds, through round `stop_after` if given, and return all pairs found so far."""
        if not self.store.version:
            raise FileNotFoundError(
                "there is no saved closure to resume; begin one from a table first"
            )
        while not self.finished and (
            stop_after is None or self.store.notes["round_no"] < stop_after
        ):
            if not self._next_round():
                self.store.commit({}, finished=True)
        return self.store.table("pairs")

    def _next_round(self) -> int:
        last_round = self.store.notes["round_no"]
        with Workspace(self._spark) as workspace:
            pairs = self.store.read("pairs", workspace)
            frontier = workspace.measure(
                pairs.df.where(f"found_round = {last_round} AND hops = {2**last_round}")
            )
            return (
                self._commit(new_pairs(pairs, frontier, pairs), last_round + 1)
                if frontier.rows
                else 0
            )

    def _commit(self, pairs: DataFrame, round_no: int) -> int:
        tagged_pairs = pairs.selectExpr(
            "*", f"{round_no} AS found_round", f"{self._run_no} AS run_no"
        )
        added_count = self.store.commit(
            {"pairs": tagged_pairs}, round_no=round_no, run_no=self._run_no
        )["pairs"]
        log.info(
            "run %d saved round %d with %d new pairs",
            self._run_no,
            round_no,
            added_count,
        )
        return added_count
