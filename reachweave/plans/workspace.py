"""Checkpoint intermediate results of iterative jobs to shared storage, counting rows during the write.

Writing each pass as Parquet truncates the lineage and tolerates executor loss. The row counts
support convergence checks and join size checks without a second Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from reachweave.plans.counting import get_private_session, write_with_metrics
from reachweave.sources.files import ScratchFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors; on a cluster, set it with `spark.checkpoint.dir`.

    A local session without one falls back to its warehouse directory. The session config is not modified.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and evaluate the given SQL aggregate expressions."""
    if not agg_exprs:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


@dataclass(frozen=True)
class Sized:
    """A DataFrame with a guaranteed upper bound on its row count.

    Its methods are the transformations that maintain such a bound. `is_scan` means that re-reading
    the rows costs little more than a file scan. `payload_bytes`, if known, bounds the total size
    of all string, array and binary values.
    """

    df: DataFrame
    rows: int
    workspace: Workspace
    is_scan: bool = False
    payload_bytes: int | None = None

    def select(self, *expressions: str) -> Sized:
        """Select SQL expressions. They must preserve the row count, so do not use generators such as `explode`."""
        return Sized(
            self.df.selectExpr(*expressions), self.rows, self.workspace, self.is_scan
        )

    def rename(self, **names: str) -> Sized:
        """Rename columns in a single projection, so that two columns can swap names."""
        return self.select(
            *(f"`{name}` AS `{names.get(name, name)}`" for name in self.df.columns)
        )

    def where(self, condition: Column | str, rows: int | None = None) -> Sized:
        """Filter the rows; pass `rows` if the number of matching rows is known."""
        max_rows = self.rows if rows is None else rows
        return Sized(self.df.where(condition), max_rows, self.workspace, self.is_scan)

    def at_most(self, rows: int) -> Sized:
        """Tighten the row count bound using another known upper bound."""
        return Sized(self.df, min(self.rows, rows), self.workspace, self.is_scan)

    def with_payload(self, payload_bytes: int) -> Sized:
        return Sized(self.df, self.rows, self.workspace, self.is_scan, payload_bytes)

    def union(self, other: Sized) -> Sized:
        combined_df = self.df.unionByName(other.df)
        return Sized(
            combined_df,
            self.rows + other.rows,
            self.workspace,
            self.is_scan and other.is_scan,
        )

    def distinct(self) -> Sized:
        return Sized(self.df.distinct(), self.rows, self.workspace)

    def aggregate(self, keys: Sequence[str], *agg_exprs: str) -> Sized:
        return Sized(
            aggregate(self.df, keys, *agg_exprs),
            self.rows if keys else 1,
            self.workspace,
        )

    def save(self, **metrics: str) -> MaterializedTable:
        return self.workspace.save(self.df, **metrics)

    def as_scan(self) -> Sized:
        """Materialize the rows unless they are already cheap to re-read."""
        return self if self.is_scan else self.save()


@dataclass(frozen=True)
class MaterializedTable(Sized):
    """A table stored as Parquet in a workspace; `rows` is its exact row count."""

    paths: tuple[str, ...] = ()
    metrics: Mapping[str, Any] = field(default_factory=dict)


class Workspace:
    """A private directory under `spark.checkpoint.dir` for the intermediate results of one job.

    Operator results are backed by its files, so write or collect them before closing the workspace.
    A workspace that is never closed lasts until the Spark application ends.

    Set `reads_by_key` if the job's large tables are stored sorted by key. Joins then push small key
    sets down to the Parquet reader, which skips the rest of the table.
    """

    def __init__(self, spark: SparkSession, reads_by_key: bool = False):
        self.spark = spark
        self.reads_by_key = reads_by_key
        self._folder = ScratchFolder(spark, get_checkpoint_dir(spark), "reachweave")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.close()

    @cached_property
    def _twin(self) -> SparkSession:
        return get_private_session(self.spark)

    def new_path(self) -> str:
        return self._folder.new_path()

    def write(
        self,
        df: DataFrame,
        path: str,
        options: Mapping[str, str] | None = None,
        **metrics: str,
    ) -> dict[str, Any]:
        """Write `df` as Parquet to any new path; return the row count (`rows`) and the SQL aggregates in `metrics`."""
        return write_with_metrics(self._twin, df, path, metrics, options or {})

    def save(self, df: DataFrame, **metrics: str) -> MaterializedTable:
        """Materialize `df` and return the stored table; `metrics` are SQL aggregates over its rows."""
        path = self.new_path()
        observed_metrics = self.write(df, path, **metrics)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return MaterializedTable(
            stored_df,
            observed_metrics["rows"],
            self,
            is_scan=True,
            paths=(path,),
            metrics=observed_metrics,
        )

    def measure(self, df: DataFrame) -> Sized:
        """Count a DataFrame that is cheap to re-read, without materializing it."""
        return Sized(df, df.count(), self, True)

    def combine(self, tables: Sequence[MaterializedTable]) -> MaterializedTable:
        """Read materialized tables in a single scan using the last table's schema; missing columns are null.

        Unlike a growing union, this keeps the query plan stable across iterations, so Spark
        reuses its generated code.
        """
        if len(tables) == 1:
            return tables[0]
        paths = tuple(path for table in tables for path in table.paths)
        stored_df = self.spark.read.schema(tables[-1].df.schema).parquet(*paths)
        return MaterializedTable(
            stored_df,
            sum(table.rows for table in tables),
            self,
            is_scan=True,
            paths=paths,
        )

    def discard(self, *tables: MaterializedTable) -> None:
        """Free the storage of tables that will not be read again."""
        for table in tables:
            for path in table.paths:
                self._folder.discard(path)
