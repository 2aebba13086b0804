"""Schemas and readers for the Parquet tables of a crawled peer-to-peer network."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachweave.operators.relations import IS_VALID_PAIR, as_pairs, distinct_edges
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import MaterializedTable, Sized, Workspace
from reachweave.sources.text_files import deduplicate_lines, write_lines_as_files

_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "edge_lines": _LINE_SCHEMA,
    "mesh_lines": _LINE_SCHEMA,
    "crawl_lines": _LINE_SCHEMA,
    "peer_links": "src bigint, dst bigint, crawl_no int, seen_at timestamp_ntz, delay_ms int",
    "relay_links": "src bigint, dst bigint",
    "backbone_links": "src bigint, dst bigint",
    "link_events": (
        "event_id bigint, src bigint, dst bigint, change_kind string, event_time timestamp_ntz, logged_at timestamp_ntz"
    ),
    "peers": "peer_id bigint, net_zone string, shared_files bigint",
    "watch_list": "peer_id bigint, list_name string",
    "reach_requests": "request_id bigint, src bigint, dst bigint, max_hops int, asked_at timestamp_ntz",
}


class Network:
    """The input tables in one directory, with a workspace for intermediate results."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(self._spark)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def edges(self, name: str = "peer_links") -> MaterializedTable:
        """Return a table's distinct edges with non-null endpoints."""
        return distinct_edges(self.workspace, self.table(name))

    def latest_crawl(self) -> DataFrame:
        """Return the (`src`, `dst`) observations from the latest crawl that has a valid link."""
        observations = as_pairs(self.table("peer_links"), keep=["crawl_no"])
        latest_crawl_no = observations.agg(F.max("crawl_no")).first()[0]
        return observations.where(col("crawl_no") == lit(latest_crawl_no)).select(
            "src", "dst"
        )

    def listed(self, list_name: str) -> MaterializedTable:
        """Return the distinct peers on a manually maintained watch list, as `node`."""
        entries = self.table("watch_list").where(col("list_name") == list_name)
        return self.workspace.save(
            entries.selectExpr("peer_id AS node").dropna().distinct()
        )

    def peers(self) -> Sized:
        """Return the `peers` table with `peer_id` renamed to `node`."""
        return self.workspace.measure(self.table("peers")).rename(peer_id="node")

    def requests(self, *extra_columns: str) -> MaterializedTable:
        """Return deduplicated requests with `request_id`, `src`, `dst` and `extra_columns`."""
        return self.workspace.save(
            self.table("reach_requests")
            .select("request_id", "src", "dst", *extra_columns)
            .distinct()
        )

    def complete_requests(self, *extra_columns: str) -> Sized:
        """Return the requests with non-null `src` and `dst`."""
        return self.requests(*extra_columns).where(IS_VALID_PAIR)

    def text_files(self, name: str) -> str:
        """Write a line table as text files and return their directory."""
        output_dir = self.workspace.new_path()
        lines = self.table(name)
        write_lines_as_files(
            deduplicate_lines(lines) if name == "crawl_lines" else lines, output_dir
        )
        return output_dir

    def deliveries(self, name: str) -> str:
        """Like `text_files`, but write duplicated files twice, in separate subdirectories."""
        output_dir = self.workspace.new_path()
        lines = self.workspace.save(
            self.table(name).groupBy("file_name", "line_no", "line_text").count()
        )
        duplicate_files = lines.aggregate(
            ["file_name"], "min(count) AS deliveries"
        ).where("deliveries > 1")
        write_lines_as_files(lines.df, f"{output_dir}/first")
        write_lines_as_files(
            lookup(lines, duplicate_files, ["file_name"], "semi").df,
            f"{output_dir}/again",
        )
        return output_dir
