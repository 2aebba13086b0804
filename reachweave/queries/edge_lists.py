"""Queries that load, validate, merge and export edge-list text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.jobs.edge_tables import MergedEdges, load_edge_list
from reachweave.jobs.snapshots import export_snapshots
from reachweave.queries.definitions import data_lines_cte
from reachweave.sources.edge_list import count_lines_by_kind, find_malformed_lines
from reachweave.sources.network import Network


def edge_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the published edge-list files into a typed table, one validated row per data line."""
    network = Network(spark, folder)
    return load_edge_list(
        spark, network.text_files("edge_lines"), network.workspace.new_path()
    )


EDGE_LIST_LOAD_SQL = (
    f"WITH {data_lines_cte('edge_lines')} SELECT src, dst FROM data_lines"
)


def edge_list_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the empty, comment and data lines in each crawler file before parsing."""
    return count_lines_by_kind(Network(spark, folder).table("crawl_lines"))


EDGE_LIST_LINE_COUNTS_SQL = """
SELECT file_name, count(*) AS all_lines,
       count(*) FILTER (line_text = '') AS empty_lines,
       count(*) FILTER (starts_with(line_text, '#')) AS comment_lines,
       count(*) FILTER (line_text <> '' AND NOT starts_with(line_text, '#')) AS data_lines
FROM (SELECT DISTINCT * FROM crawl_lines) GROUP BY file_name"""


def edge_list_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crawler lines that fail validation, with file name, line number and reason."""
    return find_malformed_lines(Network(spark, folder).table("crawl_lines"))


EDGE_LIST_MALFORMED_LINES_SQL = f"""WITH {data_lines_cte('crawl_lines')}
SELECT file_name, line_no, line_text,
       CASE WHEN NOT contains(line_text, chr(9)) THEN 'missing_field'
            WHEN src IS NULL THEN 'bad_src' ELSE 'bad_dst' END AS reason
FROM data_lines WHERE src IS NULL OR dst IS NULL"""


def edge_list_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the crawler files into the published edges and quarantine malformed lines."""
    network = Network(spark, folder)
    table = MergedEdges(spark, network.workspace.new_path()).begin(
        network.table("edge_lines")
    )
    return table.merge(network.table("crawl_lines")).selectExpr(
        "src", "dst", "inserted", "files AS crawl_files"
    )


EDGE_LIST_MERGE_SQL = f"""WITH {data_lines_cte('edge_lines', 'published')}, {data_lines_cte('crawl_lines', 'crawled')}
SELECT src, dst, bool_and(file_name IS NOT NULL) AS inserted, count(DISTINCT file_name) AS crawl_files
FROM (SELECT src, dst, file_name FROM crawled UNION ALL SELECT src, dst, NULL FROM published)
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""


def edge_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the distinct links as edge lists partitioned by crawl, and read the lines back."""
    network = Network(spark, folder)
    return export_snapshots(
        network.table("peer_links"), "crawl_no", network.workspace.new_path()
    )


EDGE_LIST_EXPORT_SQL = """
SELECT DISTINCT crawl_no, src || chr(9) || dst AS line_text FROM peer_links WHERE src IS NOT NULL AND dst IS NOT NULL"""
