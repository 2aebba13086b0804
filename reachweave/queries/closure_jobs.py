"""End-to-end transitive closure jobs that produce a stored table or a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachweave.jobs.closure import (
    DEFAULT_MAX_ROUNDS,
    ClosureJobResult,
    summarize_closures_by_file,
    close_edge_list,
    close_table,
    compare_methods,
)
from reachweave.jobs.resumable import ResumableClosure
from reachweave.operators.closure import transitive_closure
from reachweave.queries.definitions import (
    DOUBLING_ROUND,
    PEER_CLOSURE,
    RELAY_CLOSURE,
    data_lines_cte,
    edges_cte,
    shortest_paths_cte,
)
from reachweave.sources.network import Network
from reachweave.sources.output import report_table

_TRACE_SCHEMA = "round_no bigint, new_pairs bigint, total_pairs bigint"


def _edge_list_closure_sql(table: str) -> str:
    return f"WITH RECURSIVE {data_lines_cte(table)}, {edges_cte('data_lines')}, {shortest_paths_cte()}"


def _trace_sql(found_round_expr: str, max_rounds: int | str = "NULL") -> str:
    return f"""
found AS (SELECT {found_round_expr} AS found_round, count(*) AS pairs FROM pairs GROUP BY ALL),
trace AS (
    SELECT round_no,
           (SELECT coalesce(sum(pairs), 0)::BIGINT FROM found WHERE found_round = round_no) AS new_pairs,
           (SELECT coalesce(sum(pairs), 0)::BIGINT FROM found WHERE found_round <= round_no) AS total_pairs
    FROM (SELECT unnest(generate_series(1, least(coalesce(max(found_round), 0) + 1, {max_rounds}))) AS round_no
          FROM found))"""


def _run_closure_job(
    spark: SparkSession, folder: str, table: str, **options
) -> ClosureJobResult:
    network = Network(spark, folder)
    return close_edge_list(
        spark, network.text_files(table), network.workspace.new_path(), **options
    )


def closure_job_single_step(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-round closure growth for the published edge list, extending all known pairs by one edge per round."""
    report = _run_closure_job(spark, folder, "edge_lines", method="single_step").report
    rows = [
        (*round_stats, report.all_lines, report.data_lines)
        for round_stats in report.trace
    ]
    return report_table(
        spark, rows, f"{_TRACE_SCHEMA}, all_lines bigint, data_lines bigint"
    )


CLOSURE_JOB_SINGLE_STEP_SQL = f"""{_edge_list_closure_sql('edge_lines')}, {_trace_sql('hops - 1', 99)}
SELECT *, (SELECT count(*) FROM edge_lines) AS all_lines, (SELECT count(*) FROM data_lines) AS data_lines FROM trace"""


def closure_job_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Write the closure of the published edge list, including the round in which each pair was found."""
    return _run_closure_job(spark, folder, "edge_lines", method="delta").pairs.drop(
        "hops"
    )


CLOSURE_JOB_DELTA_SQL = f"""{_edge_list_closure_sql('edge_lines')}
SELECT src, dst, hops - 1 AS found_round FROM pairs WHERE hops <= 100"""


def closure_job_small_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the closure of the mesh graph, broadcasting its small edge table to join with the larger pair table."""
    return _run_closure_job(
        spark, folder, "mesh_lines", method="broadcast"
    ).pairs.select("src", "dst")


CLOSURE_JOB_SMALL_GRAPH_SQL = f"{_edge_list_closure_sql('mesh_lines')} SELECT src, dst FROM pairs WHERE hops <= 100"


def closure_job_doubling(spark: SparkSession, folder: str) -> DataFrame:
    """Write the closure of the published edge list, doubling the maximum path length in each round."""
    return _run_closure_job(spark, folder, "edge_lines", method="doubling").pairs.drop(
        "hops"
    )


CLOSURE_JOB_DOUBLING_SQL = f"""{_edge_list_closure_sql('edge_lines')}
SELECT src, dst, {DOUBLING_ROUND} AS found_round FROM pairs"""


def closure_job_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare three closure methods on the published edge list by result, round count and join matches."""
    comparison_df, _ = compare_methods(
        spark, Network(spark, folder).text_files("edge_lines")
    )
    return comparison_df


CLOSURE_JOB_COMPARISON_SQL = f"""{_edge_list_closure_sql('edge_lines')},
depth AS (SELECT coalesce(max(hops), 1) AS hops FROM pairs),
linear AS (SELECT unnest(generate_series(1, least(hops, 99))) AS round_no FROM depth),
doubling AS (SELECT unnest(generate_series(1, {DOUBLING_ROUND} + 1)) AS round_no FROM depth),
with_edges AS (SELECT p.hops, count(*) AS n FROM pairs p JOIN edges e ON p.dst = e.src GROUP BY ALL),
with_pairs AS (
    SELECT greatest(a.hops, b.hops) AS hops, count(*) AS n FROM pairs a JOIN pairs b ON a.dst = b.src GROUP BY ALL)
SELECT method, (SELECT count(*) FROM pairs WHERE hops <= 100) AS total_pairs, (SELECT count(*) FROM linear) AS rounds,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM linear JOIN with_edges w ON w.hops <= round_no
        WHERE method = 'single_step' OR w.hops = round_no) AS matches,
       (SELECT hops <= 99 FROM depth) AS converged
FROM (VALUES ('single_step'), ('delta')) methods(method)
UNION ALL
SELECT 'doubling', (SELECT count(*) FROM pairs), (SELECT count(*) FROM doubling),
       (SELECT coalesce(sum(n), 0)::BIGINT FROM doubling JOIN with_pairs ON hops <= pow(2, round_no - 1)), true"""


def closure_job_debug_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Run the closure job in debug mode and return the first 1,000 pairs of each round and of the result."""
    return _run_closure_job(spark, folder, "edge_lines", debug=True).preview


CLOSURE_JOB_DEBUG_PREVIEW_SQL = f"""{_edge_list_closure_sql('edge_lines')}
SELECT round_no, row_number() OVER (PARTITION BY round_no ORDER BY src, dst) AS row_no, src, dst
FROM (SELECT hops - 1 AS round_no, src, dst FROM pairs WHERE hops BETWEEN 2 AND 100
      UNION ALL SELECT 0, src, dst FROM pairs WHERE hops <= 100)
QUALIFY row_no <= 1000"""


def closure_job_round_cap(
    spark: SparkSession, folder: str, max_rounds: int = DEFAULT_MAX_ROUNDS
) -> DataFrame:
    """Compute the closure of the deep relay graph within `max_rounds`, flagging whether the run converged."""
    closure = transitive_closure(
        Network(spark, folder).edges("relay_links"), max_rounds=max_rounds
    )
    return closure.pairs.df.select(
        "src", "dst", lit(closure.converged).alias("converged")
    )


CLOSURE_JOB_ROUND_CAP_SQL = f"""{RELAY_CLOSURE}
SELECT src, dst, (SELECT max(hops) < 100 FROM pairs) AS converged FROM pairs WHERE hops <= 100"""


def closure_job_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the closure of each crawler file separately, so a malformed file does not fail the others."""
    network = Network(spark, folder)
    return summarize_closures_by_file(network.workspace, network.table("crawl_lines"))


CLOSURE_JOB_PER_FILE_SQL = f"""WITH RECURSIVE {data_lines_cte('crawl_lines')},
failed AS (
    SELECT file_name, min(line_no) AS first_bad_line FROM data_lines WHERE src IS NULL OR dst IS NULL GROUP BY ALL),
edges AS (SELECT DISTINCT file_name, src, dst FROM data_lines ANTI JOIN failed USING (file_name)),
{shortest_paths_cte(graph='file_name')}
SELECT file_name, 'ok' AS status, NULL::BIGINT AS first_bad_line,
       count(hops) AS total_pairs, least(coalesce(max(hops), 1), 99) AS rounds
FROM (SELECT DISTINCT file_name FROM crawl_lines ANTI JOIN failed USING (file_name))
LEFT JOIN pairs ON graph = file_name AND hops <= 100 GROUP BY file_name
UNION ALL SELECT file_name, 'failed', first_bad_line, NULL, NULL FROM failed"""


def closure_job_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full closure of the links from all crawls."""
    network = Network(spark, folder)
    result = close_table(
        network.table("peer_links"), "src", "dst", network.workspace.new_path()
    )
    return result.pairs.select("src", "dst")


CLOSURE_JOB_FROM_TABLE_SQL = f"{PEER_CLOSURE} SELECT src, dst FROM pairs"


def closure_job_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the closure of the relay graph in two runs: stop after round 3, then resume from the checkpoint."""
    network = Network(spark, folder)
    checkpoint_path = network.workspace.new_path()
    ResumableClosure(spark, checkpoint_path).begin(network.table("relay_links")).run(
        stop_after=3
    )
    return ResumableClosure(spark, checkpoint_path).run().drop("hops")


CLOSURE_JOB_RESUME_SQL = f"""{RELAY_CLOSURE}
SELECT src, dst, {DOUBLING_ROUND} AS found_round, CASE WHEN hops <= 8 THEN 1 ELSE 2 END::BIGINT AS run_no FROM pairs"""


def closure_doubling_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Report the per-round convergence of path doubling on the deep relay graph."""
    closure = transitive_closure(
        Network(spark, folder).edges("relay_links"), "doubling"
    )
    return report_table(spark, closure.trace, _TRACE_SCHEMA)


CLOSURE_DOUBLING_TRACE_SQL = (
    f"{RELAY_CLOSURE}, {_trace_sql(DOUBLING_ROUND)} SELECT * FROM trace"
)
