"""Relational operators on binary relations, stored as tables of directed (`src`, `dst`) pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from reachweave.plans.joins import join
from reachweave.plans.workspace import MaterializedTable, Sized, Workspace, aggregate

PAIR_COLUMNS = ["src", "dst"]
IS_VALID_PAIR = "src IS NOT NULL AND dst IS NOT NULL"


def as_pairs(
    table: DataFrame, src: str = "src", dst: str = "dst", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by two integer columns cast to long as `src` and `dst`.

    Rows with a null endpoint are dropped. Duplicates are preserved.
    """
    for field in table.select(src, dst).schema:
        if not isinstance(field.dataType, IntegralType):
            raise TypeError(
                f"node ids must be integers, but {field.name} is {field.dataType.simpleString()}"
            )
    endpoint_cols = [
        col(src).cast("long").alias("src"),
        col(dst).cast("long").alias("dst"),
    ]
    return table.select(*keep, *endpoint_cols).where(IS_VALID_PAIR)


def distinct_edges(
    workspace: Workspace,
    table: DataFrame,
    src: str = "src",
    dst: str = "dst",
    keep: Sequence[str] = (),
) -> MaterializedTable:
    """Materialize a table as the deduplicated edge list that the graph operators expect."""
    return workspace.save(as_pairs(table, src, dst, keep).distinct())


def reverse(pairs: DataFrame) -> DataFrame:
    """Swap `src` and `dst` in every pair, preserving duplicates."""
    return pairs.selectExpr("dst AS src", "src AS dst")


def reverse_edges(edges: Sized) -> Sized:
    """Reverse every edge, preserving all other columns."""
    return edges.rename(src="dst", dst="src")


def bidirectional_edges(edges: Sized, *, one_scan: bool = False) -> Sized:
    """Return every edge in both directions, with a `backward` column that flags the reversed rows.

    By default each direction is scanned separately. For frequently read edges, `one_scan` emits both in one scan.
    """
    if not one_scan:
        return edges.select("*", "false AS backward").union(
            reverse_edges(edges).select("*", "true AS backward")
        )
    exploded = edges.df.selectExpr("*", "explode(array(false, true)) AS backward")
    oriented = exploded.withColumns(
        {"src": expr("if(backward, dst, src)"), "dst": expr("if(backward, src, dst)")}
    )
    return Sized(oriented, 2 * edges.rows, edges.workspace, edges.is_scan)


def nodes(edges: Sized) -> Sized:
    """Return the distinct edge endpoints in a `node` column."""
    endpoints = edges.df.selectExpr("explode(array(src, dst)) AS node").distinct()
    return Sized(endpoints, 2 * edges.rows, edges.workspace)


def union(*relations: DataFrame) -> DataFrame:
    """Return the distinct pairs that occur in any of the relations."""
    return reduce(DataFrame.unionByName, map(as_pairs, relations)).distinct()


def compose(left: Sized, right: Sized) -> DataFrame:
    """Return one pair (a, c) for every row (a, b) on the left and row (b, c) on the right.

    If either side is small enough, it is broadcast to avoid shuffling the other.
    """
    return _join_two_hops(left, right).select("src", "dst")


def count_pair_occurrences(workspace: Workspace, pairs: DataFrame) -> MaterializedTable:
    """Materialize each distinct pair with its occurrence count in `copies`."""
    return workspace.save(aggregate(pairs, ["src", "dst"], "count(1) AS copies"))


def compose_counted(left: Sized, right: Sized) -> DataFrame:
    """Compose two results of `count_pair_occurrences`; `matches` counts the row combinations that yield each pair.

    Multiplying counts avoids joining duplicate rows, so the cost depends only on the distinct pairs.
    """
    first_hop = left.select("src", "dst AS via", "copies AS left_copies")
    second_hop = right.select("src AS via", "dst", "copies AS right_copies")
    return aggregate(
        join(first_hop, second_hop, ["via"]),
        ["src", "dst"],
        "sum(left_copies * right_copies) AS matches",
    )


def find_transitivity_gaps(edges: Sized) -> DataFrame:
    """Return two-hop pairs with no direct edge. `middle_nodes` counts their intermediate nodes and
    `least_middle` is the smallest one. The result is empty if and only if the relation is transitive.
    """
    walks = _join_two_hops(edges, edges).unionByName(
        edges.df.selectExpr("src", "dst", "NULL AS via")
    )
    pairs = aggregate(
        walks,
        ["src", "dst"],
        "count(via) AS middle_nodes",
        "min(via) AS least_middle",
        "max(via IS NULL) AS is_edge",
    )
    return pairs.where("NOT is_edge").drop("is_edge")


def degrees(edges: Sized) -> Sized:
    """Compute the `out_degree` and `in_degree` of every `node`; a self-loop counts toward both."""
    endpoints = edges.df.selectExpr(
        "stack(2, src, true, dst, false) AS (node, outgoing)"
    )
    counts = aggregate(
        endpoints,
        ["node"],
        "count_if(outgoing) AS out_degree",
        "count_if(NOT outgoing) AS in_degree",
    )
    return Sized(counts, 2 * edges.rows, edges.workspace)


def profile_edges(table: DataFrame) -> DataFrame:
    """Return one row of counts: `all_rows`, non-null `pairs`, `distinct_pairs`, `self_loops` and `nodes`.

    The table is scanned once: each distinct pair's counts are attributed to its source node and
    then summed over all nodes.
    """
    endpoints = aggregate(table, ["src", "dst"], "count(1) AS copies").selectExpr(
        "*",
        "src IS NOT NULL AND dst IS NOT NULL AS complete",
        "stack(2, src, true, dst, false) AS (node, owns)",
    )
    per_node = aggregate(
        endpoints,
        ["node"],
        "sum(if(owns, copies, 0)) AS all_rows",
        "sum(if(owns AND complete, copies, 0)) AS pairs",
        "count_if(owns AND complete) AS distinct_pairs",
        "count_if(owns AND src = dst) AS self_loops",
        "max(int(complete)) AS nodes",
    )
    return per_node.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in per_node.columns[1:])
    )


def preview(pairs: DataFrame, rows: int = 1000, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `rows` pairs of each group in numeric order, with a 1-based `row_no`.

    Each group is first salted into 256 buckets and limited per bucket, so no task sorts a whole group.
    """

    def limit_per_group(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY src, dst) AS row_no"
        return df.selectExpr(*by, row_number_sql, "src", "dst").where(
            f"row_no <= {rows}"
        )

    if by:
        salted = pairs.selectExpr("*", "pmod(xxhash64(src, dst), 256) AS slice")
        ranked = limit_per_group(limit_per_group(salted, [*by, "slice"]), list(by))
    else:
        ranked = limit_per_group(pairs.orderBy("src", "dst").limit(rows), ["true"])
    return ranked.selectExpr(*by, "bigint(row_no) AS row_no", "src", "dst")


def _join_two_hops(left: Sized, right: Sized) -> DataFrame:
    return join(
        left.select("src", "dst AS via"), right.select("src AS via", "dst"), ["via"]
    )
