"""Tests for reading, validating, merging and writing edge-list text files."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from reachweave import MalformedLineError, Workspace, load_graph
from reachweave.jobs.edge_tables import MergedEdges, load_edge_list
from reachweave.jobs.snapshots import export_snapshots
from reachweave.sources.edge_list import find_malformed_lines, parse_edge_lines
from reachweave.sources.network import SCHEMAS
from reachweave.sources.output import report_table
from reachweave.sources.text_files import (
    add_line_numbers,
    read_lines,
    write_lines_as_files,
)
from tests.graphs import HIGHEST, LOWEST, get_file_mtimes, collect_rows, write_edges

VALID_EDGE_LIST = (
    b"# directed graph\n# src\tdst\n1\t2\n\n2\t3\t0.5\n 3 \t+4\r\n-5\t007\n1\t2\n"
)

# Intentionally malformed synthetic lines.
MALFORMED_LINES_BY_REASON = {
    "missing_field": ["3", "4 5", " ", " #x"],
    "bad_src": [
        "x\ty",
        *(
            f"{src}\t2"
            for src in (
                "a",
                "",
                "1.0",
                "1e3",
                "1_000",
                "- 1",
                "+",
                LOWEST - 1,
                "1\u0085",
            )
        ),
    ],
    "bad_dst": [
        "7\t",
        "8\t\t9",
        "1\t２",
        "1\t\u00a02",
        "1\t2\x0b",
        "1\t0x10",
        f"1\t{HIGHEST + 1}",
    ],
}


def line_table(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return report_table(spark, rows, SCHEMAS["edge_lines"])


def test_loads_valid_edge_list_and_counts_lines(spark, workspace, tmp_path):
    (tmp_path / "graph.txt").write_bytes(VALID_EDGE_LIST)
    graph = load_graph(workspace, str(tmp_path / "graph.txt"))
    assert (graph.all_lines, graph.data_lines) == (8, 5)
    assert collect_rows(graph.edges) == Counter([(1, 2), (2, 3), (3, 4), (-5, 7)])
    stored = load_edge_list(spark, str(tmp_path / "graph.txt"), str(tmp_path / "out"))
    assert collect_rows(stored) == Counter([(1, 2), (2, 3), (3, 4), (-5, 7), (1, 2)])


def test_reads_gzip_files(workspace, tmp_path):
    (tmp_path / "graph.txt.gz").write_bytes(gzip.compress(VALID_EDGE_LIST))
    assert load_graph(workspace, str(tmp_path)).edges.rows == 4


@pytest.mark.parametrize("delimiter", ["|", ".", " ", "'\\", "->"])
def test_delimiter_is_matched_literally(workspace, tmp_path, delimiter):
    path = write_edges(tmp_path / "graph.txt", [(10, 20), (LOWEST, HIGHEST)], delimiter)
    assert collect_rows(load_graph(workspace, path, delimiter).edges) == Counter(
        [(10, 20), (LOWEST, HIGHEST)]
    )


def test_reports_reason_for_each_malformed_line(spark):
    lines_df = line_table(
        spark,
        **MALFORMED_LINES_BY_REASON,
        valid=["", "#", "#x", "+0\t-0", "0" * 30 + "1\t2"],
    )
    expected = Counter(
        (text, reason)
        for reason, lines in MALFORMED_LINES_BY_REASON.items()
        for text in lines
    )
    assert (
        collect_rows(
            find_malformed_lines(lines_df.union(lines_df)), "line_text", "reason"
        )
        == expected
    )


def test_parsing_uses_no_python_udfs(spark, tmp_path, capsys):
    parse_edge_lines(
        read_lines(spark, write_edges(tmp_path / "graph.txt", [(1, 2)]))
    ).explain()
    assert "Python" not in capsys.readouterr().out


def test_failed_load_reports_line_and_preserves_previous_output(spark, tmp_path):
    write_edges(tmp_path / "in" / "good.txt", [(1, 2)])
    load_edge_list(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    mtimes_before = get_file_mtimes(tmp_path / "out")
    write_edges(tmp_path / "in" / "bad one+.txt", [(1, 2), (2, 3), (3, "x"), ("y", 4)])
    with pytest.raises(
        MalformedLineError,
        match=r"bad one\+.txt, line 3: bad_dst in '3\\tx' \(malformed lines: 2\)",
    ):
        load_edge_list(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "long.txt").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    with Workspace(session) as workspace:
        numbered = add_line_numbers(workspace, read_lines(session, str(tmp_path)))
        assert collect_rows(numbered, "line_no", "line_text") == Counter(
            (n, str(n)) for n in range(1, 1001)
        )


def test_reads_files_with_same_name_in_different_directories(workspace, tmp_path):
    write_edges(tmp_path / "a" / "part.txt", [(1, 2)])
    write_edges(tmp_path / "b" / "part.txt", [(2, 3), (3, "x")])
    with pytest.raises(MalformedLineError, match="/b/part.txt, line 2"):
        load_graph(workspace, str(tmp_path))


def test_line_table_round_trips_through_text_files(spark, workspace, tmp_path):
    lines_df = line_table(
        spark,
        **{"a b+c%20=é.txt": ["", "1\t2", " x ", '"q"', "", "last"], "_x~3": ["only"]},
    )
    write_lines_as_files(
        lines_df.orderBy("line_text"), str(tmp_path / "files"), lines_per_piece=4
    )
    numbered = add_line_numbers(workspace, read_lines(spark, str(tmp_path / "files")))
    assert collect_rows(numbered, *lines_df.columns) == collect_rows(lines_df)


def test_merge_upserts_edges_quarantines_malformed_lines_and_is_idempotent(
    spark, tmp_path
):
    table = MergedEdges(spark, str(tmp_path)).begin(
        line_table(spark, start=["1\t2", "5\t6", "oops"])
    )
    crawl = line_table(spark, a=["+1\t02", "3\t4", "3\t4", "3\t"], b=["3\t4"])
    expected = Counter([(1, 2, False, 1, 1), (3, 4, True, 2, 3), (5, 6, False, 0, 0)])
    assert collect_rows(table.merge(crawl.union(crawl))) == expected
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_rows(MergedEdges(spark, str(tmp_path)).merge(crawl)) == expected
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (3, 4, True, 3, 4) in collect_rows(
        table.merge(crawl.union(line_table(spark, c=["3\t4"])))
    )
    assert collect_rows(
        table.store.table("quarantine"), "file_name", "line_no"
    ) == Counter([("start", 3), ("a", 4)])


def test_merging_corrected_file_adds_edges_without_double_counting(spark, tmp_path):
    MergedEdges(spark, str(tmp_path)).merge(
        line_table(spark, a=["1\t2", "3\tx"], b=["5\t6"])
    )
    corrected = line_table(spark, a=["1\t2", "3\t4", "5\t6", "1\t2"])
    expected = Counter([(1, 2, True, 1, 2), (3, 4, True, 1, 1), (5, 6, True, 2, 2)])
    assert collect_rows(MergedEdges(spark, str(tmp_path)).merge(corrected)) == expected
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_rows(MergedEdges(spark, str(tmp_path)).merge(corrected)) == expected
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_export_round_trips_and_rerun_overwrites_output(spark, workspace, tmp_path):
    schema = "crawl int, src bigint, dst bigint"
    export_snapshots(
        report_table(spark, [(1, 8, 9), (3, 8, 9)], schema), "crawl", str(tmp_path)
    )
    links = report_table(
        spark, [(1, LOWEST, 2), (1, LOWEST, 2), (1, None, 2), (2, 5, 5)], schema
    )
    assert collect_rows(export_snapshots(links, "crawl", str(tmp_path))) == Counter(
        [(1, f"{LOWEST}\t2"), (2, "5\t5")]
    )
    assert collect_rows(
        load_graph(workspace, str(tmp_path / "edges" / "crawl=1")).edges
    ) == Counter([(LOWEST, 2)])
