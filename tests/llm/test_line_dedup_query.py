"""Test the built-in line deduplication query."""

from __future__ import annotations

from collections import Counter

from reachweave import Workspace
from reachweave.llm import queries
from tests.graphs import collect_rows
from tests.llm.corpus import table


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    table(spark, [(1, "p q r s"), (2, "p q r s t\nu v")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    save = Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda self, df, **metrics: df.explain() or save(self, df, **metrics),
    )
    assert collect_rows(queries.line_dedup(spark, str(tmp_path))) == Counter(
        [(1, "p q r s", 0), (2, "u v", 1)]
    )
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Python" not in plans and "MapIn" not in plans
