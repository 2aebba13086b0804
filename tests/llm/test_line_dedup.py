"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from reachweave import Workspace
from reachweave.llm import line_dedup, line_filters, line_screen_numpy, line_screen_sql
from reachweave.llm.line_dedup import dedup_lines
from tests.graphs import record_saves, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_clashing_columns, words


def brute_force_dedup(docs, threshold):
    """Compute the expected (doc_id, text, n_lines_removed) rows using pairwise Jaccard similarity."""
    sorted_rows = (
        docs.select("doc_id", "text").orderBy("doc_id", xxhash64("text")).collect()
    )
    seen, results = [], {}
    for doc_id, text in dict.fromkeys(sorted_rows):
        retained_lines = []
        lines = (text or "").split("\n")
        for line in lines:
            tokens = set(line.encode().split())
            if not tokens or not any(
                Fraction(len(tokens & other), len(tokens | other)) >= threshold
                for other in seen
            ):
                retained_lines.append(line)
            seen.append(tokens)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results[row] for row in sorted_rows)


def make_near_duplicate_lines(seed):
    """Generate documents from clusters of near-duplicate lines of varying length.

    Each variant is a few edits from an earlier line, so many pairs are near the similarity threshold.
    """
    rng, lines = Random(seed), []
    for size in (1, 2, 4, 5, 9, 10, 20, 45, 70, 75, 150, 170, 400):
        cluster = [[f"{word}{rng.randrange(9)}" for word in words(rng, size)]]
        for _ in range(24):
            line = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + size // 5)):
                start = rng.randrange(len(line) + 1)
                line[start : start + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
            cluster.append(rng.sample(line, len(line)))
        lines += [
            rng.choice([" ", " ", "\t", "  "]).join(line) + rng.choice(["", "\r"])
            for line in cluster
        ]
    rng.shuffle(lines)
    return [
        (n, "\n".join([*lines[n : n + 5], "", lines[n // 2]]))
        for n in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize("native", [True, False])
def test_removes_exactly_the_lines_matching_an_earlier_line(at_both_scales, native):
    rows = [
        *make_near_duplicate_lines(1),
        *EDGE_CASE_DOCUMENTS,
        (900, "p q r s\np q r s t\np q r t u"),
    ]

    def check(workspace):
        docs = with_clashing_columns(table(workspace.spark, rows), "n_lines_removed")
        deduped = dedup_lines(workspace, docs, native=native)
        assert deduped.columns == docs.columns
        actual = collect_rows(deduped, "doc_id", "text", "n_lines_removed")
        assert actual == brute_force_dedup(docs, Fraction(4, 5))
        assert (900, "p q r s\np q r t u", 1) in actual

    at_both_scales(check)


@pytest.mark.parametrize("native", [True, False])
def test_dedup_is_exact_with_counter_collisions_hot_words_and_custom_threshold(
    spark, workspace, monkeypatch, native
):
    monkeypatch.setattr(line_screen_numpy, "ENTRIES_PER_BUCKET", 1000)
    monkeypatch.setattr(line_filters, "HOT_WORD_COUNT", 1)
    monkeypatch.setattr(line_dedup, "MAX_COUNTER_BITS", 2)
    docs = table(spark, make_near_duplicate_lines(2))
    deduped = dedup_lines(workspace, docs, threshold=0.7, native=native)
    assert collect_rows(deduped) == brute_force_dedup(docs, Fraction(7, 10))


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 5)])
def test_finds_near_duplicates_across_size_bands(
    spark, workspace, monkeypatch, threshold
):
    monkeypatch.setattr(line_screen_sql, "MIN_ENTRIES_PER_PASS", 1)
    rows = []
    for size, missing, longer_first in product(
        (2, 4, 5, 8, 9, 16, 19, 32, 39, 64, 79, 128, 256), (0, 1), (0, 1)
    ):
        tokens = [f"{len(rows)}-{n}" for n in range(size)]
        pair = [
            " ".join(tokens[: math.ceil(size * threshold) - missing]),
            " ".join(tokens),
        ]
        rows.append((len(rows), "\n".join(reversed(pair) if longer_first else pair)))
    docs = table(spark, rows)
    actual = collect_rows(dedup_lines(workspace, docs, float(threshold)))
    assert actual == brute_force_dedup(docs, threshold)
    assert sum(removed for _, _, removed in actual) == len(rows) // 2


def test_large_near_duplicate_cluster_avoids_pair_explosion_and_python_udfs(
    spark, workspace, monkeypatch, capsys
):
    base = [f"word{n}" for n in range(40)]
    rows = [
        (n, " ".join([*base[: n % 40], f"own{n}", *base[n % 40 + 1 :]]))
        for n in range(3000)
    ]
    saved_tables = record_saves(monkeypatch)
    save = Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda self, df, **metrics: df.explain() or save(self, df, **metrics),
    )
    deduped = dedup_lines(workspace, table(spark, rows))
    assert collect_rows(deduped.where("text <> ''"), "doc_id") == Counter([(0,)])
    assert max(saved.rows for saved in saved_tables) <= 20 * len(rows)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Python" not in plans and "MapIn" not in plans


def test_handles_empty_input_and_rejects_invalid_threshold(spark, workspace):
    assert not collect_rows(dedup_lines(workspace, table(spark, [])))
    assert not collect_rows(dedup_lines(workspace, table(spark, []), native=False))
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(workspace, table(spark, []), threshold=0)


def test_python_steps_use_map_in_arrow_and_save_to_workspace(
    spark, workspace, monkeypatch, capsys
):
    save = Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda self, df, **metrics: df.explain() or save(self, df, **metrics),
    )
    docs = table(spark, [(1, "p q r s"), (2, "p q r s t\nu v")])
    assert collect_rows(
        dedup_lines(workspace, docs, native=False)
    ) == brute_force_dedup(docs, Fraction(4, 5))
    plans = capsys.readouterr().out
    assert (
        "MapInArrow tally" in plans
        and "MapInArrow screen" in plans
        and "FlatMapGroups" not in plans
    )


def test_signatures_drop_duplicate_and_empty_tokens_without_array_remove(spark, capsys):
    lines = spark.range(1).selectExpr("concat(' a  b a ', id, ' ') AS line")
    signatures = line_screen_sql.signatures(
        lines, line_filters.TokenFrequencyOrder.of([1, 2, 3, 4]), Fraction(4, 5)
    )
    signatures.explain()
    assert "array_remove" not in capsys.readouterr().out
    assert collect_rows(signatures, "size") == Counter([(3,)])
