"""Test benchmark decontamination against a full edit-distance computation."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from reachweave.llm import decontamination, gram_index
from reachweave.llm.decontamination import (
    drop_contaminated_docs,
    find_contamination,
    flag_contaminated_docs,
)
from reachweave.llm.gram_index import MatchTolerance, find_best_matches, build_indexes
from tests.graphs import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    substring_edit_distance,
    prose,
    table,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def corrupt_text(rng, text, edits, alphabet="xyz"):
    """Apply `edits` random character deletions, insertions or substitutions to `text`."""
    for _ in range(edits):
        start, (deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:start] + rng.choice(alphabet) * inserted + text[start + deleted :]
    return text


@pytest.mark.parametrize(
    "alphabet, rate", [("ab", 0.1), ("abcdé漢🙂 ", 0.1), ("abcd", 0.25), ("abc", 0)]
)
def test_matching_has_no_false_negatives_or_false_positives(
    monkeypatch, alphabet, rate
):
    monkeypatch.setattr(gram_index, "_HITS_AT_ONCE", 500)
    rng = Random(8)
    tolerance = MatchTolerance(window=44, edit_rate=rate)
    passages = {
        n: "".join(rng.choices(alphabet, k=size))
        for n, size in enumerate([9, 20, 31, 50, 64, 90])
    }
    passages[9] = "a" * 40
    texts = [
        "",
        "a" * 300,
        passages[4][:32],
        passages[4][32:],
        passages[4][5:],
        passages[4][:-5],
    ]
    for passage in [*passages.values()] * 4:
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 25]))) for _ in range(2)
        )
        edits = int(rate * len(passage)) + rng.randint(0, 2)
        texts.append(prefix + corrupt_text(rng, passage, edits, alphabet) + suffix)
    for text, matches in zip(
        texts, find_best_matches(build_indexes(passages, tolerance), texts), strict=True
    ):
        expected = {}
        for n, passage in passages.items():
            for start, length, _ in tolerance.stretches(len(passage)):
                if (
                    edits := substring_edit_distance(
                        passage[start : start + length], text
                    )
                ) <= rate * length:
                    expected[n] = min(edits, expected.get(n, edits))
            assert n in expected or substring_edit_distance(passage, text) > rate * len(
                passage
            )
        assert {n: edits for n, edits, _ in matches} == expected


def test_flags_and_drops_only_contaminated_documents(at_both_scales, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 2000)
    rng = Random(9)
    items = [prose(rng, 40) for _ in range(5)] + [prose(rng, 160)]
    benchmark = [
        *enumerate(items),
        (0, items[0]),
        (7, items[1]),
        (8, None),
        (9, "the"),
        (None, ""),
    ]
    contaminated = {
        100: items[0],
        101: f"{prose(rng, 20_000)} {items[1]}",
        102: items[2].upper().replace(" ", " \n"),
        103: f"{prose(rng, 50)} {corrupt_text(rng, items[3], len(items[3]) // 12)} {prose(rng, 50)}",
        104: items[4][37 : 37 + 72],
        105: items[5][len(items[5]) // 2 - 36 : len(items[5]) // 2 + 36],
    }
    clean = [(n, prose(rng, 300)) for n in range(40)] + [
        (99, items[0][:40]),
        *EDGE_CASE_DOCUMENTS,
    ]

    def check(workspace):
        docs = with_clashing_columns(
            table(workspace.spark, [*contaminated.items(), (100, items[0]), *clean]),
            "item_id",
        )
        matches = find_contamination(
            workspace, docs, table(workspace.spark, benchmark, BENCHMARK_SCHEMA)
        )
        expected = [
            (100, True, 1, 0),
            *((n, True, 2 if n == 101 else 1, n - 100) for n in contaminated),
        ]
        expected += [(doc_id, False, 0, None) for doc_id, _ in clean]
        assert collect_rows(
            flag_contaminated_docs(docs, matches),
            "doc_id",
            "contaminated",
            "n_items",
            "item_id",
        ) == Counter(expected)
        clean_docs = drop_contaminated_docs(docs, matches)
        assert clean_docs.columns == docs.columns and collect_rows(
            clean_docs, "doc_id", "text"
        ) == Counter(clean)

    at_both_scales(check)


@pytest.mark.parametrize(
    "rows, benchmark", [([], [(1, "x" * 70)]), (EDGE_CASE_DOCUMENTS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(
    spark, workspace, rows, benchmark
):
    assert not collect_rows(
        find_contamination(
            workspace, table(spark, rows), table(spark, benchmark, BENCHMARK_SCHEMA)
        )
    )
