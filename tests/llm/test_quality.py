"""Test the quality rules, their statistically certified cutoffs, and the quality ranker."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reachweave.llm.quality_ranker import (
    fit_bradley_terry,
    fit_ranker,
    build_preference_pairs,
    rank_documents,
)
from reachweave.llm.quality_rules import (
    NUM_STRICTNESS_LEVELS,
    apply_quality_rules,
    binomial_cdf,
    find_strictest_safe_level,
)
from reachweave.llm.signals import COUNTS, count_signals
from tests.graphs import collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    junk,
    prose,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = Counter(tuple(words[start : start + 8]) for start in range(len(words) - 7))
    repeated = {
        n + offset
        for n in range(len(words) - 7)
        if ngrams[tuple(words[n : n + 8])] > 1
        for offset in range(8)
    }
    duplicates = sum(line in lines[:index] for index, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        duplicates,
        len(repeated),
    )


def mixed_corpus(count):
    """Generate `count` documents, of which every sixth is low quality."""
    rng = Random(1)
    return [
        (n, (prose if n % 6 else junk)(rng, rng.randint(30, 120))) for n in range(count)
    ]


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "a b ", "é#", "\n", "\r", "\x0b", "\u00a0", "\x1c", "🙂"]
        ),
        max_size=60,
    )
)
def test_signal_counts_match_reference(fragments):
    text = "".join(fragments)
    assert tuple(count_signals(text.encode()).values())[:5] == reference_counts(text)


@pytest.mark.parametrize("failures, trials", [(0, 0), (0, 59), (3, 200), (40, 40)])
def test_binomial_cdf_matches_exact_sum(failures, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(failures + 1)
    )
    assert binomial_cdf(failures, trials, 0.05) == pytest.approx(expected)


def test_probability_of_certifying_overly_strict_level_is_bounded():
    # Strictness level r rejects r% of good documents, so every level above 5 exceeds the 5% false rejection limit.
    holdouts = (
        np.random.default_rng(0)
        .integers(1, 101, (1000, 400))
        .clip(max=NUM_STRICTNESS_LEVELS + 1)
    )
    levels = np.array(
        [
            find_strictest_safe_level(Counter(holdout.tolist()), 0.05, 0.1)
            for holdout in holdouts
        ]
    )
    assert (levels > 5).mean() <= 0.1 and np.median(levels) >= 3


def test_rules_reject_low_quality_documents_only_in_strata_with_enough_labels(
    at_both_scales,
):
    rows = [
        (n, text, None if n < 400 else "de" if n < 800 else "rare")
        for n, text in mixed_corpus(830)
    ]
    rows += [(*row, "de") for row in EDGE_CASE_DOCUMENTS]
    labels = [(n, int(n % 6 > 0)) for n in range(830) if n % 5] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (999, 1),
    ]

    def check(workspace):
        docs = with_clashing_columns(
            table(workspace.spark, rows, f"{DOCUMENT_SCHEMA}, lang string"),
            "kept",
            "n_words",
        )
        result = apply_quality_rules(
            workspace, docs, table(workspace.spark, labels, LABEL_SCHEMA)
        )
        signal_counts = collect_rows(result.documents, "doc_id", *COUNTS[:5])
        assert signal_counts == Counter(
            (doc_id, *reference_counts(text)) for doc_id, text, _ in rows
        )
        for row in result.documents.collect():
            assert row.base_failed == (
                row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
            )
            assert row.kept == (
                not row.base_failed and (row.doc_id % 6 > 0 or row.stratum == "rare")
            )
        cutoffs = {row.stratum: row for row in result.cutoffs.collect()}
        assert {name: row.rung for name, row in cutoffs.items()} == {
            None: NUM_STRICTNESS_LEVELS,
            "de": NUM_STRICTNESS_LEVELS,
            "rare": 0,
        }
        assert (
            binomial_cdf(cutoffs["de"].rejected, cutoffs["de"].holdout, 0.05)
            <= 0.05 / 3
        )

    at_both_scales(check)


@pytest.mark.parametrize("count", [0, 12])
def test_rejects_no_documents_when_labels_are_empty(spark, workspace, count):
    docs = table(spark, mixed_corpus(count)).selectExpr("*", "'de' AS lang")
    labels = table(spark, [], LABEL_SCHEMA)
    assert collect_rows(
        apply_quality_rules(workspace, docs, labels).documents, "kept"
    ) == Counter([(True,)] * count)
    weights = fit_ranker(workspace, docs, build_preference_pairs(labels))
    ranking = rank_documents(workspace, docs, weights, labels, 0.3)
    assert collect_rows(ranking.scores, "predicted") == Counter([(1,)] * count)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 4)).astype(np.float32)
    true_weights = np.array([1.5, -1.0, 0.0, 0.5])
    pairs = rng.integers(0, 300, (8000, 2))
    first_wins = (
        rng.logistic(size=8000)
        < (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    )
    weights = fit_bradley_terry(
        features, np.where(first_wins[:, None], pairs, pairs[:, ::-1])
    )
    assert weights == pytest.approx(true_weights, abs=0.12)


def test_preference_pairs_are_distinct_bounded_and_consistent_with_labels(spark):
    labels = table(
        spark,
        [(n, int(n > 3)) for n in range(10)] + [(None, 1), (20, None)],
        LABEL_SCHEMA,
    )
    assert collect_rows(build_preference_pairs(labels)) == Counter(
        (good, bad) for good in range(4, 10) for bad in range(4)
    )
    assert build_preference_pairs(labels, max_pairs=5).count() == 5


def test_ranker_classifies_unlabelled_documents_and_applies_quantile_cutoff(
    at_both_scales,
):
    rows = mixed_corpus(300) + EDGE_CASE_DOCUMENTS

    def check(workspace):
        docs = with_clashing_columns(table(workspace.spark, rows), "score", "strength")
        labels = table(
            workspace.spark, [(n, int(n % 6 > 0)) for n in range(150)], LABEL_SCHEMA
        )
        weights = fit_ranker(workspace, docs, build_preference_pairs(labels))
        ranking = rank_documents(workspace, docs, weights, labels, score_at_cutoff=0.3)
        scores = ranking.scores.collect()
        assert Counter(row.doc_id for row in scores) == Counter(
            doc_id for doc_id, _ in rows
        )
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
            for row in scores
        )
        by_id = {row.doc_id: row for row in scores}
        assert all(by_id[n].predicted == (n % 6 > 0) for n in range(150, 300))
        assert by_id[-1].score == by_id[-2].score and by_id[-7].score == by_id[-8].score
        accepted = ranking.accepted(docs)
        assert accepted.columns == docs.columns and accepted.count() == sum(
            row.predicted for row in scores
        )

        median_ranking = rank_documents(workspace, docs, weights, reject=0.5)
        assert (
            0.45
            < median_ranking.quantile
            == median_ranking.scores.where("predicted = 0").count() / len(rows)
            <= 0.5
        )

    at_both_scales(check)
