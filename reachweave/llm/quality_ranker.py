"""Learn a document quality score from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a linear function of its text features, and it is preferred to another with
probability sigmoid(difference of strengths). Preferences identify strengths only up to an additive
constant, so the acceptance cutoff is a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple
from zlib import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, min_by, xxhash64

from reachweave.llm.signals import SMOOTHING_WORDS, count_signals, compute_ratios
from reachweave.llm.tables import (
    join_lookup_table,
    wrap_rows,
    document_key,
    unwrap_rows,
)
from reachweave.llm.texts import hash_ngrams, map_text
from reachweave.llm.training import Adam, sigmoid
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized, Workspace
from reachweave.sources.output import report_table

MAX_PAIRS = 8_000

GRAM_BITS = 8
L2_PENALTY = 1e-3
STEPS = 300

# Histogram bin width and clipping limit for strengths. At the limit, the preference probability is effectively 0 or 1.
STRENGTH_STEP = 1 / 256
STRENGTH_LIMIT = 100.0


class Ranking(NamedTuple):
    """Document `scores` (doc_id, score, predicted, strength) and the `rejected` keys in the lowest `quantile`."""

    scores: DataFrame
    quantile: float
    rejected: Sized

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the ranked table that were not rejected, preserving all columns."""
        return unwrap_rows(
            join_lookup_table(
                wrap_rows(docs, key=document_key()), self.rejected, ["key"], "anti"
            )
        )


def text_features(text: bytes) -> np.ndarray:
    """Extract quality signal ratios, lexical diversity and hashed byte bigram features from the full text."""
    counts = count_signals(text)
    signal_ratios = np.array(list(compute_ratios(counts).values()))
    smoothed_word_count = counts["n_words"] + SMOOTHING_WORDS
    word_frequencies = Counter(text.split()).values()
    lexical_features = [
        (counts["n_words"] - len(word_frequencies)) / smoothed_word_count,
        max(word_frequencies, default=0) / smoothed_word_count,
        max(len(text) - len(compress(text, 1)), 0) / (len(text) + 1),
        math.log(smoothed_word_count) / 10,
        math.log1p(counts["word_chars"] / smoothed_word_count) / 4,
    ]
    bigram_counts = np.bincount(
        hash_ngrams(np.frombuffer(text, np.uint8), 2, GRAM_BITS),
        minlength=1 << GRAM_BITS,
    )
    return np.concatenate(
        [
            signal_ratios,
            np.sqrt(signal_ratios),
            lexical_features,
            np.sqrt(bigram_counts / (len(text) + 50)),
        ],
        dtype=np.float32,
    )


def build_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build (better, worse) pairs, each with one document of quality 1 and one of quality 0.

    Up to `max_pairs` ids per class are sampled by hash and paired round-robin, reusing ids if there
    are few. Null ids and labels are ignored. The result is empty if either class is missing.
    """

    def sample_ids(quality: int) -> list[int]:
        ids = (
            labels.where(col("quality") == quality).select("doc_id").dropna().distinct()
        )
        return [
            row.doc_id
            for row in ids.orderBy(xxhash64("doc_id")).limit(max_pairs).collect()
        ]

    good_ids, bad_ids = sample_ids(1), sample_ids(0)
    cycle_length = math.lcm(len(good_ids), len(bad_ids))
    num_pairs = min(max_pairs, len(good_ids) * len(bad_ids))
    pairs = [
        (good_ids[i % len(good_ids)], bad_ids[(i + i // cycle_length) % len(bad_ids)])
        for i in range(num_pairs)
    ]
    return report_table(labels.sparkSession, pairs, "better bigint, worse bigint")


def fit_ranker(
    workspace: Workspace,
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
) -> np.ndarray:
    """Fit feature weights on up to `max_pairs` (better, worse) preferences, sampled by hash.

    Only the sampled documents' feature vectors are collected to the driver, not their text. Pairs with a
    null or unknown id are ignored; if none remain, all weights are 0. Documents are deduplicated by id,
    keeping the text with the lowest hash.
    """
    non_null_pairs = preferences.select("better", "worse").dropna()
    pairs = (
        non_null_pairs.orderBy(xxhash64("better", "worse")).limit(max_pairs).collect()
    )
    ids = report_table(
        docs.sparkSession,
        {(doc_id,) for pair in pairs for doc_id in pair},
        "doc_id bigint",
    )
    sampled_docs = docs.select("doc_id", "text").join(broadcast(ids), "doc_id", "semi")
    deduplicated_docs = sampled_docs.groupBy("doc_id").agg(
        min_by("text", xxhash64("text")).alias("text")
    )
    features_df = deduplicated_docs.select(
        "doc_id", map_text("text", text_features, "array<float>").alias("features")
    )
    sample = workspace.save(features_df).df.toArrow()
    index_by_id = {
        doc_id: index for index, doc_id in enumerate(sample["doc_id"].to_pylist())
    }
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(text_features(b"")))
    )
    index_pairs = [
        (index_by_id[better], index_by_id[worse])
        for better, worse in pairs
        if better in index_by_id and worse in index_by_id
    ]
    return fit_bradley_terry(features, np.array(index_pairs, np.int64).reshape(-1, 2))


def fit_bradley_terry(features: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Minimise the mean logistic loss on feature differences (better minus worse), with an L2 penalty."""
    weights = np.zeros(features.shape[1], np.float32)
    differences = features[pairs[:, 0]] - features[pairs[:, 1]]
    optimizer = Adam([weights])
    for step in range(STEPS if len(pairs) else 0):
        misranking_probs = sigmoid(-(differences @ weights))
        optimizer.step(
            [L2_PENALTY * weights - misranking_probs @ differences / len(pairs)],
            0.1 * (1 - step / STEPS),
        )
    return weights


def rank_documents(
    workspace: Workspace,
    docs: DataFrame,
    weights: np.ndarray,
    reject: float | DataFrame,
    score_at_cutoff: float = 0.5,
) -> Ranking:
    """Score every row of `docs` (doc_id, text) and reject the lowest-scoring quantile.

    `reject` is either that quantile or a DataFrame of labels (doc_id, quality) used to select the quantile
    with the fewest misclassifications. Scores range from 0 to 1 and increase with strength. A row is kept
    if and only if its score is at least `score_at_cutoff`. Tied rows are kept or rejected together, without
    ever exceeding the quantile. Null text is treated as empty, duplicate rows and null ids are scored like
    any other row, and other columns are ignored. If there are no usable labels, nothing is rejected.
    """
    raw_strength = map_text(
        "text",
        lambda text: float(text_features(text) @ weights.astype(np.float64)),
        "double",
    )
    strengths = docs.select(
        document_key().alias("key"), raw_strength.alias("raw")
    ).selectExpr(
        "key",
        "key.doc_id",
        f"greatest(least(raw, {STRENGTH_LIMIT}D), -{STRENGTH_LIMIT}D) AS strength",
    )
    binned = workspace.save(
        strengths.selectExpr("*", f"floor(strength / {STRENGTH_STEP}D) AS step")
    )
    bins, bin_counts = _aggregate_by_step(binned.df, "count(1)")
    cumulative_counts = np.concatenate([[0], np.cumsum(bin_counts)])
    if isinstance(reject, DataFrame):
        cutoff_index = int(
            np.searchsorted(bins, _find_best_cutoff_step(binned, reject))
        )
    else:
        cutoff_index = int(
            np.searchsorted(cumulative_counts[1:], reject * binned.rows, side="right")
        )
    cutoff = (
        bins[cutoff_index] * STRENGTH_STEP
        if cutoff_index < len(bins)
        else STRENGTH_LIMIT + 1
    )

    # The epsilon prevents rounding errors from rejecting a strength equal to the cutoff.
    intercept = math.log(score_at_cutoff / (1 - score_at_cutoff)) - cutoff + 1e-12
    scored = binned.select("*", f"1 / (1 + exp(-(strength + {intercept}D))) AS score")
    predictions = scored.select("*", f"int(score >= {score_at_cutoff}D) AS predicted")
    return Ranking(
        predictions.df.select("doc_id", "score", "predicted", "strength"),
        int(cumulative_counts[cutoff_index]) / max(binned.rows, 1),
        predictions.where(
            "predicted = 0", rows=int(cumulative_counts[cutoff_index])
        ).select("key"),
    )


def _aggregate_by_step(binned: DataFrame, agg_sql: str) -> np.ndarray:
    """Return the sorted non-empty bins (`step`) and an aggregate for each. `STRENGTH_LIMIT` bounds the result size."""
    return (
        np.array(sorted(binned.groupBy("step").agg(expr(agg_sql)).collect()), np.int64)
        .reshape(-1, 2)
        .T
    )


def _find_best_cutoff_step(binned: Sized, labels: DataFrame) -> float:
    """Return the cutoff step that maximises bad minus good labels below it, midway between adjacent labelled bins."""
    doc_labels = binned.workspace.measure(labels.where("quality IN (0, 1)")).aggregate(
        ["doc_id"], "max(quality) AS quality"
    )
    bins, net_bad_counts = _aggregate_by_step(
        lookup(binned, doc_labels, ["doc_id"]).df, "sum(1 - 2 * quality)"
    )
    cutoff_index = int(np.argmax(np.concatenate([[0], np.cumsum(net_bad_counts)])))
    return (
        float(bins[cutoff_index - 1 : cutoff_index + 1].mean()) + 0.25
        if cutoff_index
        else -math.inf
    )
