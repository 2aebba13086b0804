"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021):

1. Propose one cutoff per rule from all documents labelled bad and a quarter of those labelled good.
2. Define strictness levels ranging from "all rules disabled" to the proposed cutoffs.
3. Use the remaining good documents as the holdout set. For each stratum, increase strictness as long as
   an exact binomial test shows that the false rejection rate is below `max_false_rejection`.

Fixed-sequence testing corrects for multiple levels, and the Bonferroni correction for multiple strata.
The bound therefore holds in all strata simultaneously with probability `confidence`, provided the labelled
documents are a random sample. It applies to good documents that pass the fixed base rules.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    udf,
    when,
    xxhash64,
)

from reachweave.llm.signals import COUNTS, RATIO_SPECS, count_signals, compute_ratios
from reachweave.llm.texts import map_text
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized, Workspace

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

NUM_STRICTNESS_LEVELS = 32

# Proposed cutoffs are multiples of 1 / CUTOFF_GRID_SIZE.
CUTOFF_GRID_SIZE = 200

_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)

# Split by text hash so duplicate documents cannot leak between the training and holdout sets.
_IN_HOLDOUT = "good AND pmod(digest, 4) > 0"


class QualityRuleResults(NamedTuple):
    """`documents` has one row per input row; `cutoffs` has each stratum's strictness (`rung`), cutoffs and holdout counts."""

    documents: DataFrame
    cutoffs: DataFrame


def apply_quality_rules(
    workspace: Workspace,
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityRuleResults:
    """Calibrate rules on `labels` (doc_id, quality 0 or 1) and apply them to `docs` (doc_id, text, `stratum` column).

    Every input row, including duplicates and null ids, produces doc_id, the `llm.signals` counts,
    `base_failed`, `kept`, `stratum` and `failed_rules`. Other columns are ignored. Null text has no
    words and fails the base rules. Null stratum values form their own stratum. Null labels are ignored,
    and a document with conflicting labels is treated as good. A ratio equal to its cutoff passes. Only
    the base rules apply to a stratum with too few labels to reach significance.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    counts = map_text(
        "text", count_signals, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    key_cols = struct(col(stratum).cast("string").alias("name")).alias(
        "stratum"
    ), xxhash64("text").alias("digest")
    with_counts = docs.select("doc_id", *key_cols, counts.alias("counts")).select(
        "doc_id", "stratum", "digest", "counts.*"
    )
    doc_signals = workspace.save(
        with_counts.withColumn("base_failed", expr(_FAILS_BASE_RULES))
    )
    doc_labels = workspace.measure(labels.where("quality IN (0, 1)")).aggregate(
        ["doc_id"], "max(quality) = 1 AS good"
    )
    labelled = lookup(
        doc_signals.where("NOT base_failed"), doc_labels, ["doc_id"]
    ).save()

    proposed_cutoffs = _propose_cutoffs(labelled.df.where(f"NOT ({_IN_HOLDOUT})"))
    stratum_levels = _calibrate_strictness(
        labelled.where(_IN_HOLDOUT),
        proposed_cutoffs,
        max_false_rejection,
        1 - confidence,
    )

    with_levels = lookup(doc_signals, stratum_levels, ["stratum"], "left").df
    level = coalesce("rung", lit(0))
    failed_rules = array_compact(
        array(
            *(
                when(ratio > _interpolate_cutoff(proposed_cutoffs[rule], level), rule)
                for rule, ratio in compute_ratios(with_levels).items()
            )
        )
    )
    stratum_name = col("stratum.name").alias("stratum")
    passes_all_rules = (~col("base_failed") & (size(failed_rules) == 0)).alias("kept")
    cutoffs = [
        _interpolate_cutoff(proposed_cutoffs[rule], level).alias(rule)
        for rule in RATIO_SPECS
    ]
    return QualityRuleResults(
        with_levels.select(
            "doc_id",
            *COUNTS[:5],
            "base_failed",
            passes_all_rules,
            stratum_name,
            failed_rules.alias("failed_rules"),
            *COUNTS[5:],
        ),
        stratum_levels.df.select(stratum_name, "rung", "holdout", "rejected", *cutoffs),
    )


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most `failures` in `trials`, given the failure probability `rate`.

    The result is at most alpha if and only if the Clopper-Pearson upper bound at significance alpha is at most `rate`.
    """
    k = np.arange(failures)
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return float(np.exp(np.logaddexp.reduce(log_terms)))


def find_strictest_safe_level(
    first_rejection_counts: dict[int, int], max_false_rejection: float, alpha: float
) -> int:
    """Test strictness levels in increasing order and return the last level before a binomial test fails.

    `first_rejection_counts` maps each level to the number of holdout documents first rejected at that level.
    """
    trials = sum(first_rejection_counts.values())
    failures = 0
    for level in range(1, NUM_STRICTNESS_LEVELS + 1):
        failures += first_rejection_counts.get(level, 0)
        if binomial_cdf(failures, trials, max_false_rejection) > alpha:
            return level - 1
    return NUM_STRICTNESS_LEVELS


def _interpolate_cutoff(proposed_cutoff: float, level: Column) -> Column:
    """Interpolate geometrically from 1 at level 0, which no ratio exceeds, to `proposed_cutoff` at the strictest level."""
    return F.pow(lit(proposed_cutoff), level / NUM_STRICTNESS_LEVELS)


def _propose_cutoffs(train_df: DataFrame) -> dict[str, float]:
    """Return the cutoff for each rule with the best trade-off between true and false rejections.

    Classes are weighted equally regardless of label count. A rule's false rejections are penalised as if
    every rule had that many, with a pseudocount of one so that noise alone does not enable a rule.
    Ties are broken by taking the middle cutoff.
    """
    ratio_bins = array(
        *(ceil(ratio * CUTOFF_GRID_SIZE) for ratio in compute_ratios(train_df).values())
    )
    histogram = np.zeros((len(RATIO_SPECS), 2, CUTOFF_GRID_SIZE + 1))
    bin_counts = (
        train_df.select(posexplode(ratio_bins).alias("rule", "step"), "good")
        .groupBy("rule", "good", "step")
        .count()
    )
    for rule, is_good, bin_index, doc_count in bin_counts.collect():
        histogram[rule, int(is_good), bin_index] = doc_count
    totals = histogram.sum(axis=2, keepdims=True)
    rejection_rates = (totals - histogram.cumsum(axis=2) + [[0], [1]]) / (totals + 1)
    proposed_cutoffs = {}
    for rule, gain in zip(
        RATIO_SPECS, rejection_rates[:, 0] - len(RATIO_SPECS) * rejection_rates[:, 1]
    ):
        best_bins = np.flatnonzero(gain == gain.max())
        proposed_cutoffs[rule] = (
            max(int(best_bins[len(best_bins) // 2]), 1) / CUTOFF_GRID_SIZE
            if gain.max() > 0
            else 1.0
        )
    return proposed_cutoffs


def _calibrate_strictness(
    holdout: Sized,
    proposed_cutoffs: dict[str, float],
    max_false_rejection: float,
    familywise_alpha: float,
) -> Sized:
    """Return each stratum's strictest safe level (`rung`), its `holdout` size and its `rejected` holdout count."""

    def passes_rules(level: Column) -> Column:
        return least(
            *(
                ratio <= _interpolate_cutoff(proposed_cutoffs[rule], level)
                for rule, ratio in compute_ratios(holdout.df).items()
            )
        )

    first_rejection_level = size(
        F.filter(sequence(lit(0), lit(NUM_STRICTNESS_LEVELS)), passes_rules)
    ).alias("first")
    first_rejection_counts = holdout.df.groupBy(
        "stratum", first_rejection_level
    ).count()
    histograms = holdout.workspace.save(
        first_rejection_counts.groupBy("stratum").agg(
            map_from_entries(collect_list(struct("first", "count"))).alias("ladder")
        )
    )
    stratum_alpha = familywise_alpha / max(histograms.rows, 1)
    strictness_udf = udf(
        lambda histogram: find_strictest_safe_level(
            dict(histogram), max_false_rejection, stratum_alpha
        ),
        "int",
        useArrow=True,
    )
    calibrated = holdout.workspace.save(
        histograms.df.withColumn("rung", strictness_udf("ladder")).selectExpr(
            "stratum",
            "rung",
            "aggregate(map_values(ladder), 0L, (total, n) -> total + n) AS holdout",
            "aggregate(map_entries(ladder), 0L, (total, e) -> total + if(e.key <= rung, e.value, 0)) AS rejected",
        ),
        name_bytes="coalesce(sum(octet_length(stratum.name)), 0)",
    )
    return calibrated.with_payload(calibrated.metrics["name_bytes"])
