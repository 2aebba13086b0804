"""Predict reachability from local neighbourhood features to avoid an exact search or a full closure.

One in five rows, selected by id, is held out: it is scored like all others, but its label is
used only for evaluation.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reachweave.functions.summaries import shared_count
from reachweave.learning.models import (
    area_under_roc,
    score_by_logistic_model,
    with_features,
)
from reachweave.learning.surroundings import (
    DEGREE_FEATURES,
    compute_degree_features,
    build_two_hop_sketches,
)
from reachweave.operators.condensation import Condensation, reach_counts
from reachweave.operators.hub_index import ask_index, build_index
from reachweave.operators.relations import PAIR_COLUMNS, nodes
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import lookup, lookup_endpoints, join_one_to_one
from reachweave.plans.workspace import MaterializedTable, Sized

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

_OVERLAP_EXPRS = {
    f"{a}_{b}": shared_count(f"src_{a}", f"dst_{b}")
    for a in ("ahead", "behind")
    for b in ("ahead", "behind")
}

PAIR_FEATURES = (
    *(f"{name} > 0" for name in _OVERLAP_EXPRS),
    *(f"log1p({name})" for name in _OVERLAP_EXPRS),
    *(f"log1p({end}_{name})" for end in PAIR_COLUMNS for name in DEGREE_FEATURES),
    "src_next_nodes > 0 AND dst_previous_nodes > 0",
)


class ReachabilityPredictions(NamedTuple):
    """Classifier results. `scores` contains request_id, held_out, the label `reachable`, and the model's `score`."""

    scores: DataFrame
    held_out_area_under_roc: float | None


class ReachSizePredictions(NamedTuple):
    """Regression results. `predictions` contains node, held_out, the actual count `reaches`, and the `predicted` count.

    Both errors are log-scale mean absolute errors on the held-out rows. The constant baseline
    predicts the geometric mean of the training counts.
    """

    predictions: DataFrame
    held_out_error: float | None
    constant_error: float | None


def predict_reachability(requests: Sized, edges: Sized) -> ReachabilityPredictions:
    """Train a classifier on node degrees and neighbourhood overlap, and predict whether `src` reaches `dst`."""
    labels, features = run_concurrently(
        edges.workspace.spark,
        lambda: ask_index(
            build_index(Condensation(edges)),
            requests.select("request_id", *PAIR_COLUMNS),
        ),
        partial(_build_pair_features, requests, edges),
    )
    dataset = lookup(features, labels.select("request_id", "reachable"), ["request_id"])
    dataset = (
        dataset.select("*", f"request_id % {HOLDOUT_MODULUS} = 0 AS held_out").save().df
    )
    scored = score_by_logistic_model(
        dataset.where("NOT held_out"), "reachable", PAIR_FEATURES, dataset
    )
    scores = edges.workspace.save(
        scored.select("request_id", "held_out", "reachable", "score")
    ).df
    auc = area_under_roc(scores.where("held_out"), "reachable")
    log.info(
        "reach classifier: area under the ROC curve on held-out requests is %s", auc
    )
    return ReachabilityPredictions(scores, auc)


def predict_reach_sizes(edges: Sized) -> ReachSizePredictions:
    """Train a log-scale regressor on degree features and predict how many nodes each node reaches."""
    counts, degree_features = run_concurrently(
        edges.workspace.spark,
        lambda: reach_counts(Condensation(edges)),
        lambda: compute_degree_features(edges).save(),
    )
    dataset = lookup(degree_features.where("next_nodes > 0"), counts, ["node"]).select(
        "*", f"node % {HOLDOUT_MODULUS} = 0 AS held_out", "ln(reaches) AS label"
    )
    dataset = dataset.save(mean_label="avg(if(held_out, NULL, label))")
    features_df = with_features(dataset.df, DEGREE_FEATURES)
    baseline = dataset.metrics["mean_label"]
    if baseline is None:
        scored = features_df.withColumn("prediction", lit(0.0))
    else:
        regressor = RandomForestRegressor(
            numTrees=12, maxDepth=7, featureSubsetStrategy="0.5", seed=0
        )
        scored = regressor.fit(features_df.where("NOT held_out")).transform(features_df)
    predictions = edges.workspace.save(
        scored.selectExpr(
            "node", "held_out", "reaches", "greatest(exp(prediction), 1D) AS predicted"
        ),
        error="avg(if(held_out, abs(ln(predicted) - ln(reaches)), NULL))",
        constant_error=f"avg(if(held_out, abs({baseline or 0} - ln(reaches)), NULL))",
    )
    result = ReachSizePredictions(
        predictions.df,
        predictions.metrics["error"],
        predictions.metrics["constant_error"],
    )
    log.info(
        "reach size: held-out error %s, against %s for a constant",
        result.held_out_error,
        result.constant_error,
    )
    return result


def _build_pair_features(requests: Sized, edges: Sized) -> MaterializedTable:
    features = join_one_to_one(
        build_two_hop_sketches(edges, nodes(requests).save()),
        compute_degree_features(edges),
        ["node"],
    ).save()
    return (
        lookup_endpoints(requests, features, "left")
        .select(
            "request_id",
            *(f"{end}_{name}" for end in PAIR_COLUMNS for name in DEGREE_FEATURES),
            *(f"{overlap} AS {name}" for name, overlap in _OVERLAP_EXPRS.items()),
        )
        .save()
    )
