"""Predict which two-hop pairs become direct links, training on earlier snapshots."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from reachweave.learning.models import area_under_roc, score_by_logistic_model
from reachweave.operators.relations import PAIR_COLUMNS, degrees, distinct_edges
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import join, lookup_endpoints
from reachweave.plans.workspace import MaterializedTable, Sized, Workspace, aggregate

log = logging.getLogger(__name__)

FEATURES = (
    "ln(middles)",
    "ln(affinity)",
    "freshness",
    "linked_back",
    "ln(src_out_degree)",
    "log1p(src_in_degree)",
    "log1p(dst_out_degree)",
    "ln(dst_in_degree)",
)


class LinkPrediction(NamedTuple):
    """Link prediction results. `scores` contains src, dst, the label `appeared`, and the model's `score`."""

    scores: DataFrame
    area_under_roc: float | None


def predict_links(
    workspace: Workspace, links: DataFrame, snapshot: str
) -> LinkPrediction:
    """Score the pairs that were two hops apart before the latest snapshot.

    The model is trained on the same task one snapshot earlier, so the latest snapshot is used only
    for evaluation. If that yields no training data, it is trained to recover a masked 10% of the links.
    """
    snapshot_rows = (
        links.select(snapshot).distinct().orderBy(desc(snapshot)).limit(2).collect()
    )
    latest, previous = ([row[0] for row in snapshot_rows] + [None, None])[:2]
    sightings = distinct_edges(workspace, links, keep=[snapshot]).rename(
        **{snapshot: "snapshot"}
    )
    training, candidates = run_concurrently(
        workspace.spark,
        partial(_build_candidate_pairs, sightings, previous),
        partial(_build_candidate_pairs, sightings, latest),
    )
    if candidates.rows and not training.rows:
        prior_links = (
            sightings.where(f"snapshot < {latest}").select(*PAIR_COLUMNS).distinct()
        )
        training = _build_candidate_pairs(
            prior_links.select(
                "*", "int(pmod(xxhash64(src, dst), 10) = 0) AS snapshot"
            ),
            1,
        )
    scored = score_by_logistic_model(training.df, "appeared", FEATURES, candidates.df)
    scores = workspace.save(scored.select(*PAIR_COLUMNS, "appeared", "score")).df
    auc = area_under_roc(scores, "appeared")
    log.info(
        "link prediction: area under the ROC curve on the last snapshot is %s", auc
    )
    return LinkPrediction(scores, auc)


def _build_candidate_pairs(sightings: Sized, target: int | None) -> MaterializedTable:
    """Build features for unlinked two-hop pairs across snapshots before `target`, labelled by whether it links them."""
    history = sightings.where(col("snapshot") < lit(target))
    edges = history.aggregate(PAIR_COLUMNS, "max(snapshot) AS last_seen").save(
        newest="max(last_seen)"
    )
    edge_features = lookup_endpoints(edges, degrees(edges).save()).select(
        "*", f"int(last_seen = {edges.metrics['newest'] or 0}) AS fresh"
    )
    edge_features = edge_features.save()
    first_hop = edge_features.select(
        "src", "dst AS via", "fresh AS first_fresh", "src_out_degree", "src_in_degree"
    )
    second_hop = edge_features.select(
        "src AS via",
        "dst",
        "fresh",
        "src_out_degree + src_in_degree AS via_degree",
        "dst_out_degree",
        "dst_in_degree",
    )
    pair_rows = join(first_hop, second_hop, ["via"]).where("src <> dst")
    for flagged_pairs in (
        edges.df.selectExpr(*PAIR_COLUMNS, "true AS linked"),
        edges.df.selectExpr("dst AS src", "src AS dst", "true AS linked_back"),
        sightings.df.where(col("snapshot") == lit(target)).selectExpr(
            *PAIR_COLUMNS, "true AS appeared"
        ),
    ):
        pair_rows = pair_rows.unionByName(flagged_pairs, allowMissingColumns=True)
    pairs = aggregate(
        pair_rows,
        PAIR_COLUMNS,
        "count(via) AS middles",
        "sum(1D / via_degree) AS affinity",
        "max(first_fresh + fresh) AS freshness",
        *(
            f"max({end}_{direction}_degree) AS {end}_{direction}_degree"
            for end in PAIR_COLUMNS
            for direction in ("out", "in")
        ),
        *(
            f"count({flag}) > 0 AS {flag}"
            for flag in ("linked", "linked_back", "appeared")
        ),
    )
    return sightings.workspace.save(pairs.where("middles > 0 AND NOT linked"))
