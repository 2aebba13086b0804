"""Connected components of similarity links.

Similarity graphs consist of many small, dense components that can be contracted within a partition.
Only components that span partitions need another level of contraction, so a few passes suffice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized

LINKS_PER_TASK = 1_000_000

LINK_SCHEMA = "src bigint, dst bigint"


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given links and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return nodes, nodes[root]


def build_star_batch(links: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Build a batch of links (src, dst) from each node to its root, preserving the input's connectivity."""
    src, dst = zip((np.empty(0, np.int64),) * 2, *links)
    return pa.record_batch(
        list(find_local_components(np.concatenate(src), np.concatenate(dst))),
        names=["src", "dst"],
    )


def find_cluster_roots(links: Sized) -> Sized:
    """Return each `node` in `links` (src, dst) with the smallest node in its component as `root`.

    Node ids should be hashes: random ordering shrinks even a long chain by a constant factor per level.
    """
    return _contract_links(links, links.workspace.spark.sparkContext.defaultParallelism)


def _contract_links(links: Sized, min_partitions: int) -> Sized:
    """Contract links recursively. Range partitioning co-locates neighbours but can still split high-degree nodes."""
    n_partitions = max(math.ceil(links.rows / LINKS_PER_TASK), min_partitions)
    ordered = links.df.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    partitioned = (
        ordered.repartitionByRange(n_partitions, "src", "dst")
        if n_partitions > 1
        else ordered.coalesce(1)
    )
    local_roots = links.workspace.save(
        partitioned.mapInArrow(_contract_partition, LINK_SCHEMA).toDF(
            "node", "local_root"
        )
    )
    if n_partitions == 1:
        return local_roots.rename(local_root="root")
    roots = local_roots.aggregate(["node"], "min(local_root) AS root").save()
    cross_partition_links = (
        lookup(local_roots, roots, ["node"])
        .where("local_root <> root")
        .select("root AS src", "local_root AS dst")
    )
    merges = cross_partition_links.distinct().save()
    if not merges.rows:
        return roots
    merged_roots = _contract_links(merges, 1).rename(node="root", root="top")
    return (
        lookup(roots, merged_roots, ["root"], "left")
        .select("node", "coalesce(top, root) AS root")
        .save()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield build_star_batch(
        (batch["src"].to_numpy(), batch["dst"].to_numpy()) for batch in batches
    )
