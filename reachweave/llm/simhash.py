"""Group near-duplicate documents by SimHash (Charikar, 2002), missing no pair within the Hamming threshold.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Distinct fingerprints
are bucketed with `llm.golay`, and candidate pairs in each bucket are verified by Hamming distance.
A bucket emits only enough links to keep its components connected, rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

from reachweave.llm.clusters import (
    LINK_SCHEMA,
    LINKS_PER_TASK,
    find_cluster_roots,
    build_star_batch,
)
from reachweave.llm.golay import GolayHasher, choose_exact_block_count
from reachweave.llm.tables import (
    join_lookup_table,
    wrap_rows,
    document_key,
    unwrap_rows,
)
from reachweave.llm.texts import slice_by_cost, map_text
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized, Workspace, aggregate

SEED = 42

# Larger buckets are split into slices of about this size, and each pair of slices is compared in a separate task.
SLICE_SIZE = 2_048

# Bucket keys are lengthened when unrelated fingerprints would push the average bucket above this size.
TARGET_BUCKET_SIZE = 512

_SHINGLE_BATCH_SIZE = 50_000
_MEMBER_BATCH_SIZE = 100_000


def find_near_duplicate_groups(
    workspace: Workspace, docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, `fingerprint` (signed 64-bit) and `component_id` for each row of `docs` (doc_id, text).

    Fingerprints are linked if they differ in at most `max_distance` bits, which cannot exceed five.
    `component_id` is the smallest doc_id in the connected component, and is null only if all its ids
    are null. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Other columns are ignored.
    """
    return _assign_components(workspace, docs, shingle_words, max_distance).df.select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    workspace: Workspace, docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest doc_id is kept. Ties are broken by hash.
    """
    candidates = _assign_components(workspace, docs, shingle_words, max_distance).where(
        "key.doc_id <=> component_id"
    )
    key_counts = candidates.aggregate(["root", "key"], "count(1) AS copies")
    min_keys = key_counts.aggregate(
        ["root"], "min(key) AS key", "min_by(copies, key) > 1 AS repeated"
    )
    canonical_keys = min_keys.save(repeated="count_if(repeated)")
    rows = wrap_rows(docs, key=document_key())
    unique_rows = join_lookup_table(
        rows, canonical_keys.where("NOT repeated").select("key"), ["key"], "semi"
    )
    if not canonical_keys.metrics["repeated"]:
        return unwrap_rows(unique_rows)
    duplicate_rows = join_lookup_table(
        rows,
        canonical_keys.where(
            "repeated", rows=canonical_keys.metrics["repeated"]
        ).select("key"),
        ["key"],
        "semi",
    )
    return unwrap_rows(
        unique_rows.unionByName(
            aggregate(
                duplicate_rows, ["key"], "min_by(row, xxhash64(to_json(row))) AS row"
            )
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash as the bitwise majority of the XXH64 hashes of all word shingles, including duplicates.

    A-Z are lowercased. A text with fewer than `shingle_words` words is a single shingle. Tied bits are 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    digests = map(xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digest_batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def build_fingerprint_links(distinct_fingerprints: Sized, max_distance: int) -> Sized:
    """Build links (src, dst) with the same connected components as all fingerprint pairs within `max_distance`."""
    workspace = distinct_fingerprints.workspace
    hasher = GolayHasher(
        max_distance,
        choose_exact_block_count(
            distinct_fingerprints.rows, max_distance, TARGET_BUCKET_SIZE
        ),
    )
    fingerprints = distinct_fingerprints.df.select("fingerprint")
    bucketed = workspace.save(
        fingerprints.mapInArrow(
            partial(_generate_bucket_keys, hasher), "bucket bigint, fingerprint bigint"
        )
    )
    slice_counts = bucketed.aggregate(
        ["bucket"], f"ceil(count(1) / {SLICE_SIZE}) AS slices"
    )
    sliced = lookup(
        bucketed, slice_counts.where("slices > 1").save(), ["bucket"], "left"
    ).df.selectExpr(
        "bucket",
        "fingerprint",
        "pmod(xxhash64(fingerprint), coalesce(slices, 1)) AS own",
        "explode(sequence(0, coalesce(slices, 1) - 1)) AS other",
    )
    cells = sliced.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
        "fingerprint",
    )
    members = aggregate(
        cells.repartition("cell"), ["cell"], "collect_list(fingerprint) AS members"
    )
    candidate_groups = members.where("size(members) > 1").select("members")
    links = workspace.save(
        candidate_groups.mapInArrow(
            partial(_verify_candidates, max_distance), LINK_SCHEMA
        )
        .where("src <> dst")
        .distinct()
    )
    workspace.discard(bucketed)
    return links


def _assign_components(
    workspace: Workspace, docs: DataFrame, shingle_words: int, max_distance: int
) -> Sized:
    """Return each row's `key` and `fingerprint` with the `root` and `component_id` of its connected component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_col = map_text(
        "text", partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    doc_fingerprints = workspace.save(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = doc_fingerprints.aggregate(
        ["fingerprint"], "min(key.doc_id) AS first_id"
    ).save()
    # xxhash64 is one-to-one on 64-bit values, so each fingerprint gets a unique node id.
    links = build_fingerprint_links(distinct_fingerprints, max_distance).select(
        "xxhash64(src) AS src", "xxhash64(dst) AS dst"
    )
    with_roots = lookup(
        distinct_fingerprints.select("*", "xxhash64(fingerprint) AS node"),
        find_cluster_roots(links),
        ["node"],
    ).save()
    component_ids = with_roots.aggregate(["root"], "min(first_id) AS component_id")
    linked = lookup(with_roots, component_ids, ["root"]).select(
        "fingerprint", "root", "component_id"
    )
    components = lookup(distinct_fingerprints, linked, ["fingerprint"], "left").select(
        "fingerprint",
        "coalesce(root, xxhash64(fingerprint)) AS root",
        "coalesce(component_id, first_id) AS component_id",
    )
    return lookup(doc_fingerprints, components.save(), ["fingerprint"])


def _generate_bucket_keys(
    hasher: GolayHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, fingerprints in hasher.keys(batch["fingerprint"].to_numpy()):
            yield pa.record_batch([keys, fingerprints], names=["bucket", "fingerprint"])


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_pairs, pending_count = [], 0
    for batch in batches:
        for row_slice in slice_by_cost(
            batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
        ):
            for pairs in _find_close_pairs(batch["members"][row_slice], max_distance):
                pending_pairs.append(pairs)
                pending_count += len(pairs[0])
                if pending_count > LINKS_PER_TASK:
                    yield build_star_batch(pending_pairs)
                    pending_pairs, pending_count = [], 0
    yield build_star_batch(pending_pairs)


def _find_close_pairs(
    cells: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within `max_distance` in each cell, comparing members at increasing index offsets."""
    members = cells.flatten().to_numpy()
    sizes = cells.value_lengths().to_numpy()
    left = np.arange(len(members))
    ends = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max(initial=0)):
        in_bounds = left + offset < ends
        left, ends = left[in_bounds], ends[in_bounds]
        match_indices = left[
            np.bitwise_count((members[left] ^ members[left + offset]).view(np.uint64))
            <= max_distance
        ]
        if len(match_indices):
            yield members[match_indices], members[match_indices + offset]
