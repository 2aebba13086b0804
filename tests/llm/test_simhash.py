"""Tests for SimHash fingerprints, Golay keys and connected components against brute-force references."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reachweave.llm import clusters, simhash
from reachweave.llm.clusters import find_cluster_roots
from reachweave.llm.golay import GolayHasher, choose_exact_block_count, compute_syndrome
from reachweave.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_links,
    find_near_duplicate_groups,
)
from tests.graphs import chain, collect_rows, materialize_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_clashing_columns, words


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flipped(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def reference_connected_components(links):
    components = {}
    for link in links:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in link), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a <= b and ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_codewords_form_the_perfect_golay_code():
    messages = np.arange(4096) << 11
    codewords = messages | compute_syndrome(messages)
    expected_weights = {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }
    assert Counter(np.bitwise_count(codewords).tolist()) == expected_weights
    segments = np.random.default_rng(0).integers(0, 1 << 23, 50_000)
    assert (
        np.bitwise_count(segments ^ codewords[GolayHasher(4).decode(segments)]).max()
        == 3
    )


def test_segments_one_bit_apart_always_share_a_key():
    # The Golay code is linear, so these segments cover every error pattern.
    hasher = GolayHasher(4)
    segments = np.arange(2048) ^ 0x5A5800
    keys = hasher.segment_keys(segments)[:, :, None]
    for mask in [0, *(1 << bit for bit in range(23))]:
        assert (
            ((keys == hasher.segment_keys(segments ^ mask)[:, None]) & (keys >= 0))
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "distance, exact_blocks", [(0, 0), (4, 0), (5, 0), (4, 1), (4, 2)]
)
def test_near_duplicates_share_a_key_and_unrelated_fingerprints_rarely_collide(
    distance, exact_blocks
):
    rng = Random(10)
    fingerprints = [to_signed_int64(rng.getrandbits(64)) for _ in range(1500)]
    neighbors = [flipped(rng, value, distance) for value in fingerprints]
    keys_by_fingerprint = defaultdict(set)
    for keys, key_fingerprints in GolayHasher(distance, exact_blocks).keys(
        np.array(fingerprints + neighbors)
    ):
        for key, fingerprint in zip(keys.tolist(), key_fingerprints.tolist()):
            keys_by_fingerprint[fingerprint].add(key)
    assert all(
        keys_by_fingerprint[a] & keys_by_fingerprint[b]
        for a, b in zip(fingerprints, neighbors)
    )
    assert (
        sum(
            bool(keys_by_fingerprint[a] & keys_by_fingerprint[b])
            for a, b in zip(fingerprints, fingerprints[1:])
        )
        <= 5
    )


def test_exact_block_count_increases_with_corpus_size():
    assert [
        choose_exact_block_count(10**power, 4, 512) for power in (0, 7, 9, 11)
    ] == [0, 0, 1, 2]


def test_sliced_buckets_yield_same_components_as_all_pairs_comparison(
    workspace, monkeypatch
):
    monkeypatch.setattr(simhash, "SLICE_SIZE", 40)
    rng = Random(11)
    fingerprints = {
        flipped(rng, centre, rng.randint(1, 6))
        for centre in (0, -1, 12345 << 40)
        for _ in range(400)
    }
    links = collect_rows(
        build_fingerprint_links(
            materialize_rows(
                workspace, [(value,) for value in fingerprints], "fingerprint bigint"
            ),
            4,
        )
    )
    reference_links = [
        (a, b) for a, b in find_near_duplicate_pairs(fingerprints) if a != b
    ]
    assert reference_connected_components(links) == reference_connected_components(
        reference_links
    )
    assert len(links) < len(reference_links) / 3


def test_multilevel_connected_components_match_reference(at_both_scales, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 100)
    edges = (
        chain(1, 600) + [(1000, leaf) for leaf in range(1001, 1400)] + [(2000, 2001)]
    )
    links = [
        tuple(to_signed_int64(xxh64_intdigest(str(node))) for node in edge)
        for edge in edges
    ]

    def check(workspace):
        roots = find_cluster_roots(
            materialize_rows(workspace, links, "src bigint, dst bigint")
        )
        assert collect_rows(roots) == Counter(
            reference_connected_components(links).items()
        )

    at_both_scales(check)


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(
    at_both_scales,
):
    rng, rows = Random(12), list(EDGE_CASE_DOCUMENTS)
    for _ in range(8):
        text = words(rng, 400)
        for _ in range(15):
            text[rng.randrange(400)] = rng.choice(["Edit", "edit"])
            rows.append((rng.randrange(10**9), " ".join(text)))
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_connected_components(
        find_near_duplicate_pairs({value for _, value in fingerprints})
    )
    group_ids = {
        root: min(
            (n for n, value in fingerprints if roots[value] == root and n), default=None
        )
        for root in roots.values()
    }
    assert 8 < len(group_ids) < 50

    def check_groups(workspace):
        groups = find_near_duplicate_groups(
            workspace,
            with_clashing_columns(table(workspace.spark, rows), "fingerprint"),
        )
        assert collect_rows(groups) == Counter(
            (doc_id, value, group_ids[roots[value]]) for doc_id, value in fingerprints
        )

    def check_dedup(workspace):
        docs = with_clashing_columns(table(workspace.spark, rows), "root")
        deduped = drop_near_duplicates(workspace, docs)
        assert deduped.columns == docs.columns and collect_rows(
            deduped, "doc_id"
        ) == Counter((doc_id,) for doc_id in group_ids.values())

    at_both_scales(check_groups, check_dedup)


def test_handles_empty_input_and_rejects_excessive_max_distance(spark, workspace):
    assert not collect_rows(drop_near_duplicates(workspace, table(spark, [])))
    with pytest.raises(ValueError, match="max_distance"):
        GolayHasher(6)
