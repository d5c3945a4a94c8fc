import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tests.llm.support import EDGE_CASE_ROWS, ask, make_df
from tests.support import brute_force
from tests.support.datasets import assert_same_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_fingerprints(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    return brute_force.groups(set(fingerprints), edges)


def expected_dedup_rows(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = group_fingerprints(fingerprints)
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, x in zip(rows, fingerprints)
            if x in components[fp] and row[0] is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def test_components_match_brute_force(spark, usual_dir):
    expected = expected_dedup_rows(ask(usual_dir, "SELECT doc_id, text FROM documents"))
    rows = queries.near_copies(spark, usual_dir).collect()
    assert_same_rows(
        rows,
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )
    assert len({row.component_id for row in rows}) < len(
        {row.fingerprint for row in rows}
    )


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_segmenting_and_tiling_preserve_connected_components(spread, segments):
    rng = random.Random(segments)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_values = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_bits(base_values[0], 7, range(0, 64, 3)) for _ in range(200)]
    neighbours = [flip_bits(value, 4 + i % 2) for i, value in enumerate(base_values)]
    fingerprints = {
        value - 2**63 for value in [*base_values, *dense_cluster, *neighbours]
    }
    nodes = make_df(spread, [(value,) for value in fingerprints], "node bigint")
    edges = simhash.find_spanning_edges(
        nodes, simhash.SimHashConfig(segments=segments, tile_side=4)
    )
    assert brute_force.groups(fingerprints, edges.collect()) == group_fingerprints(
        fingerprints
    )


def test_larger_corpus_uses_longer_segments():
    assert [simhash.choose_segment_count(10**n, 4) for n in (3, 7, 11)] == [3, 3, 2]
    for distance in range(8):
        segments = simhash.segments(
            simhash.choose_segment_count(10**6, distance), distance
        )
        assert sum(segment.width for segment in segments) == 64
        assert sum(segment.radius + 1 for segment in segments) == distance + 1


def test_dedup_keeps_one_edge_case_row_per_component_and_preserves_columns(odd):
    fingerprinted_rows = simhash.with_fingerprints(odd).collect()
    assert all(
        row.fingerprint % 2**64 == fingerprint(row.text) for row in fingerprinted_rows
    )
    deduped_df = simhash.drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    expected = {
        row
        for row, dedup_row in zip(EDGE_CASE_ROWS, expected_dedup_rows(EDGE_CASE_ROWS))
        if row[0] == dedup_row[2]
    }
    assert_same_rows((row[:2] for row in deduped_df.collect()), expected)
