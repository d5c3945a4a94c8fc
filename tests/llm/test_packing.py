import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyhouse.llm import packing, queries
from tallyhouse.llm.blobs import pack, unpack
from tallyhouse.llm.genetic import Island
from tallyhouse.llm.tokenising import WORD_VOCABULARY, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ask,
    make_df,
    reference_token_ids,
    add_conflicting_columns,
)
from tests.support.datasets import assert_same_rows


def reference_chunks(rows, capacity):
    path = tokenizer_file(WORD_VOCABULARY)
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(path, [text for _, text in rows])
    ):
        for piece, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_ids = [*ids, 1][start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), np.array(
                piece_ids, "<u4"
            ).tobytes()


def count_sequences(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [0, *accumulate(lengths)] == [*offsets, sum(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def make_triplet_lengths(num_bins):
    """Return lengths that exactly fill ``num_bins`` bins of size 1000, an optimum best fit misses."""
    rng = random.Random(5)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(num_bins)]
    return [length for a, b in pairs for length in (a, b, 1000 - a - b)]


def test_packs_documents_into_minimum_number_of_sequences(spark, small_dir):
    rows = queries.packed_sequences(spark, small_dir).collect()
    pieces = reference_chunks(
        ask(small_dir, "SELECT doc_id, text FROM documents"), 4096
    )
    assert_same_rows(
        (row[:5] for row in rows), [(*x[:4], zlib.crc32(x[4])) for x in pieces]
    )
    assert count_sequences(rows, 4096) == -(-sum(row.length for row in rows) // 4096)


def test_edge_case_rows_are_split_independently(odd):
    pieces = packing.split_into_pieces(odd, tokenizer_file(WORD_VOCABULARY), 4096, 1)
    assert_same_rows(pieces.collect(), reference_chunks(EDGE_CASE_ROWS, 4096))


def test_crossover_assigns_each_item_once_and_respects_capacity():
    lengths = np.array(make_triplet_lengths(30))
    island = Island(lengths, 1000, [1])
    receiver, *_, donor = island.found(3)
    for _ in range(50):
        child = island.cross(receiver, donor)
        assert child.min() == 0 and np.bincount(child, lengths).max() <= 1000
        bins = [{tuple(np.flatnonzero(x == n)) for n in set(x)} for x in (child, donor)]
        assert bins[0] & bins[1]
        receiver = island.mutate(child)


def test_island_model_beats_best_fit_and_is_independent_of_partitioning(spread):
    lengths = make_triplet_lengths(40)
    pieces = make_df(spread, list(enumerate(lengths)), "doc_id int, length int")
    config = packing.EvolutionConfig(pool_size=60, islands=2, epochs=2, generations=100)
    placements = packing.pack_pieces(pieces, 1000, config).collect()
    (best_fit,) = Island(np.array(lengths), 1000, [0]).found(1)
    assert (
        len(placements) == 120
        and count_sequences(placements, 1000) < best_fit.max() + 1
    )
    assert_same_rows(
        packing.pack_pieces(pieces.repartition(5), 1000, config).collect(), placements
    )


def test_packs_duplicates_and_leaves_invalid_lengths_unassigned(spread):
    rows = [(None, 6)] * 7 + [(1, 10), (2, 11), (3, 0), (4, None)]
    pieces = add_conflicting_columns(make_df(spread, rows, "doc_id int, length int"))
    placements = packing.pack_pieces(
        pieces, 10, packing.EvolutionConfig(pool_size=1, epochs=1)
    ).collect()
    assert_same_rows((row[:2] for row in placements), rows)
    assert {row.doc_id for row in placements if row.sequence_id is None} == {2, 3, 4}
    assert (
        count_sequences([row for row in placements if row.sequence_id is not None], 10)
        == 8
    )
    assert {(row.item, row["_part"], row["a.b"]) for row in placements} == {
        ("other",) * 3
    }


def test_sequences_are_assembled_in_offset_order(spark):
    schema = "doc_id int, piece int, ids binary, sequence_id int, offset int"
    df = make_df(
        spark,
        [(1, 0, b"tail", 7, 1), (2, 0, b"head", 7, 0), (2, 1, b"lone", 8, 0)],
        schema,
    )
    assert sorted(packing.assemble_sequences(df, df).collect()) == [
        (7, b"headtail"),
        (8, b"lone"),
    ]


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count, memoising (bins used, last bin fill) for each item subset."""

    @cache
    def solve(items):
        candidates = [(1, 0)] * (not items)
        for item in items:
            bins, fill = solve(items - {item})
            fits = fill + lengths[item] <= capacity
            candidates.append(
                (bins, fill + lengths[item]) if fits else (bins + 1, lengths[item])
            )
        return min(candidates)

    return solve(frozenset(range(len(lengths))))[0]


def test_evolution_is_near_optimal_and_beats_best_fit():
    rng = np.random.default_rng(1)
    best_fit_excess_bins = 0
    excess_bins = 0
    for _ in range(60):
        lengths = rng.integers(20, 50, 9)
        island = Island(lengths, 100, [0])
        optimal_bins = optimal_bin_count(lengths, 100)
        initial_population = island.found(5)
        bins = island.evolve(initial_population, 5, 150)[0].max() + 1
        assert optimal_bins <= bins <= initial_population[0].max() + 1
        best_fit_excess_bins += initial_population[0].max() + 1 - optimal_bins
        excess_bins += bins - optimal_bins
    assert excess_bins <= 1 and best_fit_excess_bins == 7


def test_elite_migrant_joins_population_and_propagates_around_ring():
    lengths = np.array(make_triplet_lengths(20))
    optimal = np.arange(60) // 3
    population = pack(lengths, *Island(lengths, 1000, [0]).found(5))
    epoch_fn = packing._make_epoch_fn(1, 1000, packing.EvolutionConfig(generations=0))

    def run_epoch(*migrants):
        rows = [
            (0, 2, False, population),
            *((0, 2, True, pack(lengths, x)) for x in migrants),
        ]
        result = epoch_fn(
            (pa.scalar(0), pa.scalar(2)), packing._build_island_table(rows)
        ).to_pylist()
        return [
            (x["island"], x["is_migrant"], unpack(x["data"])[1].max() == 19)
            for x in result
        ]

    assert run_epoch() == [(2, False, False), (0, True, False)]
    assert run_epoch(optimal) == [(2, False, True), (0, True, True)]
