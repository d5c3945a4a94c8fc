"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, each keying a hash table (Norouzi, Punjani and Fleet, 2012).
Two fingerprints that differ in few bits must be nearly identical in at least one segment. Each
fingerprint therefore probes a small Hamming ball around each of its segments, and candidates are
verified by full Hamming distance. The search is exact: no pair within the threshold is missed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import filter_kept_documents, text_digest, text_or_empty
from tallyhouse.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    concat_ranges,
    row_sums,
)
from tallyhouse.llm.tasks import Batches, apply_kernel
from tallyhouse.llm.tiles import Tiles, assign_tiles, map_tiles, min_per_component
from tallyhouse.llm.words import split_lowercase_words
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.pieces import find_connected_components
from tallyhouse.session import materialise, get_shuffle_partitions

_SEED = 42
_PAIRS_AT_ONCE = 1 << 20
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        segments: Number of hash tables; by default, chosen to minimise cost for the corpus.
        tile_side: Approximate number of rows per side of the tiles that large buckets are split into.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int | None = None
    tile_side: int = 512


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column computed from the full ``text``.

    Text is split on ASCII whitespace and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. A text shorter than a shingle
    counts as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    return docs.withColumn(
        "fingerprint", apply_kernel(kernel, text_or_empty(), "bigint", 1 << 20)
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicates into connected components and mark the smallest ID in each as kept.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and
    ``text_sha256``. Texts with no words are matched like any other. Duplicate rows get the same
    result, and a null ID is kept only if all IDs in its component are null. Texts are hashed without
    chunking, regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = with_fingerprints(docs, config.shingle_words)
    node = F.col("fingerprint").alias("node")
    digest = text_digest().alias("text_sha256")
    documents = materialise(fingerprinted.select("doc_id", node, digest))
    nodes = materialise(
        documents.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    min_ids = min_per_component(
        find_spanning_edges(nodes.select("node"), config), nodes, "first_id"
    )
    labelled_nodes = nodes.join(min_ids, "node", "left")
    components = labelled_nodes.select(
        "node", F.coalesce("smallest", "first_id").alias("component_id")
    )
    return lookup(documents, components, "node", made_of=[nodes, min_ids]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def find_spanning_edges(
    nodes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges spanning each near-duplicate component of distinct fingerprints (``node``)."""
    max_distance = config.max_distance
    num_segments = config.segments or choose_segment_count(nodes.count(), max_distance)
    probes = [
        (
            table,
            shift,
            (1 << width) - 1 if width < 64 else -1,
            sum(1 << bit for bit in bits),
        )
        for table, (shift, width, radius) in enumerate(
            segments(num_segments, max_distance)
        )
        for num_flips in range(radius + 1)
        for bits in combinations(range(width), num_flips)
    ]
    tables, shifts, masks, flip_masks = (
        F.lit(np.array(x))[F.col("probe")] for x in zip(*probes)
    )
    shifted = F.call_function("shiftrightunsigned", F.col("node"), shifts.cast("int"))
    segment_key = shifted.bitwiseAND(masks)
    probe_key = segment_key.bitwiseXOR(flip_masks)
    # Hamming distance is symmetric, so only the larger key needs to probe the smaller one.
    probe_rows = (
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node")
        .withColumn("probe", F.explode(F.sequence(F.lit(0), F.lit(len(probes) - 1))))
        .filter(probe_key <= segment_key)
        .select(
            "node",
            F.xxhash64(tables, probe_key).alias("bucket"),
            (flip_masks == 0).alias("resides"),
        )
    )
    tiled = assign_tiles(probe_rows, config.tile_side)
    return materialise(
        map_tiles(
            tiled, partial(_verify_candidates, max_distance), "node bigint, root bigint"
        )
    )


def segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits so that any pair within ``max_distance`` is within some segment's radius."""
    if not min(2, max_distance + 1) <= num_segments <= max_distance + 1:
        raise ValueError(
            f"{num_segments} segments do not suit a distance of {max_distance}"
        )
    widths = [(64 + num_segments - 1 - i) // num_segments for i in range(num_segments)]
    radii = [
        (max_distance + num_segments - i) // num_segments - 1
        for i in range(num_segments)
    ]
    return [*map(Segment, lengths_to_offsets(widths).tolist(), widths, radii)]


def choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the segment count with the lowest estimated probe and verification cost."""

    def estimate_cost(num_segments: int) -> float:
        return sum(
            comb(width, num_flips) * (_PROBE_COST + num_fingerprints / 2**width)
            for _, width, radius in segments(num_segments, max_distance)
            for num_flips in range(radius + 1)
        )

    # Beyond this range all radii are already 0 or 1, and more segments only make buckets larger.
    return min(
        range(2, max_distance // 2 + 2), key=estimate_cost, default=max_distance + 1
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    data, words = split_lowercase_words(texts)
    padded_lengths = words.ends - words.starts + 1
    word_starts = lengths_to_offsets(padded_lengths)
    normalised = data.take(concat_ranges(words.starts, padded_lengths), mode="clip")
    normalised[word_starts[1:] - 1] = ord(" ")

    word_counts = np.diff(words.offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - shingle_sizes + (shingle_sizes > 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1
    buffer = normalised.tobytes()
    hashes = [
        xxh64_intdigest(buffer[a:b], _SEED)
        for a, b in zip(starts.tolist(), ends.tolist())
    ]

    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    majority = (
        row_sums(bits, lengths_to_offsets(shingle_counts), np.int32)
        > shingle_counts[:, None] // 2
    )
    return pa.array(np.packbits(majority).view(np.int64))


def _verify_candidates(max_distance: int, tiles: Tiles) -> Batches:
    """Verify candidate pairs and link each fingerprint to its component's first node in the tile."""
    nodes = tiles.column("node")
    query_rows, indexed_rows = (
        np.flatnonzero(tiles.column(role)) for role in ("seeks", "resides")
    )
    indexed_offsets = np.searchsorted(indexed_rows, tiles.offsets)
    tile_ids = offsets_to_row_indices(tiles.offsets)[query_rows]
    starts = indexed_offsets[tile_ids]
    counts = np.diff(indexed_offsets)[tile_ids]
    roots = np.arange(len(nodes))
    for batch in batch_slices(counts, _PAIRS_AT_ONCE):
        left = np.repeat(query_rows[batch], counts[batch])
        right = indexed_rows[concat_ranges(starts[batch], counts[batch])]
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        roots = find_connected_components(
            roots[left[is_match]], roots[right[is_match]], len(nodes)
        )[roots]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
