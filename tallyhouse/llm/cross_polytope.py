"""Find near-duplicate embeddings with multi-probe cross-polytope LSH (Andoni et al., 2015).

Each hash rotates a vector, using three rounds of random sign flips and a fast Hadamard transform,
and returns the closest signed axis. Several hashes are concatenated into a table's bucket key. A
vector is indexed in one bucket per table and also probes the next-closest buckets. Every candidate
pair is verified by cosine similarity, so false negatives are possible but false positives are not.

Two measures keep the number of unrelated candidates per vector roughly constant. Keys get longer
as a label's vector count grows, and vectors are centred towards their label's mean, since
embeddings tend to share a direction. Both reduce recall, which additional tables compensate for.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import Batches, apply_kernel
from tallyhouse.llm.tiles import Tiles, assign_tiles, map_tiles, min_per_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.pieces import find_connected_components
from tallyhouse.session import materialise

_ROTATION_ROUNDS = 3
# Pad shorter vectors to this length, as too few dimensions would produce a few oversized buckets.
_MIN_DIMENSIONS = 64
_COMPONENTS_PER_BATCH = 1 << 16
# Each additional hash reduces the unrelated vectors in a bucket by at least this factor.
_THINNING = 32
# Minimum distance from the centre to any unit vector, which bounds their angles after centring.
_MIN_RADIUS = 0.6
_TRIAL_PAIRS = 2000
_GROUP_KEY = ["label", "length"]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and LSH index parameters.

    ``tables`` and ``hashes`` are minimums, and are increased automatically to suit the data.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        tables: Number of hash tables. More tables improve recall.
        hashes: Hashes per table. More hashes leave fewer unrelated vectors in a bucket.
        probes: Buckets probed per vector and table, including the vector's own.
        rows: Maximum vectors per label that ``hashes`` is sized for. Larger labels add hashes.
        recall: Target recall for pairs at exactly ``min_cosine`` under worst-case centring. Tables
            are added until it is reached. More similar pairs have higher recall.
        tile_side: Oversized buckets are split into tiles of about this many rows per side.
    """

    min_cosine: float = 0.98
    tables: int = 8
    hashes: int = 3
    probes: int = 4
    rows: int = 1 << 14
    recall: float = 0.99
    tile_side: int = 256
    seed: int = 0


def find_similar_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link each ``embedding`` to its near-duplicates with the same ``label`` and length.

    Returns one row per ``vec_id``: ``n_links`` is the number of direct neighbours, ``component_id``
    is the smallest id in the connected component, and the vector with that id is marked ``kept``.
    A vector has no links if its id or label is null, or if it is null, empty, all zeros, or has a
    null or non-finite element. For duplicate ids, the greatest row by label and embedding is used.
    Other columns are ignored, and empty input returns no rows.

    Identical vectors are deduplicated by a 128-bit hash before the search. Counting links within a
    group of distinct near-duplicates is quadratic in the group size, but the work is distributed
    across tasks and does not shuffle the pairs.
    """
    digest = F.struct(*(F.xxhash64(F.lit(seed), "content") for seed in (0, 1)))
    vectors_by_id = materialise(
        vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.struct("label", "embedding")).alias("content"))
        .withColumn("digest", F.when(_is_comparable(), digest))
    )
    canonical_aggs = F.min("vec_id").alias("node"), F.min_by("content", "vec_id").alias(
        "content"
    )
    distinct = (
        vectors_by_id.dropna(subset="digest")
        .groupBy("digest")
        .agg(*canonical_aggs, F.count("*").alias("copies"))
    )
    indexed, search = build_index(
        distinct.select("digest", "node", "copies", "content.*"), search
    )
    nodes = indexed.select("digest", "node", "copies")
    tile_links = _find_links(indexed, search)
    edges = tile_links.filter(F.col("node") != F.col("root")).select("node", "root")
    components = min_per_component(edges, nodes, F.col("node").alias("id"))
    neighbour_counts = tile_links.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    node_results = nodes.join(neighbour_counts, "node", "left").join(
        components, "node", "left"
    )

    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "partners", F.lit(0)
    )
    component_id = F.coalesce("smallest", "node", "vec_id")
    return lookup(
        vectors_by_id.drop("content"), materialise(node_results), "digest", "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def build_index(
    vectors: DataFrame, search: SearchConfig
) -> tuple[DataFrame, SearchConfig]:
    """Add LSH ``keys`` for each comparable ``embedding``; return the result and tuned config."""
    unit = apply_kernel(
        _normalize_embeddings, F.col("embedding"), "array<float>", _COMPONENTS_PER_BATCH
    )
    unit_vectors = materialise(
        vectors.withColumns({"length": F.size("embedding"), "unit": unit})
    )
    centres = materialise(_compute_centres(unit_vectors))
    max_group_size, radius = centres.agg(F.max("size"), F.min("radius")).first()
    search = (
        _tune_search_config(search, max_group_size, radius)
        if max_group_size
        else search
    )
    centred = F.zip_with("unit", "centre", lambda x, centre: x - centre)
    keys = apply_kernel(
        partial(_probe_key_lists, search),
        centred,
        "array<bigint>",
        _COMPONENTS_PER_BATCH,
    )
    with_centres = lookup(
        unit_vectors, centres.select(*_GROUP_KEY, "centre"), _GROUP_KEY
    )
    return (
        materialise(with_centres.select(*vectors.columns, keys.alias("keys"))),
        search,
    )


def compute_probe_keys(vectors: np.ndarray, search: SearchConfig) -> np.ndarray:
    """Return bucket keys indexed by (vector, table, probe). Probe 0 is the vector's own bucket.

    The cost of substituting another axis in a hash is the squared gap between their absolute
    coordinates. The lowest-cost combinations are probed.
    """
    num_vectors, dim = vectors.shape
    padded_dim = max(_MIN_DIMENSIONS, 1 << (dim - 1).bit_length())
    padded = np.zeros((padded_dim, num_vectors), np.float32)
    padded[:dim] = _rescale_vectors(vectors).T
    shape = (search.tables, search.hashes, _ROTATION_ROUNDS, padded_dim, 1)
    all_signs = np.random.default_rng(search.seed).choice(np.float32([-1, 1]), shape)
    table_keys = []
    for table_signs in all_signs:
        keys = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for hash_signs in table_signs:
            rotated = padded
            for signs in hash_signs:
                rotated = hadamard_transform(rotated * signs)
            vertices, gaps = _closest_vertices(rotated.T.copy(), search.probes)
            keys = (keys[:, :, None] * 2 * padded_dim + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : search.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        table_keys.append(keys)
    return np.stack(table_keys, axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform, in place, to columns of length 2**k."""
    num_blocks = len(columns) // 2
    while num_blocks:
        first, second = columns.reshape(num_blocks, 2, -1).swapaxes(0, 1)
        difference = first - second
        first += second
        second[:] = difference
        num_blocks //= 2
    return columns


def _is_comparable() -> Column:
    embedding = F.col("content.embedding")
    return (
        F.col("vec_id").isNotNull()
        & F.col("content.label").isNotNull()
        & F.forall(embedding, lambda x: F.abs(x) < float("inf"))
        & F.exists(embedding, lambda x: x != 0)
    )


def _compute_centres(unit_vectors: DataFrame) -> DataFrame:
    """Compute the ``size``, ``centre`` and ``radius`` of each (label, length) group.

    The radius is the distance from the centre to the nearest vector. The centre is shifted from the
    origin towards the mean, but stays at least ``_MIN_RADIUS`` from every vector. Otherwise a group
    of near-duplicates would point in all directions after centring.
    """
    by_dimension = unit_vectors.select(*_GROUP_KEY, F.posexplode("unit")).groupBy(
        *_GROUP_KEY, "pos"
    )
    means = materialise(
        by_dimension.agg(F.avg("col").alias("col"), F.count("*").alias("size"))
        .groupBy(*_GROUP_KEY, "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "col")))["col"].alias("mean"),
            F.greatest(F.sqrt(F.sum(F.col("col") ** 2)), F.lit(1e-9)).alias("norm"),
        )
    )
    dot_product = F.expr(
        "aggregate(zip_with(unit, mean, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    grouped = lookup(
        unit_vectors.select(*_GROUP_KEY, "unit"), means, _GROUP_KEY
    ).groupBy(*_GROUP_KEY)
    max_projections = grouped.agg(F.max(dot_product / F.col("norm")).alias("reach"))
    max_projection = F.col("reach")
    shift = F.col("way")
    # If no vector is near the line, the square root is NaN, which Spark orders above all numbers.
    max_shift = max_projection - F.sqrt(max_projection**2 - 1 + _MIN_RADIUS**2)
    with_shift = means.join(max_projections, _GROUP_KEY).withColumn(
        "way", F.least("norm", max_shift)
    )
    centre = F.transform("mean", lambda x: x * shift / F.col("norm")).alias("centre")
    radius = F.sqrt(1 - 2 * shift * max_projection + shift**2).alias("radius")
    return with_shift.select(*_GROUP_KEY, "size", centre, radius)


def _tune_search_config(
    search: SearchConfig, max_group_size: int, radius: float
) -> SearchConfig:
    """Size ``hashes`` for the largest group and ``tables`` from a Monte Carlo recall estimate."""
    hashes = search.hashes + max(
        math.ceil(math.log(max_group_size / search.rows, _THINNING)), 0
    )
    cosine = max(1 - (1 - search.min_cosine) / radius**2, 0)
    bases, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(_TRIAL_PAIRS, _MIN_DIMENSIONS, 2))
    )
    first = bases[:, :, 0]
    second = bases @ [cosine, math.sqrt(max(1 - cosine**2, 0))]
    trial_config = replace(search, tables=1, hashes=hashes)
    collisions = (
        compute_probe_keys(first, trial_config)
        == compute_probe_keys(second, trial_config)[:, :, :1]
    ).sum()
    tables = math.log(1 - search.recall) / math.log(
        1 - (collisions + 1) / (_TRIAL_PAIRS + 2)
    )
    return replace(search, hashes=hashes, tables=max(search.tables, math.ceil(tables)))


def _normalize_embeddings(embeddings: pa.Array) -> pa.Array:
    values, offsets = Ragged.from_arrow(embeddings)
    norms = np.hypot.reduceat(np.abs(values, dtype=np.float64), offsets[:-1])
    return Ragged(
        (values / np.repeat(norms, np.diff(offsets))).astype("f4"), offsets
    ).to_lists()


def _find_links(indexed: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each linked node's neighbour count (``partners``) and component ``root`` per tile."""
    probe_index = F.col("place") % search.probes
    bucket = F.xxhash64(
        "label", F.size("embedding"), F.col("place") - probe_index, "key"
    )
    probes = indexed.select("*", F.posexplode("keys").alias("place", "key")).select(
        "node",
        bucket.alias("bucket"),
        F.floor(F.col("place") / search.probes).alias("table"),
        (probe_index == 0).alias("resides"),
    )
    # Most probes have no candidates, so drop those before joining the vectors.
    tiled = assign_tiles(probes, search.tile_side, drop_idle=True).join(
        indexed.drop("digest"), "node"
    )
    schema = "node bigint, root bigint, partners bigint"
    return materialise(map_tiles(tiled, partial(_verify_candidates, search), schema))


def _probe_key_lists(search: SearchConfig, embeddings: pa.Array) -> pa.Array:
    vectors = Ragged.from_arrow(embeddings)
    keys = np.empty((len(embeddings), search.tables, search.probes), np.int64)
    for length in np.unique(vectors.lengths).tolist():
        mask = vectors.lengths == length
        keys[mask] = compute_probe_keys(
            vectors.take(mask).values.reshape(-1, length), search
        )
    return Ragged(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size).to_lists()


def _closest_vertices(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's closest signed axes and their gaps to its largest absolute coordinate."""
    magnitudes = np.abs(rotated)
    rows = np.arange(len(rotated))
    axes = np.empty((len(rotated), count), np.int64)
    for rank in range(count):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, axes[:, rank]] = -1
    top_coords = np.take_along_axis(rotated, axes, 1)
    return 2 * axes + (top_coords < 0), np.abs(top_coords[:, :1]) - np.abs(top_coords)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two so squaring does not overflow or underflow. Preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _verify_candidates(search: SearchConfig, tiles: Tiles) -> Batches:
    """Verify candidate pairs by cosine similarity and yield neighbour counts and component roots.

    Each link is counted once, in the first table where the smaller id probes the larger id's bucket.
    """
    nodes, copies, tables, is_query, is_indexed = map(
        tiles.column, ["node", "copies", "table", "seeks", "resides"]
    )
    labels = tiles.rows["label"].dictionary_encode().indices.to_numpy()
    embeddings = Ragged.from_arrow(tiles.rows["embedding"])
    keys = Ragged.from_arrow(tiles.rows["keys"]).values.reshape(
        len(nodes), search.tables, -1
    )
    lengths = embeddings.lengths
    # Bucket hash collisions can occasionally mix labels or lengths within a tile.
    group_ids = labels * (lengths.max() + 1) + lengths
    roots = np.arange(len(nodes))
    neighbour_counts = np.zeros(len(nodes), np.int64)
    for start, stop in pairwise(tiles.offsets.tolist()):
        tile = slice(start, stop)
        left = np.flatnonzero(is_query[tile])
        right = np.flatnonzero(is_indexed[tile])
        is_candidate = nodes[tile][left, None] < nodes[tile][right]
        is_candidate &= group_ids[tile][left, None] == group_ids[tile][right]
        for earlier_keys in keys[tile, : tables[start]].swapaxes(0, 1):
            is_candidate &= (
                earlier_keys[left].T[:, :, None] != earlier_keys[right, 0]
            ).all(axis=0)
        if not is_candidate.any():
            continue
        value_mask = np.arange(lengths[tile].max()) < lengths[tile, None]
        vectors = np.zeros(value_mask.shape)
        vectors[value_mask] = embeddings.values[
            embeddings.offsets[start] : embeddings.offsets[stop]
        ]
        vectors = _rescale_vectors(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_linked = is_candidate & (cosines >= search.min_cosine)
        neighbour_counts[start + left] += is_linked @ copies[start + right]
        neighbour_counts[start + right] += copies[start + left] @ is_linked
        sources, targets = np.nonzero(is_linked)
        roots[tile] = start + find_connected_components(
            left[sources], right[targets], stop - start
        )
    has_links = neighbour_counts > 0
    yield pa.record_batch(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "partners": neighbour_counts[has_links],
        }
    )
