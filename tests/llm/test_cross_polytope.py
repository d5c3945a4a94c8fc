from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import cross_polytope, queries
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.cross_polytope import SearchConfig
from tests.llm.support import make_df, add_conflicting_columns, write_tables
from tests.support import brute_force
from tests.support.datasets import assert_same_rows


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_rows():
    """Return a large cluster, pairs and singletons, with cosines above and below the threshold."""
    rng = np.random.default_rng(2)
    centres = normalise_vectors(rng.normal(size=(150, 48)))[
        [0] * 100 + [*range(100), *range(150)]
    ]
    vectors = (
        (centres + rng.normal(size=centres.shape) * 0.019).astype(np.float32).tolist()
    )
    return [
        (n, vector, int(n % 7 == 0))
        for n, vector in enumerate(vectors + vectors[:20] * 2)
    ]


def expected_dedup_rows(rows):
    vectors = normalise_vectors(np.array([row[1] for row in rows]))
    labels = np.array([row[2] for row in rows])
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    groups = brute_force.groups(range(len(rows)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum() - 1, min(groups[n]), min(groups[n]) == n)
        for n in range(len(rows))
    ]


def test_hadamard_transform_matches_explicit_matrix():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert (cross_polytope.hadamard_transform(np.eye(8)) == matrix).all()


def test_probes_have_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = normalise_vectors(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = normalise_vectors(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    probes = cross_polytope.compute_probe_keys(vectors, SearchConfig())

    def collision_rate(candidates, num_probes=SearchConfig.probes):
        bucket_keys = cross_polytope.compute_probe_keys(candidates, SearchConfig())[
            :, :, :1
        ]
        return (probes[:, :, :num_probes] == bucket_keys).any(axis=(1, 2)).mean()

    similar = 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal
    assert (
        collision_rate(similar) > 0.995 > collision_rate(similar, num_probes=1)
        and collision_rate(orthogonal) < 0.001
    )


def test_default_index_recall_against_brute_force(spark, tmp_path):
    rows = make_clustered_rows()
    actual = sorted(
        queries.near_vectors(spark, write_tables(tmp_path, embeddings=rows)).collect()
    )
    links, true_links = np.array(
        [[row[1] for row in x] for x in (actual, expected_dedup_rows(rows))]
    )
    assert (links <= true_links).all() and links.sum() >= 0.99 * true_links.sum() > 1000


def make_biased_vectors(count):
    """Return random vectors with a shared bias, giving a mean cosine similarity of 0.4."""
    return normalise_vectors(
        np.random.default_rng(count).normal(size=(count, 64)) + 0.82
    )


def make_vector_df(spark, vectors):
    embeddings = pa.array(list(vectors.astype(np.float32)))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": embeddings})
    return spark.createDataFrame(table).withColumn("label", F.lit(1))


def test_candidates_per_vector_stay_bounded_as_biased_label_grows(spark):
    def mean_candidates(count):
        vectors = make_vector_df(spark, make_biased_vectors(count))
        index_df, config = cross_polytope.build_index(vectors, SearchConfig(rows=2000))
        keys = np.stack(index_df.select("keys").toArrow()[0].to_numpy())
        tables = keys.reshape(count, config.tables, -1).swapaxes(0, 1)
        bucket_sizes = [Counter(table[:, 0].tolist()) for table in tables]
        collisions = sum(
            sizes[key]
            for sizes, table in zip(bucket_sizes, tables)
            for key in table.ravel().tolist()
        )
        return collisions / count - config.tables

    assert mean_candidates(20_000) < 2 * mean_candidates(2000) < 1


@pytest.mark.parametrize("originals", [1, 500])
def test_centring_and_longer_keys_preserve_recall_when_all_are_near_duplicates(
    spark, originals
):
    noise = np.random.default_rng(3).normal(size=(1500, 64)) * 0.0175
    vectors = normalise_vectors(
        make_biased_vectors(originals)[np.arange(1500) % originals] + noise
    ).astype(np.float32)
    actual = cross_polytope.find_similar_vectors(
        make_vector_df(spark, vectors), SearchConfig(rows=500)
    ).collect()
    exact = normalise_vectors(vectors.astype(np.float64))
    true_links = (exact[::50] @ exact.T >= 0.98).sum(axis=1) - 1
    links = np.array([row.n_links for row in sorted(actual)[::50]])
    assert (links <= true_links).all() and links.sum() >= 0.97 * true_links.sum() > 20


def test_links_are_deduplicated_across_tables_and_tiles(spread):
    rows = make_clustered_rows()
    config = SearchConfig(tables=6, hashes=1, tile_side=32)
    result_df = cross_polytope.find_similar_vectors(
        make_df(spread, rows, SCHEMAS["embeddings"]), config
    )
    assert_same_rows(result_df.collect(), expected_dedup_rows(rows))


def test_invalid_vectors_have_no_links(spread):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid * 2] + [([1.0, 2.0], None)] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    linked = [
        (-2, [1.0, 2.0], 1),
        (-2, [1.0, 2.0], 1),
        (-1, [1e38, 2e38], 1),
        (-3, [1e-40, 2e-40], 1),
    ]
    rows = [
        *((n, *row) for n, row in enumerate(singletons)),
        *linked,
        (None, [1.0, 2.0], 1),
        (-1, None, 1),
    ]
    result_df = cross_polytope.find_similar_vectors(
        add_conflicting_columns(make_df(spread, rows, SCHEMAS["embeddings"]))
    )
    expected = [(n, 0, n, True) for n in [*range(len(singletons)), None]]
    assert_same_rows(
        result_df.collect(), expected + [(n, 2, -3, n == -3) for n in (-1, -2, -3)]
    )
