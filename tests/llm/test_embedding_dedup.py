"""Tests for embedding near-deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gatewright.llm import jobs
from gatewright.llm.embedding_dedup import embedding_components
from gatewright.llm.sign_hashing import SignHashing
from tests.llm.made_up import connected_components, with_clashing_columns
from tests.support import collect_by_key, read_records


def embeddings(spark, vectors: list[tuple]):
    ids, values = ([row[i] for row in vectors] for i in (0, 1))
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(values, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return unit * cosine + orthogonal / np.linalg.norm(orthogonal) * math.sqrt(
        1 - cosine**2
    )


def brute_force(vectors: dict[int, list]) -> dict[int, tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = connected_components(vectors, ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (n, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n in zip(vectors, adjacency.sum(axis=1))
    }


@pytest.mark.parametrize("rows", [1_000, 10**9])
def test_pairs_at_threshold_collide_at_target_recall_for_any_row_count(rows):
    rng = np.random.default_rng(1)
    hashing = SignHashing.for_recall(rows, 0.95, 0.99, seed=0)
    vectors = rng.standard_normal((3000, 64))
    neighbors = np.array(
        [make_vector_at_cosine(rng, vector, 0.95) for vector in vectors]
    )
    collides = (
        hashing.keys_and_sketches(vectors)[0] == hashing.keys_and_sketches(neighbors)[0]
    ).any(axis=1)
    assert collides.mean() > 0.98


def test_matches_brute_force_when_buckets_span_many_tiles(spark, large_plans):
    rng = np.random.default_rng(2)
    base = list(rng.standard_normal((200, 24)))
    cluster = [
        make_vector_at_cosine(rng, base[0], cosine)
        for cosine in rng.uniform(0.94, 1, 150)
    ]
    chain = [base[1]]
    for _ in range(30):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.96))
    borderline = [
        make_vector_at_cosine(rng, base[n], 0.95 + (-1) ** n * 1e-5)
        for n in range(2, 40)
    ]
    all_vectors = [
        *base,
        *cluster,
        *chain,
        *borderline,
        *[cluster[0]] * 150,
        base[50] * 1e30,
        base[50] * 1e-30,
    ]
    vectors = {
        int(n): vector.tolist()
        for n, vector in zip(rng.permutation(len(all_vectors)) - 9, all_vectors)
    }

    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        *[[value, *base[0][1:]] for value in (None, math.nan, math.inf)],
    ]
    edge_cases = [
        *enumerate(invalid_vectors * 2, 1000),
        (2000, [1.0, 2.0]),
        (2001, [2.0, 4.1]),
        (None, vectors[0]),
    ]
    input_df = embeddings(
        spark, [*vectors.items(), *list(vectors.items())[:20], *edge_cases, (0, None)]
    )
    result_df = embedding_components(with_clashing_columns(input_df), block_rows=16)

    expected = brute_force(vectors) | {n: (0, n, True) for n in range(1000, 1012)}
    expected |= {2000: (1, 2000, True), 2001: (1, 2000, False)}
    assert (
        collect_by_key(result_df, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_correlated_vectors_get_longer_keys_and_same_sketch_size():
    rng = np.random.default_rng(3)
    correlated = np.array(
        [make_vector_at_cosine(rng, np.ones(64), math.sqrt(0.5)) for _ in range(3000)]
    )
    cosines = (correlated @ correlated.T)[np.triu_indices(1000, 1)]
    naive, fitted = (
        SignHashing.for_recall(10**6, 0.95, 0.9999, 0, *extra_args)
        for extra_args in ([], [cosines])
    )

    def count_collisions(hashing: SignHashing) -> int:
        keys, sketches = hashing.keys_and_sketches(correlated)
        assert sketches.nbytes == 32 * len(correlated)
        return sum(
            math.comb(size, 2)
            for table in keys.T
            for size in np.unique_counts(table).counts
        )

    assert (
        fitted.key_bits > naive.key_bits
        and count_collisions(fitted) < count_collisions(naive) / 5
    )


def test_pair_is_counted_once_when_keys_exceed_sketch_size(spark, monkeypatch):
    monkeypatch.setattr(
        SignHashing,
        "for_recall",
        lambda *_: SignHashing(0.95, key_bits=24, tables=200, seed=0),
    )
    rng = np.random.default_rng(4)
    correlated = [
        make_vector_at_cosine(rng, np.ones(32), math.sqrt(0.5)) for _ in range(100)
    ]
    neighbors = [
        make_vector_at_cosine(rng, vector, cosine)
        for vector in correlated
        for cosine in (0.9501, 0.99)
    ]
    vectors = {n: vector.tolist() for n, vector in enumerate([*correlated, *neighbors])}
    result_df = embedding_components(embeddings(spark, list(vectors.items())))
    assert collect_by_key(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force(vectors)


def test_empty_input(spark):
    assert embedding_components(embeddings(spark, [])).count() == 0


def test_job_matches_brute_force(spark, samples):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(samples / "sf0.01", "embeddings")
    }
    result_df = jobs.embedding_near_dedup(spark, samples / "sf0.01")
    assert collect_by_key(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force(vectors)
