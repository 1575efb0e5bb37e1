import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martkeeper.llm import duckdb_sql, embedding_dedup, queries
from martkeeper.llm.embedding_dedup import PStableHash, find_embedding_duplicates
from martkeeper.llm.tiles import map_tiles
from tests.llm.support import connected_component_labels, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, settings, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random vector of norm 3 with the given cosine similarity to ``vector``."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return 3 * (
        cosine * unit_vector
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def test_edges_and_components_match_brute_force_on_skewed_data(spark, many_partitions):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((100, 32)))
    vectors += [
        make_vector_with_cosine(vectors[0], rng.uniform(0.95, 1), rng)
        for _ in range(120)
    ]
    vectors += [
        make_vector_with_cosine(vectors[n], cosine, rng)
        for n, cosine in enumerate([0.9299999, 0.9300001] * 10, 1)
    ]
    vectors += [
        make_vector_with_cosine(vectors[n], 0.999, rng)
        for n in (0, 101)
        for _ in range(40)
    ] + [vectors[100]] * 30
    for _ in range(12):
        vectors.append(make_vector_with_cosine(vectors[-1], 0.94, rng))
    labels = [int(n % 7 == 6) for n in range(len(vectors))]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = combinations(range(len(vectors)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(vectors)).tolist()
    expected = [
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in enumerate(
            connected_component_labels(len(vectors), edges)
        )
    ]

    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [(n, vector, labels[n]) for n, vector in enumerate(vectors)],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows_equal(
            find_embedding_duplicates(vectors_df, recall=0.999999, block_size=32),
            expected,
        )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    compared_row_counts = []

    def spy_map_tiles(df, *args):
        compared_row_counts.append(df.count())
        return map_tiles(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", spy_map_tiles)
    rng = np.random.default_rng(3)
    centroid = rng.standard_normal(16)
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [(n, make_vector_with_cosine(centroid, 0.9995, rng), 0) for n in range(3_000)],
    )
    assert_rows_equal(
        find_embedding_duplicates(vectors_df, block_size=64),
        [(n, 2_999, 0, n == 0) for n in range(3_000)],
    )
    assert compared_row_counts == [0, 0]


def test_shuffles_full_vectors_only_for_candidate_duplicates(spark, monkeypatch):
    shuffled_vectors = set()

    def spy_map_tiles(df, *args):
        if "vector" in df.columns:
            shuffled_vectors.update(
                tuple(vector) for (vector,) in df.select("vector").collect()
            )
        return map_tiles(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", spy_map_tiles)
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((1_000, 64)))
    vectors.append(make_vector_with_cosine(vectors[0], 0.97, rng))
    result_df = find_embedding_duplicates(
        table(
            spark, VECTORS_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors)]
        )
    )
    assert_rows_equal(
        result_df.where("n_links > 0"), [(0, 1, 0, True), (1_000, 1, 0, False)]
    )
    assert shuffled_vectors == {tuple(vectors[0]), tuple(vectors[-1])}


@pytest.mark.parametrize("dimension", [1, 2, 64, 4_096, 100_000])
def test_sketch_angular_error_is_within_reported_bound(dimension):
    rng = np.random.default_rng(5)
    worst_case_vector = np.r_[127, np.full(dimension - 1, 0.499)]
    vectors = np.vstack(
        [
            worst_case_vector,
            rng.normal(size=(9, dimension)),
            rng.standard_cauchy((9, dimension)),
        ]
    )
    values, _, error_bounds = embedding_dedup.decode_sketches(
        embedding_dedup.sketches(pa.array(list(vectors)))
    )
    cosines = (values.reshape(vectors.shape) * vectors).sum(axis=1) / np.linalg.norm(
        vectors, axis=1
    )
    assert (cosines >= np.cos(error_bounds)).all()


@pytest.mark.parametrize("count", [10, 100_000, 10**9])
def test_lsh_meets_recall_and_false_positive_targets_across_corpus_sizes(count):
    rng = np.random.default_rng(2)
    hasher = PStableHash.tuned(0.93, 0.995, count)
    vectors = rng.standard_normal((1_000, 64))
    codes = hasher.codes(pa.array(list(vectors)))
    neighbour_codes = hasher.codes(
        pa.array([make_vector_with_cosine(vector, 0.93, rng) for vector in vectors])
    )
    assert (codes == neighbour_codes).any(axis=1).mean() >= 0.98
    assert (codes[1:] == codes[:-1]).mean() <= max(2 / count, 1e-4)


def test_invalid_vectors_stay_isolated_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, isolated_rows + duplicate_rows)
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicate_rows
    ]
    assert_rows_equal(find_embedding_duplicates(vectors_df), expected)
    assert find_embedding_duplicates(vectors_df.limit(0)).isEmpty()


def test_distinct_vectors_with_same_id_get_separate_results(spark):
    rows = [
        (5, [1.0, 0.0], 1),
        (5, [0.0, 1.0], 1),
        (5, [1.0, 0.0, 0.0], 1),
        (5, [1.0, 0.01], 2),
    ]
    rows += [(1, [1.0, 0.1], 1), (9, [0.1, 1.0], 1), (8, [-0.0, 1.0], 1)]
    expected = [(5, 1, 1, False), (5, 2, 5, True), (5, 0, 5, True), (5, 0, 5, True)]
    expected += [(1, 1, 1, True), (9, 2, 5, False), (8, 2, 5, False)]
    assert_rows_equal(
        find_embedding_duplicates(table(spark, VECTORS_SCHEMA, rows)), expected
    )


def test_query_matches_duckdb_on_sample_data(spark, sample):
    assert_matches_sql(
        queries.embedding_components(spark, sample),
        duckdb_sql.EMBEDDING_COMPONENTS,
        sample,
    )
