from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.llm.cover_tree import CoverTree, DualTreeSearch
from emberlens.llm.top_k import quantize, top_inner_products
from emberlens.workspace import create_small_df
from tests.llm.corpora import with_conflicting_columns

COLUMNS = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in sorted(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), i)
            for i, vector in data
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def make_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (20, 6))
    return centres[rng.integers(20, size=count)] + rng.integers(-20, 20, (count, 6))


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(np.arange(500), make_clustered_vectors(500, 0), leaf_size=4)
    assert sorted(tree.ids) == list(range(500))
    for node, radius in enumerate(tree.radii):
        rows, children = tree.rows(np.array([node])), tree.children(np.array([node]))
        assert np.linalg.norm(
            tree.vectors[rows] - tree.centres[node], axis=1
        ).max() == pytest.approx(radius)
        if len(children):
            assert (
                tree.rows(children).tolist() == rows.tolist()
                and tree.radii[children].max() <= radius / 1.3
            )
            assert (tree.centres[children[0]] == tree.centres[node]).all()
            assert all(
                np.linalg.norm(a - b) > radius / 1.3
                for a, b in combinations(tree.centres[children], 2)
            )


@pytest.mark.parametrize("leaf_size", [1, 8])
def test_pruning_skips_most_pairs_and_matches_brute_force(leaf_size):
    ids = np.arange(2000)
    vectors = make_clustered_vectors(2000, 1)
    query_tree = CoverTree(ids[::10], vectors[::10], leaf_size)
    search = DualTreeSearch(query_tree, CoverTree(ids, vectors, leaf_size), k=3)
    positions = [
        (row, query_id, i)
        for row, query_id in enumerate(query_tree.ids)
        for i in range(3)
    ]
    actual = [
        (query_id, i + 1, search.ids[row, i], search.scores[row, i])
        for row, query_id, i in positions
    ]
    rows = list(enumerate(vectors.tolist()))
    assert sorted(actual) == brute_force_top_k(rows[::10], rows, 3)
    assert search.scored_pairs < 0.1 * 200 * 2000


def test_blockwise_search_matches_brute_force_with_ties_and_duplicates(session):
    vectors = np.random.default_rng(2).integers(-2, 3, (300, 3))
    vectors[::3] = [2, 2, 1]
    rows = list(enumerate(vectors.tolist(), -20))
    df = create_small_df(session, rows, COLUMNS)
    size_options = {"query_block_rows": 25, "data_block_rows": 70, "leaf_size": 3}
    result_df = top_inner_products(df.filter("vec_id % 5 = 0"), df, k=4, **size_options)
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::5], rows, 4)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [5]),
        (3, []),
        (4, [0, 0, 7]),
        (5, [2**40 + 1, -3]),
        (6, [2**22 + 1, 1]),
    ]
    rows = [*valid_rows, (1, [3, 4]), (None, [9, 9]), (7, None), (8, [1, None])]
    df = with_conflicting_columns(create_small_df(spark, rows, COLUMNS))
    assert sorted(
        top_inner_products(df, df, k=10, leaf_size=1).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_scores_saturate_on_int64_overflow(spark):
    df = create_small_df(spark, [(0, [2**40]), (1, [2**40]), (2, [-(2**40)])], COLUMNS)
    actual = top_inner_products(df.filter("vec_id = 0"), df, k=2).collect()
    assert sorted(actual) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 1 - 2**63)]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_small_df(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None],)],
        "embedding array<float>",
    )
    assert df.select(quantize(F.col("embedding"))).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_handles_empty_inputs(spark):
    empty_df = create_small_df(spark, [], COLUMNS)
    df = create_small_df(spark, [(0, [1])], COLUMNS)
    assert all(
        top_inner_products(*inputs, k=1).isEmpty()
        for inputs in [(empty_df, df), (df, empty_df), (df, df)]
    )
