import random
from itertools import combinations

import pyarrow as pa
import pytest

from emberlens.llm import block_overlaps
from emberlens.llm.components import connected_components
from emberlens.llm.lsh_forest import LSHForest, neighbours
from emberlens.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from emberlens.llm.prefix_filter import contenders
from emberlens.llm.shingles import ShingleSets
from emberlens.operators.joins import ROWS_PER_TASK_SETTING
from emberlens.workspace import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
    words_of,
)


def shingles_of(text):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def apply_random_edits(words, num_edits, seed):
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def make_adversarial_corpus():
    """Return texts forming a dense cluster, a star with mutually dissimilar leaves, a templated group and a chain."""
    dense, star, template, chain = (
        random_words(count, seed) for seed, count in enumerate((150, 150, 64, 500))
    )
    texts = [apply_random_edits(dense, 1 + i % 4, i) for i in range(90)]
    texts += [star, *(apply_random_edits(star, 4, i) for i in range(60))]
    texts += [template + random_words(3 + i % 25, f"own {i}") for i in range(90)]
    texts += [chain[start : start + 100] for start in range(0, 400, 13)]
    random.Random(0).shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.fixture(scope="module")
def in_small_runs(spark):
    """Return a session with small batch and task sizes to force splitting of regions, groups and hot keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    return session


@pytest.mark.parametrize("on", ["spark", "in_small_runs"])
def test_duplicate_clusters_match_brute_force(request, on):
    boundary_words = random_words(12, "edge")
    texts = [
        *make_adversarial_corpus(),
        *EDGE_CASE_TEXTS * 2,
        "TWO WORDS",
        "é",
        "É",
        *(" ".join(boundary_words[:n]) for n in (12, 10, 8)),
    ]
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    roots = find_component_roots(range(len(shingle_sets)), edges)
    result_df = near_duplicate_classes(make_corpus(request.getfixturevalue(on), texts))
    assert sorted(result_df.collect()) == [
        (i, len(s), roots[i], roots[i] == i) for i, s in enumerate(shingle_sets)
    ]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_doc = random_words(150_000, 5)
    rows = [
        (1, None),
        (2, None),
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (None, "no id"),
        (5, "one"),
        (5, "another"),
    ]
    rows += [
        (7, " ".join(long_doc)),
        (6, " ".join(long_doc[9000:])),
        (8, " ".join(long_doc[:90_000])),
    ]
    actual = collect_rows(
        drop_near_duplicates(with_conflicting_columns(make_corpus(spark, rows)))
    )
    assert sorted(row["doc_id"] for row in actual) == [
        1,
        2,
        3,
        5,
        6,
        8,
    ] and preserves_conflicting_columns(actual)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_minhash_match_rate_approximates_jaccard_similarity():
    words = random_words(804, 6)
    signatures = ShingleSets.of(
        pa.array([" ".join(words[:704]), " ".join(words[100:])]), 5
    ).min_hashes(4000, seed=0)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(0.75, abs=0.025)


def test_dense_lsh_region_stays_connected_with_few_candidate_pairs(in_small_runs):
    rows = [(i, 9, b"crowd!!!" + i.to_bytes(8)) for i in range(600)]
    rows += [
        (600, 9, b"a couple" + bytes(8)),
        (601, 9, b"a couple" + b"differs!"),
        (602, 9, b"a coupXX" + bytes(8)),
    ]
    signatures_df = create_small_df(
        in_small_runs, rows, "doc_id long, size long, signature binary"
    )
    pairs = neighbours(signatures_df, LSHForest(trees=1)).collect()
    assert len(pairs) <= 2 * len(rows)
    assert set(
        find_component_roots(range(603), [pair[:2] for pair in pairs]).values()
    ) == {0, 600, 602}


def test_prefix_filter_and_block_overlaps_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(block_overlaps, "BLOCK_SETS", 20)
    monkeypatch.setattr(block_overlaps, "_SHINGLES_PER_PRODUCT", 4)
    rng = random.Random(7)
    shingle_sets = [set(rng.sample(range(16), rng.randint(1, 12))) for _ in range(150)]
    shingle_sets += [
        {*range(100, 112), *range(1000 + 3 * i, 1003 + 3 * i)} for i in range(50)
    ]
    rows = [
        (i, sorted(shingles), 0 if i < 60 else i)
        for i, shingles in enumerate(shingle_sets)
    ]
    candidates_df = contenders(
        create_small_df(
            spark, rows, "doc_id long, shingles array<long>, component long"
        ),
        75,
    )
    assert candidates_df.filter("doc_id >= 150 AND neighbourhood != doc_id").isEmpty()

    known_edges = [(0, i) for i in range(60)]
    expected = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    actual = block_overlaps.links_between_components(candidates_df, 75).collect()
    assert len(expected) > 10
    assert find_component_roots(
        range(200), known_edges + actual
    ) == find_component_roots(range(200), known_edges + expected)


def test_finds_connected_components_spanning_multiple_groups(in_small_runs):
    nodes = random.Random(8).sample(range(-1000, 1000), 700)
    edges = [
        *zip(nodes[:299], nodes[1:300], strict=True),
        *((nodes[300], leaf) for leaf in nodes[301:690]),
    ]
    edges += [
        (nodes[690], nodes[691]),
        (nodes[691], nodes[690]),
        (nodes[692], nodes[692]),
    ]
    result_df = connected_components(
        create_small_df(in_small_runs, edges, "a long, b long")
    )
    roots = find_component_roots(nodes, edges)
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
