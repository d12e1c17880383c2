import math
from collections import Counter

import pytest

from emberlens.llm.backoff import BackoffConfig, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_conflicting_columns,
    words_of,
)


def count_ngrams(texts, order):
    spans = (
        (words, end, n)
        for words in map(words_of, texts)
        for end in range(len(words))
        for n in range(order + 1)
    )
    return Counter(
        tuple(words[end + 1 - n : end + 1]) for words, end, n in spans if n <= end + 1
    )


def brute_force_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score_ngram(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def test_score_matches_hand_computed_example(spark):
    reference_corpus = make_corpus(spark, ["a b c", "a b d", "b c"])
    [actual] = score_documents(
        make_corpus(spark, ["a b c d x"]), reference_corpus.select("text")
    ).collect()
    expected_score = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4**3 * 1 / 8)
    assert actual == pytest.approx(
        (0, 5, 5, 1, math.log10(expected_score), expected_score ** (-1 / 5))
    )


@pytest.mark.parametrize(
    ("on", "order"), [("spark", 1), ("spark", 5), ("spark_at_scale", 3)]
)
def test_leave_one_out_scores_match_brute_force(request, on, order):
    texts = [
        *(" ".join(random_words(n, n, vocabulary=7)) for n in range(60)),
        *EDGE_CASE_TEXTS,
        "echo " * 50,
    ]
    docs = make_corpus(request.getfixturevalue(on), texts).repartition(5)
    actual = sorted(
        score_documents(docs, model=BackoffConfig(order, ngrams_per_part=200)).collect()
    )
    counts = count_ngrams(texts, order)
    expected = [
        brute_force_score(text, counts - count_ngrams([text], order), order)
        for text in texts
    ]
    assert [row.log10_score for row in actual] == pytest.approx(expected)
    assert [row.perplexity is None for row in actual] == [
        not words_of(text) for text in texts
    ]


def test_handles_duplicate_null_and_long_documents(spark):
    rows = [(1, "x y"), (1, "x y"), (None, None), (2, "long " * 999_996)]
    actual = (
        score_documents(with_conflicting_columns(make_corpus(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:4] for row in actual] == [
        (None, 0, 0, 0),
        (1, 2, 0, 0),
        (1, 2, 0, 0),
        (2, 999_996, 2_999_985, 999_996),
    ]
    assert actual[1].log10_score == pytest.approx(-math.log10(999_998))


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_corpus_without_words(spark, texts):
    assert score_documents(make_corpus(spark, texts)).collect() == [
        (0, 0, 0, 0, 0.0, None)
    ] * len(texts)


@pytest.mark.parametrize("has_own_corpus", [False, True])
def test_bundle_pooling_preserves_scores(spark, has_own_corpus):
    """Seven partitions produce seven bundles, forcing multi-level pooling. All texts share the same frequent words."""
    text_expr = (
        "if(id = 3, NULL, concat('the cat the ', id % 3, ' sat ', id % 5, ' on ', id))"
    )
    docs = spark.range(30, numPartitions=7).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    corpus = docs.filter("doc_id > 20") if has_own_corpus else None
    configs = BackoffConfig(order=2), BackoffConfig(
        order=2, ngrams_per_part=60, bundles_per_pool=2
    )
    direct, pooled = (
        score_documents(docs, corpus, config).orderBy("doc_id").collect()
        for config in configs
    )
    assert pooled == direct and len(direct) == 30
