import random

import numpy as np
import pyarrow as pa
import pytest

from emberlens.llm import relative_lz
from emberlens.llm.substring_dedup import SubstringDedupConfig, remove_repeated_passages
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
    words_of,
)


def brute_force_dedup(texts, window_size):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
        seen.update(windows)
    return deduplicated


def make_overlapping_texts(count, vocab_size, seed):
    """Mix random words with spans of earlier texts so repeats overlap, nest or fall just below the minimum length."""
    rng, texts = random.Random(seed), [[]]
    for text_index in range(count):
        words = []
        for span_index in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            words += random_words(
                rng.randint(0, 6), f"{text_index} {span_index}", vocab_size
            )
            words += source[start : start + rng.randint(4, 25)]
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def parse(text, *blocks):
    references = pa.array(
        [
            [
                {"source_id": i, "first_word": 10, "text": block}
                for i, block in enumerate(blocks)
            ]
        ]
    )
    [parsed] = relative_lz.parse_documents(
        pa.array([text]), references, min_words=3
    ).to_pylist()
    return parsed and (
        parsed["text"],
        [tuple(factor.values()) for factor in parsed["factors"]],
    )


def test_parse_selects_longest_match():
    assert parse("x a b c d e y", "a b c z", "q a b c d e", "a b c d") == (
        "x y",
        [(1, 5, 1, 11)],
    )


def test_detects_repeat_across_factor_boundary():
    assert parse("a b c d e f", "a b c d", "c d e") == (
        "f",
        [(0, 4, 0, 10), (2, 3, 1, 10)],
    )


def test_match_does_not_cross_block_boundary():
    assert parse("a b c d", "x a b", "c d y") is None


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        relative_lz, "window_hashes", lambda hashes, size: np.zeros_like(hashes)
    )
    assert parse("p q a b c r s", "x y z a b c") == ("p q r s", [(2, 3, 0, 13)])


@pytest.mark.parametrize(("on", "vocabulary"), [("spark", 3), ("spark_at_scale", 40)])
def test_deduplication_matches_brute_force(request, on, vocabulary):
    texts = make_overlapping_texts(250, vocabulary, seed=vocabulary)
    docs = make_corpus(request.getfixturevalue(on), texts)
    actual = sorted(
        remove_repeated_passages(
            docs, SubstringDedupConfig(min_words=8, anchor_words=3, block_windows=5)
        ).collect()
    )
    assert [words_of(row.text) for row in actual] == brute_force_dedup(texts, 8)
    for row, words in zip(actual, map(words_of, texts), strict=True):
        assert row.n_removed == len(words) - len(words_of(row.text))
        for start, length, source_id, source_start in row.factors:
            assert source_id < row.doc_id and length >= 8
            assert (
                words[start:][:length]
                == words_of(texts[source_id])[source_start:][:length]
            )


def test_handles_edge_case_rows(spark):
    passage, other_passage, long_text = (
        " ".join(random_words(count, seed))
        for seed, count in enumerate((50, 50, 150_000))
    )
    cases = [
        *((i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2, 100)),
        (None, other_passage, other_passage),
        (1, f"{passage} {passage}", f"{passage} {passage}"),
        (None, passage, passage),
        (
            2,
            "\tbefore \n" + passage.replace(" ", "\r\n") + "  after\n",
            "\tbefore \nafter\n",
        ),
        (3, passage.rpartition(" ")[0], passage.rpartition(" ")[0]),
        (4, passage.upper(), passage.upper()),
        *[(5, f"{other_passage} {passage}", f"{other_passage} ")] * 2,
        (5, "same id", "same id"),
        (6, long_text, long_text),
        (7, f"{long_text} end", "end"),
        (8, "ha " * 5000, "ha " * 5000),
        (9, "ha " * 7000, ""),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [case[:2] for case in cases])
    ).selectExpr("*", "'stale' AS n_removed")
    actual = collect_rows(remove_repeated_passages(docs))
    assert preserves_conflicting_columns(actual)
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        (c[::2] for c in cases), key=str
    )
    assert [row["n_removed"] for row in actual if row["doc_id"] == 7] == [150_000]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()
