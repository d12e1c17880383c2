from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlens.llm import words
from emberlens.llm.ragged import lengths_to_offsets, from_varints, to_varints
from emberlens.llm.tokenization import Encoder, Tokenizer, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

FRAGMENTS = [*" \t\n.,'aZsÉßİǅ7-́̌ क़", "<|endoftext|>", "Word", "'ll"]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=6,
)


@cache
def both_encoders(name):
    path = vocabulary_path(name)
    return Encoder(Tokenizer.load(path, end_id=1)), tokenizers.Tokenizer.from_file(path)


def assert_same_ids(name, texts):
    encoder, reference_tokenizer = both_encoders(name)
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference_tokenizer(name, is_wordwise):
    assert Tokenizer.load(vocabulary_path(name), end_id=1).is_wordwise == is_wordwise
    assert_same_ids(
        name,
        [
            *EDGE_CASE_TEXTS,
            " ".join(
                f"A{chr(codepoint)}, {chr(codepoint)}."
                for codepoint in range(0x80, 0x300)
            ),
        ],
    )


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert_same_ids("word_bpe_49k.json", texts)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    encoded = words.Words.of(pa.array(texts, pa.string()))
    word_lists = pa.ListArray.from_arrays(
        encoded.bounds, encoded.vocabulary.take(encoded.codes)
    )
    assert word_lists.to_pylist() == [words_of(text) for text in texts]


def test_full_cache_recomputes_uncached_words(monkeypatch):
    monkeypatch.setattr(words, "_CACHED_WORDS", 2)
    cache_misses = []

    def compute_lengths(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pa.array([len(word) for word in uncached_words.to_pylist()], pa.int64())

    word_cache = words.WordCache(compute_lengths)
    assert word_cache(pa.array(["a", "bb", "ccc"])).to_pylist() == [1, 2, 3]
    assert word_cache(pa.array(["ccc", "bb", "dddd"])).to_pylist() == [3, 2, 4]
    assert cache_misses == ["a", "bb", "ccc", "ccc", "dddd"]


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
@settings(deadline=None, database=None)
def test_varints_round_trip(lists):
    packed = to_varints(
        np.array(sum(lists, []), np.int64),
        lengths_to_offsets([len(values) for values in lists]),
    )
    assert [
        from_varints(packed[row : row + 1]).tolist() for row in range(len(lists))
    ] == lists
