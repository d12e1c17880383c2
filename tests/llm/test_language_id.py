import math

import numpy as np
import pyarrow as pa
import pytest

from emberlens.llm.language_id import fit_languages, identify_languages
from emberlens.llm.lattice import (
    MAX_RUN_LENGTH,
    Vocabulary,
    expected_counts,
    log_likelihoods,
)
from emberlens.llm.queries import load_language_vocabulary
from emberlens.workspace import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    FOREIGN_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

PIECES = [
    b"ab",
    b" a",
    b"aba",
    b"bab",
    b" abab",
    "é".encode(),
    *(bytes([byte]) for byte in range(256)),
]
WORDS = ["a", "abab", "babababa", "éab", "zz"]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    segmentations = [
        list(enumerate_segmentations(f" {word}".encode())) for word in WORDS
    ]
    expected = [
        [sum(probs[path].prod() for path in paths) for paths in segmentations]
        for probs in PROBABILITIES
    ]
    assert log_likelihoods(
        pa.array(WORDS), Vocabulary.of(PIECES), PROBABILITIES
    ) == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts, strict=True):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods = np.array(
            [PROBABILITIES[0, path].prod() for path in segmentations]
        )
        for path, posterior in zip(
            segmentations, likelihoods / likelihoods.sum(), strict=True
        ):
            np.add.at(expected, path, count * posterior)
    actual = expected_counts(
        pa.array(WORDS), word_counts, Vocabulary.of(PIECES), PROBABILITIES[0]
    )
    assert actual == pytest.approx(expected)


def test_long_word_is_scored_without_truncation_or_underflow():
    length = 100 * MAX_RUN_LENGTH + 7
    [[score]] = log_likelihoods(
        pa.array(["z" * length]), Vocabulary.of(PIECES), PROBABILITIES[:1]
    )
    space_log_prob, letter_log_prob = (
        math.log(PROBABILITIES[0, PIECES.index(piece)]) for piece in (b" ", b"z")
    )
    assert score == pytest.approx(space_log_prob + length * letter_log_prob)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 60, seed))
        for lang in ("aa", "bb", "cc")
        for seed in range(60)
    ]
    rows += [(None, "no label"), ("aa", None), ("aa", ""), ("und", "no language")]
    train_df = with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string")
    )
    return fit_languages(
        train_df, load_language_vocabulary(), documents_per_language=40
    )


def test_classifies_unseen_texts_using_all_words(spark, model):
    cases = [
        (lang, generate_text(lang, 4, seed))
        for lang in model.languages
        for seed in range(100, 130)
    ]
    cases.append(
        ("bb", f"{generate_text('aa', 30_000, 1)} {generate_text('bb', 90_000, 2)}")
    )
    actual = sorted(
        identify_languages(make_corpus(spark, [text for _, text in cases]), model)
        .drop("text")
        .collect()
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in actual] == [lang for lang, _ in cases]
    assert min(row.score for row in actual) > 0.99


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3.5 ?!",
        FOREIGN_TEXT,
        (None, "schung"),
        (None, "schung"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, texts)).selectExpr(
        "*", "'stale' AS score"
    )
    rows = collect_rows(identify_languages(docs, model))
    predictions = {row["text"]: (row["lang_pred"], row["score"]) for row in rows}
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert {text for text, pred in predictions.items() if pred == ("und", 0.0)} == {
        *EDGE_CASE_TEXTS[:3],
        "12 + 3.5 ?!",
    }
    assert predictions[FOREIGN_TEXT][1] < 0.01 and predictions["schung"][0] == "bb"


def test_ties_resolve_to_first_language(spark):
    same_text_df = create_small_df(
        spark, [("y", "abab"), ("x", "abab")], "lang string, text string"
    )
    result_df = identify_languages(
        same_text_df, fit_languages(same_text_df, Vocabulary.of(PIECES), iterations=1)
    )
    assert [row.lang_pred for row in result_df.collect()] == ["x", "x"]


def test_handles_empty_inputs(spark, model):
    empty_model = fit_languages(
        create_small_df(spark, [], "lang string, text string"), Vocabulary.of(PIECES)
    )
    assert identify_languages(make_corpus(spark, ["text"]), empty_model).collect() == [
        (0, "text", "und", 0.0)
    ]
    assert identify_languages(make_corpus(spark, []), model).isEmpty()
