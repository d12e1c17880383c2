"""Language identification with segmentation-marginalised unigram models.

All languages share one public vocabulary of subword pieces and differ only in the piece probabilities. A text's
likelihood under a language is summed over all segmentations, which avoids tokenizer bias towards any language.
Pieces never cross word boundaries, so the sum factorises over words and each task computes it once per distinct
word. The probabilities are learned by expectation maximisation (EM).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import map_lookup
from emberlens.llm.frames import (
    ColumnBatch,
    map_slices,
    materialize,
    make_text_udf,
    unwrap_struct,
    wrap_in_struct,
)
from emberlens.llm.lattice import Vocabulary, expected_counts, log_likelihoods
from emberlens.llm.ragged import parent_indices
from emberlens.llm.words import WordCache, Words
from emberlens.workspace import collect_bounded, releasing_stages

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Pseudocount for additive smoothing, so that no piece has zero probability in any language.
_PRIOR_COUNT = 0.02
# Prior probability that a text is in none of the trained languages.
_UNKNOWN_PRIOR = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors (the fraction of labelled documents) and piece probabilities."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    priors: np.ndarray
    probabilities: np.ndarray


@releasing_stages
def fit_languages(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``, ignoring those labelled ``und``.

    Languages with more than ``documents_per_language`` rows are downsampled to roughly that size by text hash.
    Sampled texts are deduplicated. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang") != UNDETERMINED
    )
    doc_counts = dict(
        sorted(
            collect_bounded(
                valid_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    probabilities = np.full((len(doc_counts), vocabulary.size), 1 / vocabulary.size)
    if doc_counts:
        rate_sql = map_lookup(
            "lang",
            {
                lang: documents_per_language / count
                for lang, count in doc_counts.items()
            },
        )
        lang_index_sql = map_lookup(
            "lang", {lang: index for index, lang in enumerate(doc_counts)}
        )
        sample_df = valid_df.filter(
            f"text IS NOT NULL AND shiftrightunsigned(xxhash64(text), 11) < {rate_sql} * {1 << 53}L"
        )
        texts_df = sample_df.selectExpr(
            f"{lang_index_sql} AS language", "text"
        ).distinct()
        partial_counts_df = map_slices(
            texts_df, _count_words, "language int, word string, occurrences long"
        )
        words_df = materialize(
            partial_counts_df.groupBy("language", "word").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        for _ in range(iterations):
            piece_counts = _PRIOR_COUNT + _compute_expected_piece_counts(
                words_df, vocabulary, probabilities
            )
            probabilities = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    class_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        vocabulary, list(doc_counts), class_counts / class_counts.sum(), probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the whole ``text``, and its probability as ``score``.

    The posterior includes a uniform background model, so a sentence in an unknown language scores near 0. The result
    is ``und`` with score 0 if the text is null, contains no letters, or the model has no languages. Ties are broken
    alphabetically. Rows are classified independently, without a shuffle.
    """
    predictions_df = wrap_in_struct(
        docs, verdict=_predict_language(F.make_valid_utf8("text"), model)
    )
    return unwrap_struct(
        predictions_df, lang_pred=F.col("verdict.lang"), score=F.col("verdict.score")
    )


def _count_words(texts: pa.RecordBatch) -> ColumnBatch:
    words = Words.of(texts["text"])
    languages = texts["language"].to_numpy()[parent_indices(words.bounds)]
    packed_keys, occurrences = np.unique(
        words.codes.astype(np.int64) * MAX_LANGUAGES + languages, return_counts=True
    )
    codes, languages = np.divmod(packed_keys, MAX_LANGUAGES)
    return {
        "language": languages,
        "word": words.vocabulary.take(codes),
        "occurrences": occurrences,
    }


def _compute_expected_piece_counts(
    words_df: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one value per (language, piece) pair to the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(probabilities)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["language"], language))
                occurrences = group["occurrences"].to_numpy()
                counts[language] += expected_counts(
                    group["word"], occurrences, vocabulary, probabilities[language]
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "expected": counts.ravel()[flat_indices]}
        )

    partial_counts_df = words_df.mapInArrow(
        aggregate_partition, "cell long, expected double"
    )
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    counts = np.zeros_like(probabilities)
    counts.ravel()[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    return counts


def _predict_language(text: Column, model: LanguageModel) -> Column:
    vocabulary = model.vocabulary
    num_languages = len(model.languages)
    if not num_languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    labels = pa.array([*model.languages, UNDETERMINED])
    probabilities = np.vstack(
        [model.probabilities, np.full(vocabulary.size, 1 / vocabulary.size)]
    )
    log_priors = np.log([*model.priors, _UNKNOWN_PRIOR])[:, None]

    def score_words(words: pa.Array) -> pa.Array:
        scores = log_likelihoods(words, vocabulary, probabilities).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(scores.T.ravel(), num_languages + 1)

    def init_task() -> Callable[[pa.Array], pa.Array]:
        cache = WordCache(score_words)

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            text_idx = parent_indices(words.bounds)
            word_scores = (
                cache(words.vocabulary)
                .flatten()
                .to_numpy()
                .reshape(-1, num_languages + 1)
                .T
            )
            log_joint = log_priors + [
                np.bincount(text_idx, row.take(words.codes), len(texts))
                for row in word_scores
            ]
            odds = np.exp(log_joint - log_joint.max(axis=0))
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lang = labels.take(
                np.where(
                    has_letter, log_joint[:num_languages].argmax(axis=0), num_languages
                )
            )
            score = has_letter * odds[:num_languages].max(axis=0) / odds.sum(axis=0)
            return pa.record_batch({"lang": lang, "score": score}).to_struct_array()

        return predict_batch

    return make_text_udf(init_task, "lang string, score double", text)
