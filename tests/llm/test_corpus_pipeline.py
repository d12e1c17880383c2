import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from emberlens.workspace import create_small_df, stage
from tests.comparison import collect_rows
from tests.llm.corpora import (
    COLUMNS,
    FOREIGN_TEXT,
    generate_text,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words_of,
)

PASSAGE = generate_text("aa", 60, "passage")
CLEAN_TEXTS = {n: generate_text("aa" if n % 4 else "bb", 120, n) for n in range(80)}
OUTPUT_NAMES = (
    "score",
    "lang_pred",
    "kept",
    "n_removed",
    "factors",
    "topic",
    "n_tokens",
    "probability",
    "sampled",
)


@pytest.fixture(scope="module")
def outputs(spark):
    """The output rows of each stage, for a corpus with injected defects and edge cases."""
    texts = [
        *CLEAN_TEXTS.items(),
        *[(100, None), (101, ""), (102, "12 34 ?!"), (103, FOREIGN_TEXT)],
        *[
            (110, CLEAN_TEXTS[1]),
            (111, CLEAN_TEXTS[2].upper()[:3] + CLEAN_TEXTS[2][3:] + " tha"),
            (3, CLEAN_TEXTS[3]),
            (None, "thaing ouer"),
        ],
        *(
            (doc_id, f"{generate_text('aa', 100, doc_id)} {PASSAGE}")
            for doc_id in (120, 121)
        ),
        *[(122, PASSAGE), (130, generate_text("bb", 30_000, "long"))],
    ]
    labels = {
        doc_id: ("aa" if doc_id % 4 else "bb", f"s{doc_id % 3}")
        for doc_id in CLEAN_TEXTS
    }
    rows = [
        (doc_id, text, *labels.get(doc_id, (None, None)), -1) for doc_id, text in texts
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, COLUMNS))
    docs = docs.selectExpr("*", *(f"'mine' AS {name}" for name in OUTPUT_NAMES))
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply_stage(spark, docs, ""))
        rows_by_stage[name] = collect_rows(docs)
    return rows_by_stage


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_language_id_rejects_only_texts_without_known_language(outputs):
    assert ids(outputs["language_id"]) == {
        *CLEAN_TEXTS,
        110,
        111,
        None,
        120,
        121,
        122,
        130,
    }
    assert [row["lang"] for row in outputs["language_id"] if row["doc_id"] == 130] == [
        "bb"
    ]


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    assert sorted(row["doc_id"] for row in outputs["near_dedup"]) == [
        *CLEAN_TEXTS,
        120,
        121,
        122,
        130,
    ]


def test_substring_dedup_removes_repeated_passages_and_preserves_clean_documents(
    outputs,
):
    before, after = (
        {row["doc_id"]: row for row in outputs[name]}
        for name in ("near_dedup", "substring_dedup")
    )
    assert {doc_id for doc_id, row in before.items() if row != after.get(doc_id)} == {
        121,
        122,
    }
    assert words_of(after[121]["text"]) == words_of(generate_text("aa", 100, 121))
    assert after[121]["n_chars"] == len(after[121]["text"])


def test_mixing_returns_subset_and_packing_keeps_all_documents(outputs):
    assert 0 < len(outputs["mixing"]) <= len(outputs["substring_dedup"])
    assert all(row in outputs["substring_dedup"] for row in outputs["mixing"])
    assert ids(outputs["packing"]) == ids(outputs["mixing"])
    assert all(
        len(row["token_ids"]) == 4 * row["length"] <= 4 * (2048 - row["offset"])
        for row in outputs["packing"]
    )


def test_preserves_extra_columns_with_conflicting_names(outputs):
    assert preserves_conflicting_columns(outputs["mixing"])
    assert {row[name] for row in outputs["mixing"] for name in OUTPUT_NAMES} == {"mine"}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_empty_input(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, create_small_df(spark, [], COLUMNS), ""
    ).isEmpty()


def test_stages_handle_null_rows(spark):
    docs = create_small_df(spark, [(None,) * 5, (1, None, None, None, None)], COLUMNS)
    assert [
        len(apply_stage(spark, docs, "").collect())
        for _, apply_stage in corpus_pipeline.STAGES
    ] == [2, 1, 2, 0, 2]


def test_full_pipeline_packs_about_half_of_the_sample(spark, sample_dir):
    packed_ids = ids(collect_rows(corpus_pipeline.run(spark, sample_dir)))
    assert (
        0.3
        < len(packed_ids) / pq.read_table(f"{sample_dir}/documents.parquet").num_rows
        < 0.6
    )
