"""Test the corpus jobs against the sample tables."""

import zlib
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from emberlens.llm import queries, queries_sql
from emberlens.llm.tokenization import vocabulary_path
from emberlens.workspace import run_concurrently
from tests.comparison import assert_same_table, collect_rows, run_sql
from tests.llm.corpora import CONFLICTING_NAMES, EDGE_CASE_TEXTS

RESTATED = [
    "nearest_embeddings",
    "repeated_passages",
    "near_duplicates",
    "backoff_scores",
]
PER_DOCUMENT = [
    "mix_sources",
    "encode_token_files",
    "predict_languages",
    "shard_documents",
    "pack_documents",
]


@pytest.fixture(scope="module")
def documents(larger_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def ids_of(documents):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in documents.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 1]
        for doc_id, encoding in zip(documents, encodings, strict=True)
    }


def checksum(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.mark.parametrize("name", RESTATED)
def test_job_matches_reference_sql(spark, larger_dir, name):
    actual = getattr(queries, name)(spark, larger_dir).toArrow()
    assert_same_table(actual, run_sql(getattr(queries_sql, name.upper()), larger_dir))


@pytest.mark.parametrize("count", [0, 2 * len(EDGE_CASE_TEXTS)])
def test_jobs_handle_empty_and_edge_case_inputs(spark, tmp_path, count):
    def cycle_values(values, dtype):
        return pa.array([values[i % len(values)] for i in range(count)], dtype)

    ids = cycle_values([-(2**63), 2**63 - 1, *range(-100, 1000, 25)], pa.int64())
    extra_names = [*CONFLICTING_NAMES, "held_out", "topic", "shard", "vector", "score"]
    conflicting_columns = dict.fromkeys(
        extra_names, cycle_values(["mine"], pa.string())
    )
    string_values = {
        "text": EDGE_CASE_TEXTS,
        "lang": ["en", None, "it's", ""],
        "source": [None, "a"],
    }
    columns = {
        name: cycle_values(values, pa.string())
        for name, values in string_values.items()
    }
    vectors = cycle_values(
        [[0.5, -1], None, [0, 0], [1, None], [float("nan"), 1], [0.5, -1], [3, 2]],
        pa.list_(pa.float32()),
    )
    pq.write_table(
        pa.table({"doc_id": ids, **columns, **conflicting_columns}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors, **conflicting_columns}),
        tmp_path / "embeddings.parquet",
    )

    def run_job(name):
        return name, getattr(queries, name)(spark, str(tmp_path)).toArrow()

    results = dict(
        run_concurrently(
            spark, [partial(run_job, name) for name in RESTATED + PER_DOCUMENT]
        )
    )
    for name in RESTATED:
        assert_same_table(
            results[name], run_sql(getattr(queries_sql, name.upper()), tmp_path)
        )
    for name in PER_DOCUMENT:
        assert sorted(results[name]["doc_id"].to_pylist()) == sorted(ids.to_pylist())


def test_token_files_contain_all_documents_in_id_order(spark, larger_dir, ids_of):
    expected, offset = [], 0
    for doc_id, ids in sorted(ids_of.items()):
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert sorted(queries.encode_token_files(spark, larger_dir).collect()) == expected


def test_packed_chunks_cover_all_tokens_with_low_padding(spark, larger_dir, ids_of):
    chunks = collect_rows(queries.pack_documents(spark, larger_dir))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = ids_of[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            doc_lengths[chunk["doc_id"]],
            len(ids),
        )
        assert chunk["ids_crc32"] == checksum(ids[chunk["start"] :][: chunk["length"]])
        doc_lengths[chunk["doc_id"]] += chunk["length"]
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_of.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_conversations_are_packed_within_all_three_limits(spark, larger_dir):
    by_sequence = queries.pack_conversations(spark, larger_dir).groupBy("sequence_id")
    usage_df = by_sequence.agg({"length": "sum", "turn": "count", "loss_tokens": "sum"})
    max_usage = usage_df.selectExpr(
        "max(`sum(length)`)", "max(`count(turn)`)", "max(`sum(loss_tokens)`)"
    ).first()
    assert max_usage[0] <= 2048 and max_usage[1] <= 16 and 1500 < max_usage[2] <= 1536


def test_predicts_languages_of_held_out_documents(spark, larger_dir, documents):
    rows = collect_rows(queries.predict_languages(spark, larger_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in documents
    }
    correct = [
        row["lang_pred"] == documents[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(correct) > 0.95 * len(correct)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_sharding_reports_sizes_and_moves_records_only_to_new_shard(
    spark, larger_dir, documents
):
    result_df = queries.shard_documents(spark, larger_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = collect_rows(result_df)
    assert len(rows) == len(documents) and {row["shard"] for row in rows} == set(
        range(16)
    )
    for row in rows:
        text_bytes = (documents[row["doc_id"]]["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 16)


def test_mix_rebalances_languages_with_square_root_weights(
    spark, larger_dir, documents
):
    rows = collect_rows(queries.mix_sources(spark, larger_dir))
    input_tokens = Counter()
    expected_sampled_tokens = Counter()
    for row in rows:
        input_tokens[row["lang"]] += row["n_tokens"]
        expected_sampled_tokens[row["lang"]] += row["n_tokens"] * row["probability"]
    total_weight = sum(tokens**0.5 for tokens in input_tokens.values())
    assert len(rows) == len(documents)
    targets = {
        lang: input_tokens.total() / 2 * tokens**0.5 / total_weight
        for lang, tokens in input_tokens.items()
    }
    assert expected_sampled_tokens == pytest.approx(targets, rel=0.01)
