import random
from collections import defaultdict

import numpy as np
import pytest

from emberlens.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    chunk_examples,
    tokenize_instruction_pairs,
    pack,
    pack_bins,
)
from emberlens.llm.queries import load_corpus_tokenizer
from emberlens.workspace import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpora import preserves_conflicting_columns, with_conflicting_columns

SIZES_SCHEMA = "doc_id long, start long, length long, loss_tokens long"


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def build_sequences(rows, limits):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == sum(
            previous["length"] or 0 for previous in sequences[row["sequence_id"]]
        )
        sequences[row["sequence_id"]].append(row)
    for segments in sequences.values():
        assert len(segments) <= limits.segments
        assert sum(row["length"] or 0 for row in segments) <= limits.tokens
        assert sum(row["loss_tokens"] or 0 for row in segments) <= limits.loss_tokens
    return sequences


def test_dot_product_heuristic_pairs_complementary_examples():
    # Packing by length alone would put both 5-token examples in one bin, and the other two would need a bin each.
    bins, offsets = pack_bins(
        np.array([[5, 1, 0], [5, 1, 0], [4, 1, 4], [4, 1, 4]]), np.array([10, 4, 5])
    )
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [4, 4, 0, 0])


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(512, *others)
        for others in ((99, 512), (3, 512), (99, 200), (6, 280))
    ],
)
def test_sequence_count_is_near_lower_bound_for_tightest_limit(spark, limits):
    rng = random.Random(0)
    lengths = [rng.randint(1, 200) for _ in range(3000)]
    rows = [(i, 0, length, rng.randint(0, length)) for i, length in enumerate(lengths)]
    actual = collect_rows(
        pack(create_small_df(spark, rows, SIZES_SCHEMA), limits, group_rows=1000)
    )
    lower_bound = max(
        sum(lengths) / limits.tokens,
        3000 / limits.segments,
        sum(row[3] for row in rows) / limits.loss_tokens,
    )
    assert sorted(row["doc_id"] for row in actual) == list(range(3000))
    assert len(build_sequences(actual, limits)) < 1.2 * lower_bound


def test_handles_edge_case_rows(session):
    rows = [(7, 0, 3, 1)] * 200 + [
        (None, None, 10, 10),
        (1, 0, None, None),
        (2, 0, 0, 0),
    ]
    chunks_df = with_conflicting_columns(
        create_small_df(session, rows, SIZES_SCHEMA)
    ).selectExpr("*", "'stale' AS offset")
    actual = collect_rows(pack(chunks_df, SequenceLimits(10, 4, 10), group_rows=15))
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert len(build_sequences(actual, SequenceLimits(10, 4, 10))) < 75


def test_packing_is_independent_of_input_partitioning(spark):
    chunks_df = create_small_df(
        spark, [(i, 0, i % 9 + 1, 1) for i in range(300)], SIZES_SCHEMA
    )
    expected, actual = (
        sorted(pack(df, SequenceLimits(12), group_rows=50).collect())
        for df in (chunks_df, chunks_df.repartition(7))
    )
    assert expected == actual


def test_rejects_oversized_row(spark):
    with pytest.raises(ValueError, match="1 rows"):
        pack(
            create_small_df(spark, [(0, 0, 5, 5), (1, 0, 5, 4)], SIZES_SCHEMA),
            SequenceLimits(5, 1, 4),
        )


def test_chunks_examples_only_when_limit_is_exceeded(spark):
    rows = [
        (0, pack_token_ids(range(4)), "0011"),
        (1, pack_token_ids(range(6)), "000001"),
        (2, pack_token_ids(range(5)), "01111"),
    ]
    rows += [(3, None, "1"), (4, b"", ""), (5, pack_token_ids([9]), None)]
    examples_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, token_ids binary, loss_mask string")
    )
    chunks_df = chunk_examples(examples_df, SequenceLimits(4, 9, 2), is_masked=True)
    assert preserves_conflicting_columns(collect_rows(chunks_df))
    assert sorted(
        chunks_df.select(
            "doc_id", "start", "token_ids", "loss_mask", "loss_tokens"
        ).collect()
    ) == [
        (0, 0, pack_token_ids([0, 1, 2, 3]), "0011", 2),
        (1, 0, pack_token_ids([0, 1, 2, 3]), "0000", 0),
        (1, 4, pack_token_ids([4, 5]), "01", 1),
        (2, 0, pack_token_ids([0, 1]), "01", 1),
        (2, 2, pack_token_ids([2, 3]), "11", 2),
        (2, 4, pack_token_ids([4]), "1", 1),
        (5, 0, pack_token_ids([9]), "", 0),
    ]


def test_chunking_long_example_preserves_all_token_ids(spark):
    ids = pack_token_ids(range(2_000_001))
    chunks = chunk_examples(
        create_small_df(spark, [(0, ids)], "doc_id long, token_ids binary"),
        SequenceLimits(),
    ).collect()
    assert [chunk.length for chunk in chunks] == [2048] * 976 + [1153]
    assert b"".join(chunk.token_ids for chunk in chunks) == ids


def test_packs_instruction_pairs_with_padding_and_response_only_loss(spark):
    # The prompt/response pairs are synthetic test data.
    rows = [(0, "say hello", "hello there"), (1, None, "hello")]
    pairs_df = create_small_df(
        spark, rows, "doc_id long, prompt string, response string"
    )
    limits = SequenceLimits(tokens=12)
    packed_df = pack(
        chunk_examples(
            tokenize_instruction_pairs(pairs_df, load_corpus_tokenizer()),
            limits,
            is_masked=True,
        ),
        limits,
    )
    [sequence] = assemble_sequences(
        packed_df, limits, pad_id=70_000, is_masked=True
    ).collect()
    say_id, hello_id, _, _, there_id, *_ = ids = np.frombuffer(
        sequence.token_ids, "<u4"
    ).tolist()
    assert ids == [
        say_id,
        hello_id,
        1,
        hello_id,
        there_id,
        1,
        1,
        hello_id,
        1,
        70_000,
        70_000,
        70_000,
    ]
    assert (sequence.loss_mask, sequence.segment_lengths) == ("000111011000", [6, 3])


def test_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], "doc_id long, token_ids binary")
    assert assemble_sequences(
        pack(chunk_examples(empty_df, SequenceLimits()), SequenceLimits()),
        SequenceLimits(),
    ).isEmpty()
