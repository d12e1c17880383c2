from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberlens.llm.mixing import MixConfig, draw_mix, keyword_topic
from emberlens.workspace import create_small_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, source string, lang string, n_tokens long"


def make_token_counts(spark, tokens):
    return create_small_df(
        spark,
        [(i, *stratum, count) for i, (stratum, count) in enumerate(tokens.items())],
        COLUMNS,
    )


def probabilities(docs, config):
    return {
        (row.source, row.lang): row.probability
        for row in draw_mix(docs, config).collect()
    }


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    tokens = {
        ("web", "en"): 800,
        ("web", "de"): 200,
        ("books", "en"): 100,
        ("books", "de"): 100,
    }
    config = MixConfig(("source", "lang"), exponent=0, token_share=0.1, tolerance=1e-7)
    # The only contingency table with all marginals equal to 60 and an odds ratio of 4 is 40, 20, 20, 40.
    expected = dict(zip(tokens, [40 / 800, 20 / 200, 20 / 100, 40 / 100], strict=True))
    assert probabilities(make_token_counts(spark, tokens), config) == pytest.approx(
        expected, rel=1e-5
    )


def test_source_smaller_than_target_is_fully_sampled(session):
    tokens = {
        ("a", None): 10,
        ("b", None): 1000,
        ("c", None): 490,
        ("unlisted", None): 400,
        (None, None): 100,
    }
    config = MixConfig(
        ("source",),
        {"source": {"a": 2, "b": 3, "c": 1, "absent": 9}},
        token_share=0.205,
        max_sweeps=2,
    )
    expected = dict(zip(tokens, [1.0, 300 / 1000, 100 / 490, 0.0, 0.0], strict=True))
    assert probabilities(make_token_counts(session, tokens), config) == pytest.approx(
        expected
    )


def test_redistributes_shortfall_from_fully_sampled_stratum(spark):
    tokens = {
        ("web", "en"): 1000,
        ("web", "de"): 400,
        ("books", "en"): 400,
        ("books", "de"): 20,
    }
    actual = probabilities(
        make_token_counts(spark, tokens),
        MixConfig(("source", "lang"), exponent=0, token_share=600 / 1820),
    )
    assert actual == pytest.approx(
        dict(zip(tokens, [0.02, 0.7, 0.7, 1.0], strict=True)), abs=2e-3
    )


def test_sample_matches_target_shares_without_python_udfs(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "if(id % 5 = 0, 'de', 'en') AS lang",
        "if(id % 7 < 2, 'law', 'other') AS topic",
        "50 + id % 100 AS n_tokens",
    )
    result_df = draw_mix(
        docs,
        MixConfig(
            targets={"lang": {"en": 0.6, "de": 0.4}}, exponent=0, token_share=0.15
        ),
    )
    assert not {"Python", "Arrow", "Pandas"} & set(
        result_df._jdf.queryExecution().executedPlan().toString().split()
    )
    sample = collect_rows(result_df.where("sampled"))
    total_tokens = sum(row["n_tokens"] for row in sample)
    shares = Counter()
    for row in sample:
        shares.update(
            {
                row[column]: row["n_tokens"] / total_tokens
                for column in ("source", "lang", "topic")
            }
        )
    assert total_tokens == pytest.approx(0.15 * 60_000 * 99.5, rel=0.03)
    source_shares = dict.fromkeys(["hot", "0", "1", "2", "3"], 0.2)
    assert shares == pytest.approx(
        {**source_shares, "en": 0.6, "de": 0.4, "law": 0.5, "other": 0.5}, abs=0.015
    )


def test_handles_edge_case_rows(spark):
    rows = [(i % 20, None, "en", 5) for i in range(40)]
    rows += [(None, "a", None, 200), (1, "b", "en", None), (2, "c", "x", -3)]
    docs = with_conflicting_columns(create_small_df(spark, rows, COLUMNS)).withColumn(
        "sampled", F.lit("stale")
    )
    actual = collect_rows(draw_mix(docs, MixConfig(("source", "lang"))))
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert {row["source"]: row["probability"] for row in actual} == pytest.approx(
        {None: 0.5, "a": 0.5, "b": 0, "c": 0}
    )
    assert (
        len(
            {(row["doc_id"], row["sampled"]) for row in actual if row["source"] is None}
        )
        == 20
    )


def test_handles_empty_input(spark):
    assert draw_mix(
        make_token_counts(spark, {}), MixConfig(("source", "lang"))
    ).isEmpty()


def test_assigns_topic_from_first_matching_keyword(spark):
    docs = make_corpus(spark, ["goal and verdict", "a late goal", "neither", None])
    topic = keyword_topic(
        F.col("text"), {"law": ["court", "verdict"], "sport": ["goal"]}
    )
    assert sorted(docs.select("doc_id", topic).collect()) == list(
        enumerate(["law", "sport", "general", "general"])
    )


@pytest.mark.parametrize(
    "wrong",
    [{"token_share": 0}, {"targets": {"year": {}}}, {"targets": {"lang": {"en": -1}}}],
)
def test_rejects_invalid_mix_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)
