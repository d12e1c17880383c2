"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.frames import materialize, unwrap_struct, wrap_in_struct
from emberlens.llm.language_id import fit_languages, identify_languages
from emberlens.llm.mixing import MixConfig, draw_mix
from emberlens.llm.near_dedup import drop_near_duplicates
from emberlens.llm.packing import SequenceLimits, chunk_examples, pack
from emberlens.llm.queries import (
    load_corpus_tokenizer,
    load_language_vocabulary,
    with_topic_and_tokens,
)
from emberlens.llm.substring_dedup import remove_repeated_passages
from emberlens.sources.tables import read_published, ensure_parallelism
from emberlens.workspace import releasing_stages

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents, filter to known languages and set ``lang`` to the prediction.

    Drops rows whose text is null, has no letters or matches no known language. Each row is classified independently,
    regardless of its id. If there are no labelled rows to train on, the input is returned unchanged.
    """
    model = fit_languages(docs, load_language_vocabulary())
    if not model.languages:
        return docs
    scored_df = identify_languages(
        wrap_in_struct(ensure_parallelism(docs), text=F.col("text")), model
    )
    filtered_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return unwrap_struct(
        filtered_df.withColumn(
            "row", F.col("row").withField("lang", F.col("lang_pred"))
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Null and blank texts never match and are kept. Only one row per id is kept, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and update ``n_chars``.

    Documents with all their words removed are dropped. Rows with nothing removed, including those with a null id or
    text, pass through unchanged.
    """
    wrapped_df = wrap_in_struct(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduped_df = remove_repeated_passages(
        wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unwrap_struct(
        filtered_df.select(
            F.col("row")
            .withField("text", F.col("text"))
            .withField("n_chars", n_chars)
            .alias("row")
        )
    )


def sample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample about half of the corpus by word count, flattening the source, language and topic distributions.

    A null source or language is treated as its own category. Duplicate rows are kept or dropped together.
    """
    required_cols = {name: F.col(name) for name in ("doc_id", "source", "lang", "text")}
    enriched_df = with_topic_and_tokens(wrap_in_struct(docs, **required_cols))
    return unwrap_struct(
        draw_mix(enriched_df.drop("text"), MixConfig()).filter("sampled")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 2048-token sequences: one row per chunk, with its ``token_ids``, sequence and offset.

    Every row is packed regardless of its id; null text yields only the EOS token. Use ``assemble_sequences`` to
    convert the result into padded rows.
    """
    examples_df = docs.select(
        "doc_id", load_corpus_tokenizer().token_ids(F.col("text")).alias("token_ids")
    )
    return pack(chunk_examples(examples_df, SequenceLimits()), SequenceLimits())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", sample_to_target_weights),
    ("packing", pack_sequences),
]


@releasing_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_published(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
