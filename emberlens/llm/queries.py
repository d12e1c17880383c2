"""Jobs that run the corpus operators on a directory's ``documents``, ``embeddings`` and ``conversations`` tables.

``tokenizer_dir`` is the directory containing the vocabulary files and defaults to TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.backoff import score_documents
from emberlens.llm.language_id import fit_languages, identify_languages
from emberlens.llm.lattice import Vocabulary
from emberlens.llm.mixing import MixConfig, draw_mix, keyword_topic
from emberlens.llm.near_dedup import near_duplicate_classes
from emberlens.llm.packing import (
    SequenceLimits,
    chunk_examples,
    tokenize_instruction_pairs,
    pack,
)
from emberlens.llm.sharding import assign_shards, equal_shards, assign_shard
from emberlens.llm.substring_dedup import remove_repeated_passages
from emberlens.llm.token_files import read_token_files, write_token_files
from emberlens.llm.tokenization import Tokenizer, vocabulary_path
from emberlens.llm.top_k import quantize, top_inner_products
from emberlens.llm.words import split_words
from emberlens.sources.tables import read_published, ensure_parallelism
from emberlens.workspace import resolve_output_folder, releasing_stages, stage

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    return Tokenizer.load(vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_ID)


def load_language_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.load(vocabulary_path(LANGUAGE_PIECES_FILE, tokenizer_dir))


def with_topic_and_tokens(docs: DataFrame) -> DataFrame:
    """Add the derived columns needed for mixing: a keyword-based ``topic`` and the word count as ``n_tokens``."""
    text = F.col("text")
    return docs.withColumns(
        {
            "topic": keyword_topic(text),
            "n_tokens": F.size(split_words(text)).cast("long"),
        }
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_published(spark, data_dir, "documents")


@releasing_stages
def mix_sources(
    spark: SparkSession, data_dir: str, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Sample half of the corpus by word count, flattening the source, language and topic distributions.

    Returns every document with its stratum, its sampling ``probability`` and a ``sampled`` flag.
    """
    doc_metadata = with_topic_and_tokens(_read_documents(spark, data_dir)).select(
        "doc_id", *mix.dimensions, "n_tokens"
    )
    return draw_mix(stage(doc_metadata), mix)


def encode_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files, read them back, and return each document's offset and checksum."""
    output_path = resolve_output_folder(spark, "token_files", output_dir)
    write_token_files(
        _read_documents(spark, data_dir),
        output_path,
        load_corpus_tokenizer(tokenizer_dir),
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def predict_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all, flagging the other 25% ``held_out``."""
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 = 2 AS held_out"
    )
    model = fit_languages(
        docs.filter("NOT held_out"), load_language_vocabulary(tokenizer_dir)
    )
    return identify_languages(ensure_parallelism(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to equally weighted shards by id, and also report the assignment after adding one shard."""
    records = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    shard_after_resize = assign_shard(F.col("doc_id"), equal_shards(shards + 1))
    return assign_shards(records, equal_shards(shards)).withColumn(
        "grown_shard", shard_after_resize
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = read_published(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"))
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and return per-document word counts and a digest."""
    cleaned = remove_repeated_passages(
        ensure_parallelism(_read_documents(spark, data_dir).select("doc_id", "text"))
    )
    return cleaned.withColumn("kept", split_words(F.col("text"))).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_classes(ensure_parallelism(_read_documents(spark, data_dir)))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a leave-one-out word trigram model. Junk scores far below prose, duplicates above it."""
    return score_documents(ensure_parallelism(_read_documents(spark, data_dir)))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning each chunk's position and token id checksum."""
    token_ids = load_corpus_tokenizer(tokenizer_dir).token_ids(F.col("text"))
    chunks = chunk_examples(
        ensure_parallelism(_read_documents(spark, data_dir)).select(
            "doc_id", token_ids.alias("token_ids")
        ),
        SequenceLimits(),
    )
    chunk_metadata = chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "total_tokens AS doc_tokens",
        "loss_tokens",
    )
    return pack(chunk_metadata, SequenceLimits()).drop("loss_tokens")


def pack_conversations(
    spark: SparkSession,
    data_dir: str,
    limits: SequenceLimits = INSTRUCTION_LIMITS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack each assistant turn with the previous turn as its prompt. Only response tokens count towards the loss.

    Rows are deduplicated by conversation and turn, keeping the minimum (role, text). Rows with a null turn are dropped.
    """
    conversations = read_published(spark, data_dir, "conversations").dropna(
        subset="turn"
    )
    turns = conversations.groupBy("conv_id", "turn").agg(
        F.min(F.struct("role", "text")).alias("said")
    )
    responses = turns.filter("said.role = 'assistant'").selectExpr(
        "conv_id", "turn", "said.text AS response"
    )
    prompts = turns.selectExpr(
        "conv_id", "try_add(turn, 1) AS turn", "said.text AS prompt"
    )
    instruction_pairs = responses.join(prompts, ["conv_id", "turn"], "left")
    examples = tokenize_instruction_pairs(
        instruction_pairs, load_corpus_tokenizer(tokenizer_dir)
    )
    return pack(
        chunk_examples(examples, limits, is_masked=True),
        limits,
        key=("conv_id", "turn", "start"),
    )
