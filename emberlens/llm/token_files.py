"""Store a tokenised corpus as a folder of seekable Zstandard files with random access to individual documents.

Tasks write directly to the folder, which must be on a file system that PyArrow can access from every executor.
Each task attempt uses unique file names, and the ``manifest.parquet`` table lists only the files from attempts that
Spark accepted. The manifest is written last, so readers never see partial output.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.frames import arrow_schema, iter_slices
from emberlens.llm.ragged import lengths_to_offsets, to_binary
from emberlens.llm.seekable import FrameReader, FrameWriter
from emberlens.llm.tokenization import ID_TYPE, Encoder, Tokenizer
from emberlens.operators.ordering import with_running_total
from emberlens.sources import files
from emberlens.sources.tables import read_published, table_path
from emberlens.workspace import SizedTable, releasing_stages

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "task int, number int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_WRITE_BUFFER_BYTES = 1 << 20


@releasing_stages
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Tokenise each text without truncation, write the token ids in ``doc_id`` order and return the manifest.

    Token ids are stored in 16 bits if the vocabulary fits. The writer rolls over to a new file after the document
    that reaches ``file_bytes``. A null or empty text is stored as just the end-of-text token. Rows with the same
    ``doc_id`` are all stored consecutively; rows with a null ``doc_id`` cannot be looked up and are dropped. Empty
    input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, table_path(folder, _MANIFEST)):
        raise FileExistsError(f"{folder} holds token files already.")
    uri = files.qualify_path(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    id_bytes = 2 if tokenizer.id_count <= 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = _tokenize_batches(batches, Encoder(tokenizer))
        file_system, path = _resolve_file_system(uri)
        file_system.create_dir(path)
        for file_index, first_doc in enumerate(documents):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
            with file_system.open_output_stream(
                f"{path}/{name}", None, _WRITE_BUFFER_BYTES
            ) as sink:
                writer = FrameWriter(sink, id_bytes, level)
                for doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, ids)
                    if writer.size >= file_bytes:
                        break
                writer.finish()
            row = (
                partition_id,
                file_index,
                name,
                writer.doc_ids[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.tokens,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    sort_keys = ["doc_id", F.xxhash64("text")]
    written = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest = with_running_total(
        SizedTable.staged(written), [], ["task", "number"], "n_tokens"
    )
    manifest.withColumnRenamed("before", "start").drop("total").write.parquet(
        table_path(folder, _MANIFEST)
    )
    return read_published(spark, folder, _MANIFEST)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all stored documents, or only those in ``doc_ids``.

    Each row has ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Only files whose id range contains a requested id are opened, and only the requested frames are read and
    decompressed. Unknown ids are ignored. A frame checksum mismatch fails the job.
    """
    manifest = read_published(spark, folder, _MANIFEST)
    uri = files.qualify_path(spark, folder)
    schema = arrow_schema(_DOCUMENT_SCHEMA)
    requested_ids = None if doc_ids is None else np.sort(np.fromiter(doc_ids, np.int64))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids_in_range = (
                None
                if requested_ids is None
                else _values_in_range(
                    requested_ids, entry["first_doc_id"], entry["last_doc_id"]
                )
            )
            if ids_in_range is not None and not len(ids_in_range):
                continue
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                reader = FrameReader(source)
                frames = (
                    np.arange(len(reader.doc_ids))
                    if ids_in_range is None
                    else np.flatnonzero(np.isin(reader.doc_ids, ids_in_range))
                )
                for run, ids in reader.read(frames):
                    starts, lengths = (
                        reader.token_bounds[run],
                        reader.token_bounds[run + 1] - reader.token_bounds[run],
                    )
                    token_ids = to_binary(
                        ids.astype(ID_TYPE), lengths_to_offsets(lengths)
                    )
                    columns = [
                        reader.doc_ids[run],
                        entry["start"] + starts,
                        lengths,
                        token_ids,
                    ]
                    yield pa.record_batch(columns, schema=schema)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encode: Encoder
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch.columns):
            encoded = encode(batch["text"][row_slice]).to_numpy(zero_copy_only=False)
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                yield doc_id, np.frombuffer(ids, ID_TYPE)


def _values_in_range(sorted_values: np.ndarray, low: int, high: int) -> np.ndarray:
    return sorted_values[
        np.searchsorted(sorted_values, low) : np.searchsorted(
            sorted_values, high, side="right"
        )
    ]


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
