"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

A token id sequence is stored as a binary value of little-endian unsigned 32-bit integers. Spark can shuffle and slice
it without per-element overhead, and ``numpy.frombuffer(value, "<u4")`` reads it without copying.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlens.llm.frames import make_text_udf
from emberlens.llm.ragged import lengths_to_offsets, to_binary
from emberlens.llm.words import WordCache, Words

ID_TYPE = "<u4"
ID_BYTES = 4

_TEXTS_PER_CALL = 64

# Preprocessing used by lowercasing BPE tokenizers with an end-of-word suffix. It drops whitespace and splits letters
# from punctuation before any merge, so a word's token ids do not depend on its context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin letters that remain letters after NFC and lowercasing (U+0130 does not), then an optional full stop or comma.
_PLAIN_WORD_PATTERN = (
    "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+[.,]?$"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A serialisable tokenizer definition that is sent to executors, along with its end-of-text token id."""

    definition: str
    id_count: int
    is_wordwise: bool
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> Tokenizer:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        is_wordwise = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORDWISE_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORDWISE_PRE_TOKENIZERS}
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )
        id_count = max(
            tokenizers.Tokenizer.from_str(definition).get_vocab_size(), end_id + 1
        )
        return cls(definition, id_count, is_wordwise, end_id)

    def token_ids(self, text: Column) -> Column:
        """Encode the full text without adding special tokens, then append ``end_id``. Null is treated as empty."""
        return make_text_udf(lambda: Encoder(self), "binary", F.make_valid_utf8(text))


class Encoder:
    """A per-task tokenizer instance. Caches token ids by word when that gives identical results."""

    def __init__(self, tokenizer: Tokenizer):
        self._library = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._library.no_truncation()
        self._library.no_padding()
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end = np.array([tokenizer.end_id], ID_TYPE).tobytes()
        self._cache = WordCache(self._encode_parts) if tokenizer.is_wordwise else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            words = Words.of(texts)
            ids_per_word = self._encode_words(words.vocabulary).take(words.codes)
            ids = pc.binary_join(
                pa.ListArray.from_arrays(words.bounds, ids_per_word), b""
            )
        else:
            ids = self._encode_texts(texts.fill_null(""))
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode a plain word's letters and punctuation separately, so 'Word,' and 'word' share a cache entry."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(is_plain, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words)
        has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, -1), ""
        )
        encoded = [parts.dictionary_encode() for parts in (stems, punctuation)]
        stem_ids = self._cache(encoded[0].dictionary).take(encoded[0].indices)
        punctuation_ids = self._encode_texts(encoded[1].dictionary).take(
            encoded[1].indices
        )
        return pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Encode word parts. Lowercase ASCII words skip preprocessing, which is two thirds of the encoding time."""
        is_normalized = pc.match_substring_regex(parts, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        tokenize = self._library.model.tokenize
        fast_path_ids = _pack_token_ids(
            [
                [token.id for token in tokenize(part)]
                for part in _to_numpy_strings(parts.filter(is_normalized))
            ]
        )
        all_ids = pa.concat_arrays(
            [self._encode_texts(parts.filter(~is_normalized)), fast_path_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_normalized, kind="stable")))

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        batches = batched(_to_numpy_strings(texts), _TEXTS_PER_CALL)
        encoded = (
            self._library.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        return _pack_token_ids(
            [encoding.ids for encoding in chain.from_iterable(encoded)]
        )


def _to_numpy_strings(texts: pa.Array) -> np.ndarray:
    return texts.to_numpy(zero_copy_only=False)


def _pack_token_ids(id_lists: list[list[int]]) -> pa.Array:
    return to_binary(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
        lengths_to_offsets([len(ids) for ids in id_lists]),
    )
