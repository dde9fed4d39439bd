"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapeline.llm import ragged
from tapeline.llm.words import is_one_of
from tapeline.llm.workers import WordCache, resident

ID_TYPE = np.dtype("<u4")

_TEXTS_PER_CALL = 2048
_PUNCTUATION = b"!#$%&*,.:;?"
# UTF-8 lead bytes of all two-byte and three-byte whitespace characters.
_LEADS_TWO_BYTE_SPACE = b"\xc2"
_LEAD_THREE_BYTE_SPACE = b"\xe1\xe2\xe3"
_VALIDATION_TEXT = (
    "It's a  test,\n\nof 12.5%: Cafe\u0301\u00a0 one\ntwo... \u2003 three!! \t four \n"
)

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to vocabulary file ``name`` in ``directory`` (default: $TOKENIZER_DIR)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that produces the same ids but caches them per distinct word.

    Caching is only valid if no token spans a word and the whitespace or punctuation after it.
    Falls back to encoding full texts if the tokenizer is not byte-level or fails validation.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = WordCache(self._ids_of)
        self.by_word = self._splits_at_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if self.by_word:
            return self._encode_words(texts)
        return unpack_ids(self._ids_of(texts))

    def _splits_at_words(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        samples = pa.array(
            [_VALIDATION_TEXT, *(f"one  {token}  two" for token in added_tokens)]
        )
        is_byte_level = "ByteLevel" in repr(self._tokenizer.pre_tokenizer)
        expected_ids, _ = unpack_ids(self._ids_of(samples))
        return is_byte_level and np.array_equal(
            self._encode_words(samples)[0], expected_ids
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = ragged.from_bytes(texts)
        split_points = _find_word_ends(data, text_offsets)
        ids, word_offsets = unpack_ids(
            self._remembered(ragged.to_strings(data, split_points))
        )
        return ids, word_offsets[np.searchsorted(split_points, text_offsets)]

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist(),
                add_special_tokens=False,
            )
        ]
        offsets = ragged.bounds_of(np.fromiter(map(len, id_lists), np.int64))
        return ragged.to_blobs(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE), offsets
        )


def _find_word_ends(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find safe split points: text boundaries and word ends before whitespace or punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_one_of(data[1:], b" \n") & (data[:-1] > ord(" "))
    is_boundary[2:-1] &= ~is_one_of(data[:-2], _LEADS_TWO_BYTE_SPACE)
    is_boundary[3:-1] &= ~is_one_of(data[:-3], _LEAD_THREE_BYTE_SPACE)
    after_letter = is_one_of(data[:-1], string.ascii_letters.encode())
    is_boundary[1:-1] |= after_letter & is_one_of(data[1:], _PUNCTUATION)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def unpack_ids(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs of little-endian uint32 token ids into a flat array and offsets."""
    data, offsets = ragged.from_bytes(blobs)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _get_worker_encoder(definition: str) -> Encoder:
    # Spark already runs one worker per core, so tokenizer threads are unnecessary.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def make_document_encoder(spark: SparkSession, path: str, eos_token_id: int) -> Encode:
    """Build an executor-side function that encodes texts and appends ``eos_token_id`` to each.

    The vocabulary is read on the driver and broadcast, so executors need no copy of the file.
    """
    definition_bc = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = resident(_get_worker_encoder, definition_bc.value).encode(texts)
        return np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(
            len(offsets)
        )

    return encode
