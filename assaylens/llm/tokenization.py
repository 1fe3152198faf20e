"""Tokenization with a word-level cache that avoids re-encoding repeated words."""

import itertools
import os
import string
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from assaylens.llm.texts import build_byte_class_table, concat_utf8, once_per_worker
from assaylens.storage import read_bytes

# Bytes of text to encode per batch. Each batch costs one scan of the cached words.
ENCODE_BATCH_BYTES = 8 << 20
CACHE_BYTES = 48 << 20
# `tokenizers` is fastest when the output of each call fits in the CPU cache.
_TEXTS_PER_CALL = 32

_OTHER, _LETTER, _OTHER_VISIBLE, _SPACE, _BREAK = range(5)
# UTF-8 lead bytes of non-ASCII characters that cannot be whitespace.
_VISIBLE_UTF8_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_BYTE_CLASSES = build_byte_class_table(
    string.ascii_letters.encode(),
    _VISIBLE_UTF8_LEAD_BYTES,
    b" ",
    b'\n\r\t.,;:!?")*#$%&',
)

# Covers every kind of word boundary. Used to check that splitting does not change the token ids.
_PROBE_TEXT = (
    'Word, wordé.  "It\'s 12"\nnew\tline: end!) élan 字 a*b; why?\r\n\n last. '
)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of words and each text's offsets into it.

    Splits occur before the space that precedes a word, and between a letter and any punctuation
    or line break that follows it. Common pre-tokenizers split at these positions too.
    """
    data, text_offsets = concat_utf8(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_class == _SPACE) & (
        (next_class == _LETTER) | (next_class == _OTHER_VISIBLE)
    )
    is_boundary[1:-1] |= (current_class == _LETTER) & (next_class >= _SPACE)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string(), len(word_offsets) - 1, buffers
    ), np.searchsorted(word_offsets, text_offsets)


def never_cut(token: str) -> bool:
    """Return whether word splitting leaves a special token intact in any context."""
    return _split_into_words(pa.array([f"{token}a"]))[0][0].as_py().startswith(token)


class WordCache:
    """Encodes texts word by word, calling `encode_words` only on cache misses.

    When the cache exceeds `max_bytes`, it evicts the most recently added half of its words, which
    are mostly rare ones.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = _split_into_words(texts)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            first_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[first_half], self._ids[first_half]
        dict_encoded = words.dictionary_encode()
        # Hashing the batch's words and probing with the cached ones is cheaper than the reverse.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])

        ids_per_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def get_max_token_id(path: str) -> int:
    """Return the highest token id in the vocabulary of the `tokenizers` file at `path`."""
    return max(Tokenizer.from_buffer(read_bytes(path)).get_vocab().values())


def _build_text_encoder(
    tokenizer_json: bytes, cache_bytes: int
) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: Sequence[str]) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for batch in itertools.batched(texts, _TEXTS_PER_CALL):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.int32))

    cache = WordCache(encode_uncached, cache_bytes)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if all(map(never_cut, special_tokens)) and cache.encode(
        pa.array([_PROBE_TEXT])
    ) == encode_uncached([_PROBE_TEXT]):
        return cache.encode
    return lambda texts: encode_uncached(texts.to_pylist())


def build_batch_encoder(
    spark: SparkSession, path: str, cache_bytes: int = CACHE_BYTES
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts on executors with the `tokenizers` file at `path`.

    No special tokens are added, and nothing is truncated or padded.
    """
    tokenizer_json = read_bytes(path)
    get_encoder = once_per_worker(
        spark, lambda: _build_text_encoder(tokenizer_json, cache_bytes)
    )
    return lambda texts: get_encoder()(texts)
