"""Text utilities for Python workers: size-bounded batching and NumPy word and line spans."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from assaylens.llm.arrays import (
    sizes_to_bounds,
    slice_by_weight,
    run_bounds,
    mix64,
    expand_runs,
    window_hashes,
)
from assaylens.session import small_transfers as small_transfers

# ASCII whitespace. A word is a run of any other characters.
WHITE_SPACE = b" \t\n\v\f\r"

# Bytes of text that a task processes at a time. Texts are never split, so peak memory is a multiple
# of this value or of the longest text, whichever is larger.
BATCH_BYTES = 2 << 20
_BYTES_PER_ROW = 64

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `id` and `text`, so input columns cannot collide with intermediate ones."""
    return docs_df.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices that split `texts` into chunks of about `batch_bytes`."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, batch_bytes
    )


def release_memory() -> None:
    """Release unused memory to the OS so that reused workers do not hold it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def per_text(
    batch_fn: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to size-bounded batches of sanitized text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, batch_bytes):
                yield batch_fn(texts[row_slice])
        release_memory()

    return arrow_udf(process_batches, return_type)(sanitize_text(text))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input that is sorted by `keys` so that no group spans two batches.

    Yields each batch with its group boundaries. Groups must be bounded in size. Null keys compare
    equal.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        encoded_keys = (
            rows[key].dictionary_encode(null_encoding="encode") for key in keys
        )
        bounds = run_bounds(*(key.indices.to_numpy() for key in encoded_keys))[:-1]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        pending = [rows[bounds[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.record_batch(dict(fields)).to_struct_array()


def once_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for tasks that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast, so any objects it captures must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["build"])()
        return cache["result"]

    return get_or_create


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a translation table mapping each byte to its 1-based class id, or 0 if it has none."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


def concat_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8 with `terminator` after each, and return the bytes and offsets."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    sizes = pc.binary_length(texts).to_numpy() + len(terminator)
    return terminator.join([*parts, b""]), sizes_to_bounds(sizes)


class Spans(NamedTuple):
    """Byte ranges in a `TextBatch`. Spans `bounds[i]:bounds[i + 1]` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every `n` consecutive spans within the same text."""
        ngram_hashes = window_hashes(hashes, n)
        text_idx = self.owners
        start_idx = np.flatnonzero(text_idx[: len(ngram_hashes)] == text_idx[n - 1 :])
        return start_idx, ngram_hashes[start_idx]


class TextBatch:
    """A batch of newline-terminated texts stored in one contiguous byte string."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        content, self.bounds = concat_utf8(texts, b"\n")
        self.content = content.lower() if lower_ascii else content

    def classify(self, table: bytes) -> np.ndarray:
        """Return the class id of each byte, using a table from `build_byte_class_table`."""
        return np.frombuffer(self.content.translate(table), np.uint8)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_values`."""
        return self.classify(build_byte_class_table(byte_values)).view(bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of words delimited by `WHITE_SPACE`."""
        return self.runs(~self.among(WHITE_SPACE))

    def lines(self) -> Spans:
        """Return the spans of newline-delimited lines, including empty ones."""
        ends = np.flatnonzero(self.among(b"\n"))
        starts = np.append(0, ends[:-1] + 1)
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full byte range, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        sums = mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

        long_spans = np.flatnonzero(lengths > 8)
        span_idx, chunk_idx = expand_runs((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[span_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[starts[span_idx] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        np.add.at(sums, span_idx, mix64(chunks ^ mix64(offsets)))
        return mix64(sums + lengths.view(np.uint64))

    def hashed_words(self) -> tuple[Spans, np.ndarray]:
        """Return the word spans and their hashes."""
        words = self.words()
        return words, self.hashes(words.starts, words.ends)
