"""Count the words and n-grams of a corpus and store them in sharded hash arrays.

Tasks pre-aggregate their counts and shuffle them as one compressed block per shard. Shard count and
size scale with the corpus, so that blocks stay large enough to compress well and each shard fits in
the memory of the task that merges and writes it. A shard file depends only on its counts, so task
retries are idempotent.

Words are assigned ids first, with lower ids for more frequent words. N-grams are partitioned by
their rarest word, which co-locates them with most of their lower-order n-grams. N-grams containing
only frequent words are partitioned by their own hash to avoid skew.
"""

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from assaylens.llm.arrays import (
    sizes_to_bounds,
    factorize,
    narrowed,
    positions_by_value,
    row_hashes,
    run_bounds,
    run_sums,
    expand_runs,
)
from assaylens.llm.hash_arrays import ShardedHashMap, write_shard
from assaylens.llm.texts import TextBatch, slice_by_bytes

# Id 0 is reserved for unknown words and id 1 for start-of-text padding. Known tokens follow.
_START_ID, _FIRST_WORD_ID = 1, 2
# Sentinel word hash that marks the end of a text.
_END_HASH = 0

_MIN_SHARD_BYTES = 6 << 20
# With less input text per block than this, block overhead outweighs the cost of the counts.
_TEXT_BYTES_PER_BLOCK = 12 << 10

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "n_rows": pa.int64(),
        "planes": pa.list_(pa.list_(pa.binary())),
        "summary": pa.list_(pa.int64()),
    }
)


class Tally(NamedTuple):
    """A table of equal-length columns: a composite key and the counts for that key."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def merged(self) -> tuple[np.ndarray, "Tally"]:
        """Sum the counts by key, returning the sorted key hashes and the aggregated tally."""
        hashes = row_hashes(self.keys)
        order = np.argsort(hashes)
        bounds = run_bounds(hashes[order])
        first_indices = order[bounds[:-1]]
        sums = [narrowed(run_sums(column[order], bounds)) for column in self.counts]
        return hashes[first_indices], Tally(
            [narrowed(key[first_indices]) for key in self.keys], sums
        )


def encode_blocks(tally: Tally, shards: np.ndarray) -> pa.RecordBatch:
    """Encode one row per shard, splitting columns into byte planes for better compression."""
    zstd, rows = pa.Codec("zstd"), []
    for shard, indices in positions_by_value(shards):
        columns = [column[indices] for column in (*tally.keys, *tally.counts)]
        transposed = [
            column.view(np.uint8).reshape(len(column), -1).T for column in columns
        ]
        planes = [
            [zstd.compress(plane.tobytes(), asbytes=True) for plane in column]
            for column in transposed
        ]
        rows.append({"shard": shard, "n_rows": len(indices), "planes": planes})
    return pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def decode_blocks(blocks: pa.Table, n_keys: int, n_counts: int) -> Tally:
    """Decode and concatenate the rows of all `blocks`, preserving their order."""
    zstd = pa.Codec("zstd")
    column_chunks = [[np.zeros(0, np.uint8)] for _ in range(n_keys + n_counts)]
    for block in blocks.select(["n_rows", "planes"]).drop_null().to_pylist():
        for chunks, planes in zip(column_chunks, block["planes"]):
            raw_planes = [
                np.frombuffer(zstd.decompress(p, block["n_rows"]), np.uint8)
                for p in planes
            ]
            chunks.append(
                np.column_stack(raw_planes).view(f"u{len(raw_planes)}").ravel()
            )
    columns = [np.concatenate(chunks) for chunks in column_chunks]
    return Tally(columns[:n_keys], columns[n_keys:])


def _summary_row(shard: int, stats: Sequence[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "summary": [*map(int, stats)]}], BLOCK_SCHEMA
    )


def text_bytes_per_shard(corpus_bytes: int, max_shard_bytes: int) -> int:
    """Return the bytes of input text per shard, which is also the batch size for counting.

    Each batch is split across all shards, so scaling it with the square root of the corpus size
    keeps the block size constant.
    """
    target_bytes = math.isqrt(corpus_bytes * _TEXT_BYTES_PER_BLOCK)
    return min(max(target_bytes, _MIN_SHARD_BYTES), max_shard_bytes)


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or coalesce batches with a `text` column into batches of about `batch_bytes`."""
    buffered, n_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], batch_bytes // 16 + 1):
            buffered.append(batch[row_slice])
            n_bytes += buffered[-1].nbytes
            if n_bytes >= batch_bytes:
                yield pa.concat_batches(buffered)
                buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.Array]:
    """Yield the `text` column in arrays of about `batch_bytes`."""
    return (batch["text"] for batch in rebatch_by_bytes(batches, batch_bytes))


def _count_into_blocks(
    texts: DataFrame,
    count_fn: Callable[[pa.Array], pa.RecordBatch],
    n_shards: int,
    batch_bytes: int,
) -> DataFrame:
    """Count all texts into blocks, adding an empty summary per shard so that each gets a file."""
    blocks = texts.mapInArrow(
        lambda batches: map(count_fn, iter_text_batches(batches, batch_bytes)),
        from_arrow_schema(BLOCK_SCHEMA),
    )
    placeholders = texts.sparkSession.range(n_shards).selectExpr(
        "int(id) shard", "array() summary"
    )
    return blocks.unionByName(placeholders, allowMissingColumns=True)


def _map_shards(
    blocks: DataFrame, write_fn: Callable[[pa.Table], pa.Table], n_shards: int
) -> DataFrame:
    """Apply `write_fn` to the blocks of each shard, using one task per shard."""
    partitioned = blocks.repartitionById(n_shards, "shard")
    return partitioned.groupBy("shard").applyInArrow(write_fn, blocks.schema)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of lowercased words and end markers, and the token count per text."""
    words, hashes = TextBatch(texts, lower_ascii=True).hashed_words()
    return np.insert(hashes, words.bounds[1:], _END_HASH), words.counts + 1


@dataclass(frozen=True)
class Vocabulary:
    """Size statistics and sharding parameters of a stored vocabulary."""

    n_tokens: int
    n_distinct: int
    n_shards: int
    shard_bytes: int
    first_rare_id: int

    def shards(self, ngrams: Sequence[np.ndarray], hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram, given its id columns and their `row_hashes`."""
        rarest_ids = functools.reduce(np.maximum, ngrams).astype(np.uint64)
        return (
            np.where(rarest_ids >= self.first_rare_id, rarest_ids, hashes)
            % self.n_shards
        )


class Tokens(NamedTuple):
    """A batch of texts as a flat array of token ids, with padding before each text."""

    ids: np.ndarray
    # For non-padding tokens only: positions in `ids`, training counts and text boundaries.
    places: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def padded(
        cls, token_ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray, padding: int
    ) -> "Tokens":
        """Insert `padding` start ids before each text, given the token counts in `sizes`."""
        positions = np.arange(len(token_ids)) + (expand_runs(sizes)[0] + 1) * padding
        ids = np.full(positions[-1] + 1, _START_ID)
        ids[positions] = token_ids
        return cls(narrowed(ids), positions, counts, sizes_to_bounds(sizes))

    def ngrams(self, n: int) -> list[np.ndarray]:
        """Return the n-gram ending at each position of `ids`, as `n` id columns."""
        return [np.roll(self.ids, shift) for shift in reversed(range(n))]


class StoredWords:
    """Reader for the output of `count_words` in a local folder."""

    def __init__(self, folder: str, vocabulary: Vocabulary):
        self._table = ShardedHashMap(folder, 2)
        self._n_shards = vocabulary.n_shards

    def tokens(self, texts: pa.Array, padding: int) -> Tokens:
        """Tokenize `texts` into words and end markers, looking up each distinct token once."""
        hashes, sizes = _hash_tokens(texts)
        unique_indices, codes = factorize(hashes)
        keys = row_hashes([hashes[unique_indices]])
        token_ids, counts = self._table.look_up(keys % self._n_shards, keys).T
        return Tokens.padded(token_ids.take(codes), counts.take(codes), sizes, padding)


def counts_per_ngram(n: int, order: int) -> int:
    """Return the number of count columns stored per n-gram in a model of the given `order`."""
    return 1 if n == order else 5


class StoredNgrams:
    """Reader for the output of `count_ngrams` in a local folder."""

    def __init__(self, folder: str, vocabulary: Vocabulary, order: int):
        self._vocabulary = vocabulary
        self._tables = {
            n: ShardedHashMap(f"{folder}/{n}", counts_per_ngram(n, order))
            for n in range(1, order + 1)
        }

    def counts(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the stored counts of each n-gram, or zeros if it is missing.

        Unigrams repeat often enough to be worth deduplicating before the lookup.
        """
        if len(ngrams) > 1:
            return self._look_up(ngrams)
        unique_indices, codes = factorize(ngrams[0])
        return self._look_up([ngrams[0][unique_indices]]).take(codes, axis=0)

    def _look_up(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        hashes = row_hashes(ngrams)
        return self._tables[len(ngrams)].look_up(
            self._vocabulary.shards(ngrams, hashes), hashes
        )


def count_words(texts: DataFrame, folder: str, max_shard_bytes: int) -> Vocabulary:
    """Write the id and count of each distinct token in the `text` column to `folder`."""
    n_bytes = texts.agg(F.sum(octet_length("text") + 2)).first()[0] or 0
    shard_bytes = text_bytes_per_shard(n_bytes, max_shard_bytes)
    n_shards = n_bytes // shard_bytes + 1
    max_rare_word_count = shard_bytes // 256

    def count_batch(batch: pa.Array) -> pa.RecordBatch:
        token_hashes, _ = _hash_tokens(batch)
        hashes, tally = Tally(
            [token_hashes], [np.ones(len(token_hashes), np.uint8)]
        ).merged()
        return encode_blocks(tally, hashes % n_shards)

    def merge_and_write(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        hashes, (_, [counts]) = decode_blocks(blocks, 1, 1).merged()
        ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
        ids = _FIRST_WORD_ID + ranks * n_shards + shard
        write_shard(folder, shard, hashes, [ids, counts], whole_keys=True)
        stats = counts.sum(), len(counts), np.sum(counts > max_rare_word_count)
        return pa.table(_summary_row(shard, stats))

    blocks = _count_into_blocks(texts, count_batch, n_shards, shard_bytes)
    summaries = _map_shards(blocks, merge_and_write, n_shards)
    totals = summaries.selectExpr(
        "sum(summary[0])", "sum(summary[1])", "max(summary[2])"
    )
    n_tokens, n_distinct, max_frequent_per_shard = totals.first()
    first_rare_id = _FIRST_WORD_ID + max_frequent_per_shard * n_shards
    return Vocabulary(n_tokens, n_distinct, n_shards, shard_bytes, first_rare_id)


def _lower_order_counts(ngrams: Tally) -> Tally:
    """Return the counts that distinct n-grams contribute to their suffixes and their contexts."""
    observed = ngrams.counts[0] > 0
    ids = [key[observed] for key in ngrams.keys]
    count = ngrams.counts[0][observed]
    zeros = np.zeros(len(count), np.uint8)
    suffix_counts = [zeros + 1, zeros, zeros, zeros, zeros]
    context_counts = [zeros, count, count == 1, count == 2, count > 2]
    return Tally(
        [np.concatenate(pair) for pair in zip(ids[1:], ids[:-1])],
        [np.concatenate(pair) for pair in zip(suffix_counts, context_counts)],
    )


def count_ngrams(
    texts: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    load_words: Callable[[], StoredWords],
    order: int,
) -> list[list[int]]:
    """Write all n-grams of the `text` column up to `order`, with the counts needed for smoothing.

    Highest-order n-grams store their raw count. Lower-order n-grams store their continuation count
    (the number of distinct preceding tokens). As contexts, they also store the total count of the
    n-grams that extend them, and how many of those have a count of 1, 2, or more.

    Returns one list per order, starting with unigrams: the total count, followed by the number of
    n-grams with a count of 1, 2, 3, 4, or more.
    """

    def merge_and_encode(tally: Tally) -> pa.RecordBatch:
        hashes, merged = tally.merged()
        return encode_blocks(merged, vocabulary.shards(merged.keys, hashes))

    def count_batch(batch: pa.Array) -> pa.RecordBatch:
        tokens = load_words().tokens(batch, padding=order - 1)
        ngrams = [ids[tokens.places] for ids in tokens.ngrams(order)]
        return merge_and_encode(Tally(ngrams, [np.ones(len(tokens.places), np.uint8)]))

    def make_shard_writer(n: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_write(blocks: pa.Table) -> pa.Table:
            shard = blocks["shard"][0].as_py()
            hashes, tally = decode_blocks(
                blocks, n, counts_per_ngram(n, order)
            ).merged()
            write_shard(f"{folder}/{n}", shard, hashes, tally.counts, whole_keys=False)
            count_of_counts = np.bincount(
                np.minimum(tally.counts[0], 5).astype(int), minlength=6
            )[1:]
            higher_order_stats = blocks["summary"].drop_null()[0].as_py()
            summary = _summary_row(
                shard, [tally.counts[0].sum(), *count_of_counts, *higher_order_stats]
            )
            lower_order_blocks = (
                [merge_and_encode(_lower_order_counts(tally))] if n > 1 else []
            )
            return pa.Table.from_batches([summary, *lower_order_blocks])

        return merge_and_write

    blocks = _count_into_blocks(
        texts, count_batch, vocabulary.n_shards, vocabulary.shard_bytes
    )
    for n in range(order, 0, -1):
        blocks = _map_shards(blocks, make_shard_writer(n), vocabulary.n_shards)
    totals = blocks.select(posexplode("summary")).groupBy("pos").sum("col").collect()
    return np.reshape([total for _, total in sorted(totals)], (order, -1)).tolist()
