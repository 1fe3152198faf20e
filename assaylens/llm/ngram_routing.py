"""Distributed n-gram lookups for models that are too large for one machine.

Texts are materialized as chunks of token ids. Each chunk sends each shard a compressed request
block with the hashes of its distinct n-grams, so even the most frequent n-gram is requested only
once per chunk. A task serves lookups from one shard at a time. Responses preserve request order, so
they need no keys, and are regrouped with their chunk in a task whose size depends on that chunk.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from assaylens.llm.arrays import factorize, narrowed, row_hashes
from assaylens.llm.hash_arrays import ShardedHashMap
from assaylens.llm.ngram_counts import (
    BLOCK_SCHEMA,
    StoredWords,
    Tally,
    Tokens,
    Vocabulary,
    decode_blocks,
    rebatch_by_bytes,
    counts_per_ngram,
    encode_blocks,
)
from assaylens.storage import materialize

# Maps n-grams, given as id columns, to their stored counts, or to zeros if they are missing.
type CountsOf = Callable[[Sequence[np.ndarray]], np.ndarray]

# `n` is a block's n-gram length. A chunk's token block has n = 0 and carries text ids and sizes.
_ROUTED_SCHEMA = pa.schema(
    [
        *BLOCK_SCHEMA,
        ("chunk", pa.string()),
        ("n", pa.int32()),
        ("text_ids", pa.list_(pa.int64())),
        ("text_sizes", pa.list_(pa.int64())),
    ]
)


def _add_routing_columns(blocks: pa.RecordBatch, **labels: object) -> pa.RecordBatch:
    fields = list(_ROUTED_SCHEMA)[len(BLOCK_SCHEMA) :]
    routing_columns = [
        pa.array([labels.get(field.name)] * len(blocks), field.type) for field in fields
    ]
    return pa.record_batch([*blocks.columns, *routing_columns], _ROUTED_SCHEMA)


def _encode_single_block(columns: Sequence[np.ndarray], shard: int) -> pa.RecordBatch:
    return encode_blocks(
        Tally([], [*map(narrowed, columns)]), np.full(len(columns[0]), shard)
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _routing_key(block: pa.RecordBatch) -> tuple[int, int]:
    return block["shard"][0].as_py(), block["n"][0].as_py()


@dataclass(frozen=True)
class RoutedNgrams:
    """Distributed reader for the output of `count_ngrams` in the shared `folder`."""

    folder: str
    vocabulary: Vocabulary
    order: int

    def per_text(
        self,
        texts: DataFrame,
        load_words: Callable[[], StoredWords],
        compute_fn: Callable[[Tokens, CountsOf], pa.StructArray],
        result_schema: str,
    ) -> DataFrame:
        """Return the id and the fields produced by `compute_fn` for each (`id`, `text`) row."""

        def compute_chunk(blocks: pa.Table) -> pa.Table:
            token_block = blocks.filter(pc.field("n") == 0)
            results = compute_fn(
                self._tokens(token_block), lambda ngrams: self._answered(blocks, ngrams)
            )
            return pa.Table.from_struct_array(results).add_column(
                0, "id", token_block["text_ids"][0].values
            )

        # Materialize the chunks so that a retried task sends identical requests.
        schema = from_arrow_schema(_ROUTED_SCHEMA)
        chunks = materialize(
            texts.mapInArrow(
                lambda batches: self._chunks(batches, load_words()), schema
            )
        )
        responses = (
            chunks.mapInArrow(self._ask, schema)
            .repartitionById(self.vocabulary.n_shards, "shard")
            .sortWithinPartitions("shard", "n")
            .mapInArrow(self._answer, schema)
        )
        return (
            chunks.union(responses)
            .groupBy("chunk")
            .applyInArrow(compute_chunk, f"id long, {result_schema}")
        )

    def _chunks(
        self, batches: Iterator[pa.RecordBatch], words: StoredWords
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, self.vocabulary.shard_bytes):
            tokens = words.tokens(batch["text"], padding=0)
            block = _encode_single_block([tokens.ids, tokens.counts], shard=0)
            text_metadata = {
                "text_ids": batch["id"].to_pylist(),
                "text_sizes": np.diff(tokens.bounds),
            }
            yield _add_routing_columns(
                block, chunk=uuid.uuid4().hex, n=0, **text_metadata
            )

    def _tokens(self, chunk: pa.Table | pa.RecordBatch) -> Tokens:
        sizes = chunk["text_sizes"][0].values.to_numpy()
        return Tokens.padded(
            *decode_blocks(chunk, 0, 2).counts, sizes, padding=self.order - 1
        )

    def _questions(
        self, ngrams: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and shard of each distinct n-gram, and each input's index into them."""
        hashes = row_hashes(ngrams)
        unique_indices, codes = factorize(hashes)
        shards = self.vocabulary.shards(
            [ids[unique_indices] for ids in ngrams], hashes[unique_indices]
        )
        return hashes[unique_indices], narrowed(shards), codes

    def _ask(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_single_rows(chunks):
            tokens = self._tokens(chunk)
            chunk_id = chunk["chunk"][0].as_py()
            for n in range(1, self.order + 1):
                hashes, shards, _ = self._questions(tokens.ngrams(n))
                yield _add_routing_columns(
                    encode_blocks(Tally([hashes], []), shards), chunk=chunk_id, n=n
                )

    def _answer(self, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, n), blocks in itertools.groupby(
            _iter_single_rows(requests), _routing_key
        ):
            table = ShardedHashMap(
                f"{self.folder}/{n}", counts_per_ngram(n, self.order)
            )
            for block in blocks:
                [hashes] = decode_blocks(block, 1, 0).keys
                rows = table.look_up(np.full(len(hashes), shard), hashes)
                yield _add_routing_columns(
                    _encode_single_block(rows.T, shard),
                    chunk=block["chunk"][0].as_py(),
                    n=n,
                )

    def _answered(self, blocks: pa.Table, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        _, shards, codes = self._questions(ngrams)
        responses = blocks.filter(pc.field("n") == len(ngrams)).sort_by("shard")
        columns = decode_blocks(
            responses, 0, counts_per_ngram(len(ngrams), self.order)
        ).counts
        rows = np.empty((len(shards), len(columns)), np.int64)
        rows[np.argsort(shards, kind="stable")] = np.column_stack(columns)
        return rows.take(codes, axis=0)
