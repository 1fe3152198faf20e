"""Write a corpus as binary shards of packed token ids that a trainer can memory-map.

Each task packs its own partition using best-fit decreasing, so tokens are never shuffled. A shard
is a directory with three NumPy files:

- `input_ids.npy` has one row of `capacity` token ids per sequence, padded with `end_id`.
- `position_ids.npy` has the same shape, with positions restarting at 0 in each segment.
- `cu_seqlens.npy` has the cumulative segment lengths over the flattened rows, as expected by
  variable-length attention. A segment is either a document piece or a row's padding.

A fourth file, `pieces.arrow`, is a manifest of piece locations and is written last. Shard names
combine the partition id, the shard number within the partition and a digest of the input, so
retried tasks and resumed runs skip completed shards without tokenizing them again. The `index`
table of all pieces is committed at the end, and only the shards it lists are part of the output.

Pieces of equal length keep their input order. Columns other than the id and text are ignored.
Empty input produces an empty index and no shards.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from assaylens.llm.arrays import sizes_to_bounds, narrowed, expand_runs
from assaylens.llm.bin_plans import SlotRange, best_fit_decreasing, assign_slots
from assaylens.llm.packing import PIECE_FIELDS, split_into_pieces
from assaylens.llm.texts import (
    select_id_and_text,
    concat_utf8,
    sanitize_text,
    slice_by_bytes,
)
from assaylens.llm.tokenization import (
    ENCODE_BATCH_BYTES,
    build_batch_encoder,
    get_max_token_id,
)
from assaylens.sinks.store import Store
from assaylens.storage import find_file, publish_file, qualify_path, read_bytes

_INDEX_SCHEMA = f"doc_id long, {PIECE_FIELDS}, shard string, row long, offset long"


def _compute_piece_offsets(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's offset in the flattened rows, keeping equal-length pieces in order."""
    plan = best_fit_decreasing(Counter(lengths.tolist()), capacity)
    slots = SlotRange(*np.array(sorted(assign_slots(plan))).T)
    range_idx, rank_in_range = expand_runs(slots.end_rank - slots.first_rank)
    row_in_range, slot_in_row = np.divmod(rank_in_range, slots.per_sequence[range_idx])
    rows = slots.first_sequence[range_idx] + row_in_range
    offsets = slots.first_offset[range_idx] + slot_in_row * slots.length[range_idx]
    flat_offsets = np.empty(len(lengths), np.int64)
    flat_offsets[np.argsort(lengths, kind="stable")] = rows * capacity + offsets
    return flat_offsets


def _iter_shard_inputs(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, config_hash: bytes
) -> Iterator[tuple[str, list[pa.RecordBatch]]]:
    """Yield `(digest, chunks)` per shard. The digest covers the input rows and `config_hash`."""
    chunks, hasher = [], hashlib.sha256(config_hash)
    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["text"], min(ENCODE_BATCH_BYTES, shard_bytes)
        ):
            chunks.append(chunk := batch[row_slice])
            for payload in (
                repr(chunk["id"].to_pylist()).encode(),
                *concat_utf8(chunk["text"]),
            ):
                hasher.update(payload)
            if sum(buffered.nbytes for buffered in chunks) >= shard_bytes:
                yield hasher.hexdigest()[:32], chunks
                chunks, hasher = [], hashlib.sha256(config_hash)
    if chunks:
        yield hasher.hexdigest()[:32], chunks


def _write_shard(
    folder: str,
    shard_name: str,
    pieces: pa.RecordBatch,
    token_ids: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    """Pack and write a shard from the pieces' concatenated `token_ids`, and return its index rows."""
    lengths = pieces["length"].to_numpy()
    flat_offsets = _compute_piece_offsets(lengths, capacity)
    padded_size = (flat_offsets.max() // capacity + 1) * capacity
    cu_seqlens = np.unique(
        np.concatenate([flat_offsets, flat_offsets + lengths, [padded_size]])
    ).astype(np.int32)

    input_ids = np.full(padded_size, end_id, token_ids.dtype)
    position_range = narrowed(np.arange(capacity))
    for start, piece in zip(
        flat_offsets.tolist(), np.split(token_ids, np.cumsum(lengths)[:-1])
    ):
        input_ids[start : start + len(piece)] = piece
    position_ids = np.concatenate(
        [position_range[:length] for length in np.diff(cu_seqlens).tolist()]
    )

    arrays = {
        "input_ids": input_ids.reshape(-1, capacity),
        "position_ids": position_ids.reshape(-1, capacity),
        "cu_seqlens": cu_seqlens,
    }
    for name, array in arrays.items():
        with publish_file(f"{folder}/shards/{shard_name}/{name}.npy") as file:
            np.save(file, array)

    rows, offsets = np.divmod(flat_offsets, capacity)
    locations = {
        "shard": pa.repeat(shard_name, len(flat_offsets)),
        "row": rows,
        "offset": offsets,
    }
    return pa.record_batch(dict(zip(pieces.column_names, pieces.columns)) | locations)


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    shard_bytes: int = 20 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to `folder` and return the index.

    `tokenizer_path` points to a `tokenizers` file. Documents are split only if they exceed
    `capacity`, and no tokens are dropped. Null and empty texts are encoded as just `end_id`.
    Duplicate rows and rows with a null id are written like any other. A shard is flushed once its
    input reaches `shard_bytes`. Interrupted runs resume, and completed output is never overwritten.
    """
    spark = docs_df.sparkSession
    store = Store(docs_df.sparkSession, folder)
    if "index" in store.snapshot():
        raise FileExistsError(f"{folder} already holds finished shards")
    folder, encode = store.folder, build_batch_encoder(spark, tokenizer_path)
    token_dtype = np.min_scalar_type(max(get_max_token_id(tokenizer_path), end_id))
    config_hash = hashlib.sha256(
        read_bytes(tokenizer_path) + b" %d %d" % (capacity, end_id)
    ).digest()

    def tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        pieces = split_into_pieces(encode(batch["text"]), capacity, end_id)
        doc_ids = batch["id"].take(expand_runs(pieces.counts)[0])
        return pa.record_batch({"doc_id": doc_ids} | pieces.fields), pieces.ids.astype(
            token_dtype
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_idx, (digest, chunks) in enumerate(
            _iter_shard_inputs(batches, shard_bytes, config_hash)
        ):
            shard_name = (
                f"{TaskContext.get().partitionId():06d}-{shard_idx:04d}-{digest}"
            )
            manifest_path = f"{folder}/shards/{shard_name}/pieces.arrow"
            if not find_file(manifest_path):
                pieces, token_ids = zip(*map(tokenize_batch, chunks))
                pieces = pa.concat_batches(pieces)
                token_ids = np.concatenate(token_ids)
                manifest = _write_shard(
                    folder, shard_name, pieces, token_ids, capacity, end_id
                )
                with publish_file(manifest_path) as file, pa.ipc.new_stream(
                    file, manifest.schema
                ) as writer:
                    writer.write(manifest)
            yield from pa.ipc.open_stream(read_bytes(manifest_path))

    texts_df = select_id_and_text(docs_df, id_col, text_col).withColumn(
        "text", sanitize_text("text")
    )
    return store.replace("index", texts_df.mapInArrow(write_partition, _INDEX_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per piece, as in `pack_documents`, located by `shard` and `row`."""
    return Store(spark, folder).read("index")


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index and add each piece's token `ids`, loaded from the shards."""
    folder = qualify_path(spark, folder)

    def read_shard(index: pa.Table) -> pa.Table:
        path = f"{folder}/shards/{index['shard'][0]}/input_ids.npy"
        input_ids = np.load(io.BytesIO(read_bytes(path)))
        rows, offsets, lengths = (
            index[name].to_numpy() for name in ("row", "offset", "length")
        )
        pieces = [
            input_ids[row, start : start + n]
            for row, start, n in zip(rows, offsets, lengths)
        ]
        token_ids = pa.ListArray.from_arrays(
            sizes_to_bounds(lengths), np.concatenate(pieces).astype(np.int32)
        )
        return index.append_column("ids", token_ids)

    by_shard = read_index(spark, folder).groupBy("shard")
    return by_shard.applyInArrow(read_shard, f"{_INDEX_SCHEMA}, ids array<int>")
