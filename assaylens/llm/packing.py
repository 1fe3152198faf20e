"""Pack documents into as few training sequences as possible, splitting only those over capacity.

Pieces of equal length are interchangeable, and are assigned to slots in an order determined by
their content and the number of shuffle partitions. Columns other than the id and the text are
ignored, and empty input produces empty output.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    inline_outer,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from assaylens.llm.arrays import sizes_to_bounds, expand_runs
from assaylens.llm.bin_plans import SlotRange, exact_complements, assign_slots
from assaylens.llm.texts import (
    select_id_and_text,
    per_text,
    release_memory,
    small_transfers,
    to_struct_array,
)
from assaylens.llm.tokenization import (
    CACHE_BYTES,
    ENCODE_BATCH_BYTES,
    build_batch_encoder,
)
from assaylens.storage import materialize

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


class Pieces(NamedTuple):
    """Split documents: flattened token ids, `PIECE_FIELDS` columns and pieces per document."""

    ids: np.ndarray
    fields: dict[str, np.ndarray]
    counts: np.ndarray


def split_into_pieces(encoded: pa.ListArray, capacity: int, end_id: int) -> Pieces:
    """Append `end_id` to each document and split it into pieces of at most `capacity` tokens."""
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
        "<u4"
    )
    counts = sizes // capacity + 1
    doc_index, piece_index = expand_runs(counts)
    lengths = np.minimum(sizes[doc_index] + 1 - piece_index * capacity, capacity)
    checksums = map(zlib.crc32, np.split(ids, np.cumsum(lengths)[:-1]))
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": piece_index * capacity,
        "length": lengths,
        "ids_crc32": np.fromiter(checksums, np.int64),
    }
    return Pieces(ids, fields, counts)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, using the `tokenizers` file at the path `tokenizer`.

    Returns one row per piece: the document id, the `piece` index, its `start` in the document's
    tokens, its `length`, the CRC-32 of its token ids as little-endian 32-bit integers, its
    `sequence_id` and its `offset` in that sequence. If `with_ids` is set, the token `ids` are
    included for `assemble_sequences`. Empty or null text is encoded as just `end_id`. All rows are
    packed, including duplicates and rows with a null id.
    """
    # Packing is the last pipeline stage, when executors have the least free memory.
    encode = build_batch_encoder(docs.sparkSession, tokenizer, CACHE_BYTES // 2)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        pieces = split_into_pieces(encode(texts), capacity, end_id)
        release_memory()
        if with_ids:
            bounds = sizes_to_bounds(pieces.fields["length"])
            pieces.fields["ids"] = pa.ListArray.from_arrays(
                bounds, pieces.ids.astype(np.int32)
            )
        return pa.ListArray.from_arrays(
            sizes_to_bounds(pieces.counts), to_struct_array(pieces.fields)
        )

    fields = PIECE_FIELDS + (", ids array<int>" if with_ids else "")
    pieces_col = per_text(
        tokenize_and_split, "text", f"array<struct<{fields}>>", ENCODE_BATCH_BYTES
    )
    pieces = select_id_and_text(docs, id_col, text_col).select(
        "id", inline_outer(pieces_col)
    )
    with small_transfers(docs.sparkSession, ENCODE_BATCH_BYTES // 2):
        pieces = materialize(pieces)
    return place_pieces(pieces, capacity).withColumnRenamed("id", id_col)


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each `length`, salting the window to avoid skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("part", pmod(xxhash64("piece"), lit(n_partitions)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    offsets = salted.groupBy("length", "part").count().withColumn("before", rank_offset)
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy("piece")) - 1
    )
    joined = salted.join(offsets.hint("shuffle_hash"), ["length", "part"])
    return joined.withColumn("rank", col("before") + local_rank)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`.

    A single packing plan covers the whole corpus. It is built from the length histogram, so the
    size of the collected and broadcast data is bounded by `capacity`.
    """
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    slot_ranges = np.array(
        list(assign_slots(exact_complements(length_counts, capacity))), np.int64
    )
    columns = list(slot_ranges.reshape(-1, len(SlotRange._fields)).T)
    slots = pieces.sparkSession.createDataFrame(pa.table(columns, SlotRange._fields))

    rows = pieces.select(col("length").cast("long"), struct("*").alias("piece"))
    slot_index = col("rank") - col("first_rank")
    index_in_run = slot_index % col("per_sequence")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    return (
        _rank_within_length(rows)
        .join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select(
            "piece.*",
            sequence_id.alias("sequence_id"),
            (col("first_offset") + index_in_run * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build each sequence's `input_ids` and piece `lengths` from packed pieces that have `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("input_ids"),
        sorted_pieces["length"].alias("lengths"),
    )
