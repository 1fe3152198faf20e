"""Read-only maps from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

Each map is a folder with one Arrow file per shard. Two techniques keep it near seven bytes per
entry (Pauls and Klein, "Faster and Smaller N-Gram Language Models", 2011): the leading bits of a
hash are implied by its bucket index, and the rows of counts are dictionary-encoded.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from assaylens.llm.arrays import (
    sizes_to_bounds,
    factorize,
    narrowed,
    positions_by_value,
    row_hashes,
)
from assaylens.storage import locate, publish_file

_KEYS_PER_BUCKET = 8


def _split(
    hashes: np.ndarray, bits: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split hashes into buckets (the leading `bits`) and keys (the next bits, as `key_type`)."""
    keys = (hashes << bits) >> (64 - 8 * key_type.itemsize)
    return (hashes >> (64 - bits)).view(np.int64), keys.astype(key_type)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard:06d}.arrow"


def write_shard(
    folder: str,
    shard: int,
    hashes: np.ndarray,
    counts: Sequence[np.ndarray],
    whole_keys: bool,
) -> None:
    """Atomically write a shard of distinct, ascending `hashes` and their `counts` columns.

    Without `whole_keys`, keys are truncated and about one in a billion lookups of a missing hash
    returns another hash's row.
    """
    bits = max(len(hashes) // _KEYS_PER_BUCKET, 1).bit_length()
    buckets, keys = _split(
        hashes, bits, np.dtype(np.uint64 if whole_keys else np.uint32)
    )
    bucket_sizes = np.bincount(buckets, minlength=1 << bits)

    unique_indices, codes = factorize(row_hashes(counts))
    arrays = {
        "directory": narrowed(sizes_to_bounds(bucket_sizes)),
        # Binary search step sizes, enough to cover the largest bucket.
        "steps": 2 ** np.arange(int(bucket_sizes.max() - 1).bit_length())[::-1],
        # Pad so that searching an empty last bucket does not read out of bounds.
        "keys": np.pad(keys, (0, 1)),
        "codes": narrowed(codes),
        "rows": narrowed(
            np.column_stack([narrowed(column[unique_indices]) for column in counts])
        ),
    }
    list_columns = {
        name: pa.LargeListArray.from_arrays([0, array.size], array.ravel())
        for name, array in arrays.items()
    }
    batch = pa.record_batch(list_columns)
    with publish_file(_shard_path(folder, shard)) as file:
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write_batch(batch)


class _Shard:
    def __init__(self, path: str, n_columns: int):
        filesystem, location = locate(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (pa.memory_map if is_local else filesystem.open_input_file)(
            location
        ) as file:
            columns = pa.ipc.open_file(file).get_batch(0).columns
        self.directory, steps, self.keys, self.codes, rows = (
            c.values.to_numpy() for c in columns
        )
        self.steps = steps.tolist()
        self.rows = rows.reshape(-1, n_columns)
        self.bits = (len(self.directory) - 2).bit_length()

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket and return a match mask and the matching rows."""
        buckets, keys = _split(hashes, self.bits, self.keys.dtype)
        positions = self.directory.take(buckets).astype(np.int64)
        ends = self.directory[1:].take(buckets).astype(np.int64)
        for step in self.steps:
            probes = positions + step
            positions += step * (
                (probes < ends) & (self.keys.take(probes, mode="clip") <= keys)
            )
        found = (self.keys.take(positions) == keys) & (positions < ends)
        return found, self.rows.take(self.codes.take(positions[found]), axis=0)


class ShardedHashMap:
    """A stored hash map whose shards are loaded lazily.

    Shards on a locally mounted filesystem are memory-mapped. Remote shards are read in full.
    """

    def __init__(self, folder: str, n_columns: int):
        self._folder, self._n_columns = folder, n_columns
        self._mapped: dict[int, _Shard] = {}

    def look_up(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash from its shard, or zeros if it is missing."""
        rows = [np.zeros((1, self._n_columns), np.int64)]
        matched_indices = [np.zeros(0, np.int64)]
        for shard, query_indices in positions_by_value(shards):
            if shard not in self._mapped:
                self._mapped[shard] = _Shard(
                    _shard_path(self._folder, shard), self._n_columns
                )
            found, counts = self._mapped[shard].find(hashes[query_indices])
            rows.append(counts)
            matched_indices.append(query_indices[found])
        # Gathering all rows at once is several times faster than scattering them shard by shard.
        table = np.concatenate(rows, dtype=np.int64)
        row_indices = np.zeros(len(hashes), np.int64)
        row_indices[np.concatenate(matched_indices)] = np.arange(1, len(table))
        return table.take(row_indices, axis=0)
