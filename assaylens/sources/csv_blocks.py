"""Cut large CSV files into blocks of whole records, which tasks can then parse on their own.

A line break ends a record only if an even number of quotes precede it in the file. Each task
therefore counts the quotes in one byte range and notes where records would start in either case.
A running sum over the ranges settles which case holds. No file content is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from assaylens.operators.rows import first_matching_reason
from assaylens.sources.folders import MAX_CONTENT_BYTES, UNREADABLE, Folder, read_ranges
from assaylens.sources.listed_files import ListedFile


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the first and last start of a record in both cases, and `n_quotes` unless it is gone."""
    for batch in batches:
        found = {"n_quotes": [], "starts_if_even": [], "starts_if_odd": []}
        for start, read in zip(batch["start"].to_pylist(), read_ranges(batch)):
            content = np.frombuffer(read or b"", np.uint8)
            quotes, breaks = (np.flatnonzero(content == ord(mark)) for mark in '"\n')
            breaks = np.append(-1, breaks) if start == 0 else breaks
            odd = np.searchsorted(quotes, breaks) % 2 == 1
            found["n_quotes"].append(None if read is None else len(quotes))
            for name, ends in (
                ("starts_if_even", breaks[~odd]),
                ("starts_if_odd", breaks[odd]),
            ):
                found[name].append(start + 1 + np.append(ends[:1], ends[-1:]))
        for name, values in found.items():
            kind = pa.int64() if name == "n_quotes" else pa.list_(pa.int64())
            batch = batch.append_column(name, pa.array(values, kind))
        yield batch


def split_into_record_blocks(files: Folder, block_bytes: int) -> DataFrame:
    """Byte ranges `start` to `stop` of whole records.

    A record that is too long for a row is an `oversized` block of its own. All blocks of a file
    that is gone, or in which a quote stays open, name that `flaw`. Both kinds are given no bytes.
    """
    start = col("start")
    stop = col("stop")
    size = col("file_size")
    ranges = (
        files.listing()
        .withColumn("start", explode(sequence(lit(0), size - 1, lit(block_bytes))))
        .withColumn("stop", least(start + block_bytes, size))
        .repartition(files.n_tasks)
    )
    found = "n_quotes bigint, starts_if_even array<bigint>, starts_if_odd array<bigint>"
    counted = ranges.mapInArrow(_count_quotes, f"{ranges.schema.toDDL()}, {found}")

    file = Window.partitionBy("file_path")
    in_order = file.orderBy(start)
    in_quotes = (F.sum("n_quotes").over(in_order) - col("n_quotes")) % 2 == 1
    starts = when(in_quotes, col("starts_if_odd")).otherwise(col("starts_if_even"))
    # Only a block's last record can reach beyond the range in which it starts.
    first = col("starts")[0]
    last = col("starts")[1]
    cuts = col("cuts")
    last_apart = array(first, when(stop - first > MAX_CONTENT_BYTES, last), stop)
    oversized = stop - start > MAX_CONTENT_BYTES
    flaws = {
        UNREADABLE: bool_or(isnull("n_quotes")).over(file),
        "misquoted": F.sum("n_quotes").over(file) % 2 == 1,
    }
    return (
        counted.withColumns({"flaw": first_matching_reason(flaws), "starts": starts})
        .filter(F.size("starts") > 0)
        .withColumn("stop", coalesce(lead(first).over(in_order), size))
        .withColumn("cuts", array_compact(last_apart))
        .withColumn("cut", explode(sequence(lit(1), F.size(cuts) - 1)))
        .withColumns({"start": cuts[col("cut") - 1], "stop": cuts[col("cut")]})
        .select(
            "file_path",
            *ListedFile._fields,
            start,
            when(oversized | isnotnull("flaw"), start).otherwise(stop).alias("stop"),
            "flaw",
            oversized.alias("oversized"),
        )
    )
