"""Write one named text file per key from the executors.

Lines are sorted in parallel, regardless of how many belong to one file. A task directly writes the
files whose lines it holds in full. It spools its parts of the remaining files, which are then
assembled by copying byte ranges. Writes are atomic, and a file that already has the expected
content is not rewritten.

Every run publishes a manifest with one row per file. Its `status` is 'exported', 'failed' (see
`error`) or 'stale', for a file from an earlier run whose key no longer exists. `rewritten`
indicates whether this run had to write the file.
"""

import functools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    isnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaylens import storage
from assaylens.operators.rows import repartition_across_cores, union_by_name
from assaylens.sinks.store import Store

EXPORTED = "exported"
FAILED = "failed"
STALE = "stale"

_BLOCK_BYTES = 8 * 2**20
_FILE_FIELDS = {"key": pa.string(), "file_name": pa.string(), "n_lines": pa.int64()}
_WRITE_RESULT_FIELDS = _FILE_FIELDS | {"rewritten": pa.bool_(), "error": pa.string()}
_COMMIT_RECORD_FIELDS = _FILE_FIELDS | {"size": pa.int64(), "mtime_ns": pa.int64()}
_SPOOL_LOCATION_FIELDS = {
    "task_no": pa.int64(),
    "start": pa.int64(),
    "n_bytes": pa.int64(),
    "spool": pa.string(),
}
# A part is either a complete file with its write result, or a byte range in a spool file.
_FILE_PART_FIELDS = _WRITE_RESULT_FIELDS | {
    "header": pa.string(),
    "place": pa.struct(_SPOOL_LOCATION_FIELDS),
}


class _Destination(NamedTuple):
    """The output folder and, if the input is versioned, the folder for its commit records."""

    folder: str
    receipts: str | None

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, version: str | None
    ) -> "_Destination":
        folder = storage.qualify_path(spark, folder)
        return cls(folder, version and f"{folder}/_finished/{version}")

    def write(
        self, file: dict, n_bytes: int, read_body: Callable[[], Iterable[bytes]]
    ) -> dict:
        """Write the header and a body of `n_bytes` unless unchanged; return `file` with the result."""
        path = f"{self.folder}/{file['file_name']}"
        header = file["header"].encode()
        try:
            if storage.file_size(path) == len(header) + n_bytes:
                with storage.open_file(path) as existing:
                    same_header = existing.read(len(header)) == header
                    if same_header and all(
                        existing.read(len(block)) == block for block in read_body()
                    ):
                        return file | {"rewritten": False, "error": None}
            with storage.publish_file(path) as output:
                output.write(header)
                output.writelines(read_body())
        except OSError as error:
            return file | {"rewritten": False, "error": str(error)}
        return file | {"rewritten": True, "error": None}

    def receipt(self, file: dict) -> dict | None:
        """Build a commit record from the file's current metadata, or return None if it is missing."""
        metadata = storage.find_file(f"{self.folder}/{file['file_name']}")
        return metadata and {
            name: (file | metadata._asdict())[name] for name in _COMMIT_RECORD_FIELDS
        }

    def sign_off(self, outcomes: Iterable[dict]) -> None:
        """Write a commit record for each successfully exported file, if the input is versioned."""
        if self.receipts:
            lines = [
                json.dumps(self.receipt(file))
                for file in outcomes
                if file["error"] is None
            ]
            storage.write_bytes(
                f"{self.receipts}/{uuid.uuid4().hex}", "\n".join(lines).encode()
            )


def _write_or_spool(
    destination: _Destination,
    spools: str,
    ending: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write complete files; spool each sorted batch's first and last key, which may span batches."""
    task_info = {
        "task_no": TaskContext.get().partitionId(),
        "spool": f"{spools}/{uuid.uuid4().hex}",
    }
    with storage.publish_file(task_info["spool"]) as spool:
        for batch in batches:
            offsets = [0, *pc.run_end_encode(batch["key"]).run_ends.to_pylist()]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), ending
            )
            files = batch.drop_columns("line").take(offsets[:-1]).to_pylist()
            written, spooled = [], []
            for file, start, end, text in zip(files, offsets, offsets[1:], texts):
                body = (
                    text.as_buffer().to_pybytes() + ending.encode()
                    if text.is_valid
                    else b""
                )
                file["n_lines"] = end - start if text.is_valid else 0
                if 0 < start and end < len(batch):
                    written.append(destination.write(file, len(body), lambda: [body]))
                else:
                    location = task_info | {
                        "start": spool.tell(),
                        "n_bytes": spool.write(body),
                    }
                    spooled.append(file | {"place": location})
            destination.sign_off(written)
            yield pa.RecordBatch.from_pylist(
                written + spooled, pa.schema(_FILE_PART_FIELDS)
            )


def _read_spooled_blocks(places: Sequence[dict]) -> Iterator[bytes]:
    for location in places:
        end = location["start"] + location["n_bytes"]
        with storage.open_file(location["spool"]) as spool:
            for offset in range(location["start"], end, _BLOCK_BYTES):
                yield spool.read_at(min(_BLOCK_BYTES, end - offset), offset)


def _assemble(
    destination: _Destination, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.to_pylist()
        spooled = [file for file in files if file["places"]]
        for file in spooled:
            read_body = functools.partial(_read_spooled_blocks, file["places"])
            file |= destination.write(
                file, sum(location["n_bytes"] for location in file["places"]), read_body
            )
        destination.sign_off(spooled)
        yield pa.RecordBatch.from_pylist(files, pa.schema(_WRITE_RESULT_FIELDS))


def _open_manifest_store(spark: SparkSession, folder: str) -> Store:
    return Store(spark, f"{folder}/_manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the last completed run that wrote to `folder`."""
    return _open_manifest_store(spark, folder).read("files")


def publish_manifest(outcomes: DataFrame, folder: str) -> DataFrame:
    """Publish the folder's manifest: one row per `file_name`, marked failed if it has an `error`."""
    files = outcomes.withColumn(
        "status", when(isnull("error"), EXPORTED).otherwise(FAILED)
    )
    with _open_manifest_store(outcomes.sparkSession, folder).revise() as revision:
        if "files" in revision:
            files = storage.materialize(files)
            orphaned = revision.read("files").join(files, "file_name", "left_anti")
            stale = orphaned.drop("rewritten").withColumn("status", lit(STALE))
            files = union_by_name([files, stale])
        return revision.replace("files", files)


def find_completed_files(
    spark: SparkSession, folder: str, key: str, version: str
) -> DataFrame | None:
    """Return the files that were written for this input `version` and have not been modified since.

    Includes files from interrupted runs. Returns None if no run has written commit records.
    """
    destination = _Destination.of(spark, folder, version)
    if not storage.list_files(destination.receipts):
        return None

    def filter_unmodified(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [destination.receipt(file) == file for file in batch.to_pylist()]
            )

    schema = from_arrow_schema(pa.schema(_COMMIT_RECORD_FIELDS))
    unmodified = spark.read.json(destination.receipts, schema).mapInArrow(
        filter_unmodified, schema
    )
    return storage.materialize(
        unmodified.select(*_FILE_FIELDS).distinct().withColumnRenamed("key", key)
    )


def write_text_files(
    df: DataFrame,
    folder: str,
    *,
    key: str,
    order: Sequence[Column | str],
    file_name: Column,
    header: Column,
    line: Column,
    ending: str = "\n",
    skipped: DataFrame | None = None,
    version: str | None = None,
) -> DataFrame:
    """Write a `header` and each row's `line`, sorted by `order`, to one file per value of `key`.

    `df` is evaluated twice because range partitioning samples it first. `file_name` must depend
    only on the key. A key whose only row has a null `line` produces a header-only file.
    `skipped` lists additional keys for the manifest: rejected keys with an `error`, or the result
    of `find_completed_files` for the same `version`. Returns the manifest.
    """
    destination = _Destination.of(df.sparkSession, folder, version)
    columns = {
        "key": col(key),
        "file_name": file_name,
        "header": concat(header, lit(ending)),
    }
    lines = (
        df.repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .select(
            *(column.alias(name) for name, column in columns.items()),
            line.alias("line"),
        )
    )
    with storage.temporary_folder(df.sparkSession, "spool") as spools:
        first_pass = functools.partial(_write_or_spool, destination, spools, ending)
        second_pass = functools.partial(_assemble, destination)
        outcomes = (
            repartition_across_cores(
                lines.mapInArrow(
                    first_pass, from_arrow_schema(pa.schema(_FILE_PART_FIELDS))
                ),
                "key",
            )
            .groupBy(*columns, "rewritten", "error")
            .agg(
                sort_array(collect_list("place")).alias("places"),
                F.sum("n_lines").alias("n_lines"),
            )
            .mapInArrow(second_pass, from_arrow_schema(pa.schema(_WRITE_RESULT_FIELDS)))
            .withColumnRenamed("key", key)
        )
        if skipped is not None:
            skipped_outcomes = skipped.withColumns(
                {"file_name": file_name, "rewritten": lit(False)}
            )
            outcomes = union_by_name([outcomes, skipped_outcomes])
        return publish_manifest(outcomes, destination.folder)
