"""Read folders of files into DataFrames of `file_path` and `content`, and write them back.

Spark's file index hides names that start with a dot or an underscore, skips empty files and fails
on a colon. Incoming files can have any name, so tasks open the listed files directly.
`file_path` consists of the folder name and the file name, such as `eqa/march.csv`.
"""

import hashlib
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, size, split

from assaylens import storage
from assaylens.sources.listed_files import FileMissingError, ListedFile

# The `problem` reported for a file that was listed but no longer exists under that name.
UNREADABLE = "unreadable file"
# Half the maximum size of a Spark row.
MAX_CONTENT_BYTES = 2**30

_BYTES_PER_TASK = 16 * 2**20
# Maximum number of retries when files change during a load.
_MAX_RELOADS = 2
# Matches path traversal (`..`) segments and NUL, which is never valid in a file name.
_INVALID_PATH_PATTERN = re.compile(r"(?<![^/])\.\.(?![^/])|\x00")


def filter_files_in_folder(
    files: DataFrame, folder_name: str, suffix: str
) -> DataFrame:
    """Return the rows of `files` whose path is directly under `folder_name` and ends in `suffix`."""
    path = col("file_path")
    in_folder = path.startswith(f"{folder_name}/") & (size(split(path, "/")) == 2)
    return files.filter(in_folder & path.endswith(suffix))


def unpack_files(files: DataFrame, root: str) -> None:
    """Write every row's `content` to its `file_path` under `root`, on the executors."""
    root = storage.qualify_path(files.sparkSession, root)
    storage.make_folder(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                storage.write_bytes(
                    f"{root}/{_INVALID_PATH_PATTERN.sub('_', path)}", content.as_py()
                )
            yield batch.select(["file_path"])

    written = files.select("file_path", "content").mapInArrow(
        write_batches, "file_path string"
    )
    written.write.format("noop").mode("append").save()


def to_listed_files(batch: pa.RecordBatch) -> list[ListedFile]:
    """Convert each row derived from `Folder.listing` to a `ListedFile`."""
    return [ListedFile(**row) for row in batch.select(ListedFile._fields).to_pylist()]


def read_ranges(
    batch: pa.RecordBatch, may_be_gone: bool = True
) -> Iterator[bytes | None]:
    """Yield each row's bytes from `start` to `stop`, or None for a missing file if `may_be_gone`."""
    ranges = zip(batch["start"].to_pylist(), batch["stop"].to_pylist())
    for file, (start, stop) in zip(to_listed_files(batch), ranges):
        try:
            yield file.read(start, stop)
        except FileMissingError:
            if not may_be_gone:
                raise
            yield None


def with_content(
    ranges: DataFrame, n_tasks: int, may_be_gone: bool = True
) -> DataFrame:
    """Add a `content` column with the bytes returned by `read_ranges`."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, content in enumerate(read_ranges(batch, may_be_gone), 1):
                contents.append(content)
                n_bytes += len(content or b"")
                if n_bytes >= _BYTES_PER_TASK or end == len(batch):
                    rows = batch[end - len(contents) : end]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, n_bytes = [], 0

    return ranges.repartition(n_tasks).mapInArrow(
        read_batches, f"{ranges.schema.toDDL()}, content binary"
    )


@dataclass(frozen=True)
class Folder:
    """A snapshot of selected files directly under `path`, taken at listing time."""

    spark: SparkSession
    path: str
    files: Sequence[storage.FileMetadata]

    @classmethod
    def listed(cls, spark: SparkSession, path: str, suffix: str) -> "Folder":
        """List the files in `path` that end in `suffix`, or only `path` itself if it is a file.

        A missing folder is treated as empty.
        """
        path = storage.qualify_path(spark, path).rstrip("/")
        if file := storage.find_file(path):
            return cls(spark, posixpath.dirname(path), [file])
        return cls(spark, path, storage.list_files(path, suffix))

    def only(self, predicate: Callable[[storage.FileMetadata], bool]) -> "Folder":
        """Return a copy with only the files that match `predicate`."""
        return Folder(self.spark, self.path, list(filter(predicate, self.files)))

    @property
    def version(self) -> str:
        """A digest that changes when a file is added, removed or modified."""
        return hashlib.sha256(repr((self.path, self.files)).encode()).hexdigest()

    @property
    def n_tasks(self) -> int:
        """The number of tasks to distribute the files across."""
        n_cores = min(self.spark.sparkContext.defaultParallelism, len(self.files))
        return max(
            n_cores, 1 + sum(file.size for file in self.files) // _BYTES_PER_TASK
        )

    def listing(self) -> DataFrame:
        """Return one row per file with `file_path`, `location`, `file_size` and `mtime_ns`."""
        schema = pa.schema(
            {"name": pa.string(), "size": pa.int64(), "mtime_ns": pa.int64()}
        )
        metadata = pa.Table.from_pylist([file._asdict() for file in self.files], schema)
        return self.spark.createDataFrame(metadata).select(
            concat(lit(f"{posixpath.basename(self.path)}/"), "name").alias("file_path"),
            concat(lit(f"{self.path}/"), "name").alias("location"),
            col("size").alias("file_size"),
            "mtime_ns",
        )

    def read(self) -> DataFrame:
        """Read each file into a row of `file_path` and `content`, which is null for a missing file."""
        full_ranges = self.listing().withColumns(
            {"start": lit(0), "stop": col("file_size")}
        )
        return with_content(full_ranges, self.n_tasks).select("file_path", "content")


def load_with_retry[Listing, T](
    get_listing: Callable[[], Listing], load: Callable[[Listing], T]
) -> T:
    """Call `load` on a listing, retrying with a fresh one if it fails and the files have changed.

    `load` must leave no partial output when it fails. Any other failure is propagated.
    """
    listing = get_listing()
    for _ in range(_MAX_RELOADS):
        try:
            return load(listing)
        except (PySparkException, Py4JJavaError):
            previous_listing, listing = listing, get_listing()
            if listing == previous_listing:
                raise
    return load(listing)
