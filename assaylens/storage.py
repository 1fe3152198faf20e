"""Shared storage utilities: scratch directories, lineage truncation and small file operations.

File operations use PyArrow, so they behave the same on executors as on the driver. They expect
paths returned by `qualify_path`.
"""

import contextlib
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import NativeFile, fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

# Stack with one entry per active `scratch_cleared` block, listing the scratch paths it allocated.
_scratch_scopes: list[list[str]] = []


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if shared_dir is None and current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="assaylens-")
    # SparkContext resolves the setting to a full URI with a per-application subdirectory.
    if shared_dir is not None and (
        current_dir is None or urlsplit(shared_dir).path not in current_dir
    ):
        sc.setCheckpointDir(shared_dir)
    folder = f"{sc.getCheckpointDir()}/{purpose}-{uuid.uuid4().hex}"
    if _scratch_scopes:
        _scratch_scopes[-1].append(folder)
    return folder


@contextlib.contextmanager
def scratch_cleared() -> Iterator[None]:
    """On exit, delete the scratch directories that this process created inside the block.

    Persist results before leaving the block, since many DataFrames read from scratch tables.
    """
    _scratch_scopes.append([])
    try:
        yield
    finally:
        for filesystem, location in map(locate, _scratch_scopes.pop()):
            with contextlib.suppress(FileNotFoundError):
                filesystem.delete_dir(location)


def _round_trip_parquet(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    The table survives executor loss, and Spark plans downstream joins using its actual size.
    """
    return _round_trip_parquet(
        new_scratch_path(rows.sparkSession, "step"), rows, partition_by
    )


@contextlib.contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Context manager version of `materialize` that deletes the table on exit."""
    with temporary_folder(rows.sparkSession, "step") as folder:
        yield _round_trip_parquet(f"{folder}/rows", rows, partition_by)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `rows` and count the rows matching `condition` in a single pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(condition).alias("n_rows"))
    )
    return materialized_df, observation.get["n_rows"]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path that resolves identically in Spark, Arrow and all executors."""
    if _URI_PATTERN.fullmatch(path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    return (
        "" if default_fs.startswith("file:") else default_fs.rstrip("/")
    ) + posixpath.abspath(path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers match `path` literally."""
    return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to its Arrow filesystem and its location on that filesystem."""
    uri_match = _URI_PATTERN.fullmatch(path)
    if uri_match is None:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    scheme, authority, location = uri_match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    # Hadoop uses the s3a scheme for S3, whereas Arrow uses s3.
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}"
    )
    return filesystem, root.rstrip("/") + location


def make_folder(folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, location = locate(folder)
    filesystem.create_dir(location)


def require_folder(folder: str) -> None:
    """Raise FileNotFoundError if `folder` is not an existing directory."""
    filesystem, location = locate(folder)
    if filesystem.get_file_info(location).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {folder}")


class FileMetadata(NamedTuple):
    """A file's name, plus the size and modification time used to detect changes."""

    name: str
    size: int
    mtime_ns: int


def _to_file_metadata(file_info: fs.FileInfo) -> FileMetadata:
    try:
        name = file_info.base_name
    except UnicodeDecodeError as error:
        # A file with an undecodable name cannot be opened, but it can still be reported.
        name = error.object.decode(errors="backslashreplace")
    return FileMetadata(name, file_info.size, file_info.mtime_ns)


def list_files(folder: str, suffix: str = "") -> list[FileMetadata]:
    """List the files in `folder` ending in `suffix`, non-recursively and sorted by name."""
    filesystem, location = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(location, allow_not_found=True))
    files = (_to_file_metadata(entry) for entry in entries if entry.is_file)
    return sorted(file for file in files if file.name.endswith(suffix))


def find_file(path: str) -> FileMetadata | None:
    """Return the metadata of the file at `path`, or None if it does not exist."""
    filesystem, location = locate(path)
    file_info = filesystem.get_file_info(location)
    return _to_file_metadata(file_info) if file_info.is_file else None


def file_size(path: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    metadata = find_file(path)
    return metadata and metadata.size


def move_file(path: str, new_path: str) -> None:
    """Move a file within the same filesystem."""
    filesystem, location = locate(path)
    filesystem.move(location, locate(new_path)[1])


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reading."""
    filesystem, location = locate(path)
    return filesystem.open_input_file(location)


def read_bytes(path: str) -> bytes:
    """Read a small file into memory."""
    with open_file(path) as file:
        return file.read()


@contextlib.contextmanager
def publish_file(path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file and rename it to `path` once the write succeeds."""
    filesystem, location = locate(path)
    parent = posixpath.dirname(location)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        filesystem.move(temp_path, location)
    except BaseException:
        with contextlib.suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def file_has_content(path: str, content: bytes) -> bool:
    """Return True if the file exists and contains exactly `content`."""
    return file_size(path) == len(content) and read_bytes(path) == content


def write_bytes(path: str, content: bytes) -> None:
    """Publish a small file, skipping the write if it already has the same content."""
    if not file_has_content(path, content):
        with publish_file(path) as file:
            file.write(content)


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    filesystem, location = locate(folder)
    filesystem.create_dir(location)
    try:
        yield folder
    finally:
        filesystem.delete_dir(location)
