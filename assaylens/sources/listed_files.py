"""Read the listed version of a file, distinguishing storage errors from data errors.

Only an incoming file's content or its absence can count as a data error. Any other failure is
raised, so that Spark retries the task and, if the failure persists, fails the job.
"""

import contextlib
import hashlib
import io
import posixpath
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from assaylens import storage

_BYTES_PER_READ = 4 * 2**20


class StorageError(Exception):
    """A file could not be read. Not an OSError, because decoders treat those as corrupt data."""


class FileChangedError(StorageError):
    """A file's size or modification time has changed since it was listed."""


class FileMissingError(StorageError):
    """A file is missing although its folder is accessible."""


@contextlib.contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(f"Cannot read {location}: {error}") from error


class ListedFile(NamedTuple):
    """A specific version of a file. Every read, from any task, returns that version or fails."""

    location: str
    file_size: int
    mtime_ns: int

    @classmethod
    def at(cls, location: str) -> "ListedFile":
        """Return the current version of the file at `location`."""
        with _wrap_storage_errors(location):
            if (file := storage.find_file(location)) is None:
                storage.require_folder(posixpath.dirname(location))
                raise FileMissingError(f"{location} is gone")
        return cls(location, file.size, file.mtime_ns)

    def read(self, start: int, stop: int) -> bytes:
        """Read exactly the bytes from `start` up to, but excluding, `stop`."""
        try:
            with _wrap_storage_errors(self.location), storage.open_file(
                self.location
            ) as file:
                content = file.read_at(stop - start, start)
        finally:
            if self.at(self.location) != self:
                raise FileChangedError(
                    f"{self.location} changed while it was being loaded"
                )
        if len(content) != stop - start:
            raise StorageError(
                f"Got {len(content)} of {stop - start} bytes of {self.location}"
            )
        return content

    def open(self) -> BinaryIO:
        """Open a seekable stream that buffers only a few megabytes of the file at a time."""
        return io.BufferedReader(_BlockReader(self))

    def sha256(self) -> str:
        """Return the SHA-256 hex digest of the file's content."""
        with self.open() as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()


class _BlockReader(io.RawIOBase):
    def __init__(self, file: ListedFile):
        self._file, self._position = file, 0
        self._block_start = None
        self._block = memoryview(b"")

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._file.file_size,
        }
        if origins[whence] + offset < 0:
            raise OSError("a position lies before the start of the file")
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._file.file_size:
            return 0
        start = self._position - self._position % _BYTES_PER_READ
        if start != self._block_start:
            stop = min(start + _BYTES_PER_READ, self._file.file_size)
            self._block_start, self._block = start, memoryview(
                self._file.read(start, stop)
            )
        chunk = self._block[self._position - start :][: len(buffer)]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)
