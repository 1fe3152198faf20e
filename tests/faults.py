"""Fault injection helpers that simulate storage failures when a task opens a file."""

import contextlib
import itertools
import os
import tempfile

import pytest

from assaylens import storage


def timeout_fault():
    """Return a fault that simulates a storage timeout."""

    def inject_fault(location):
        raise TimeoutError("made-up timeout")

    return inject_fault


def append_fault(text):
    """Return a fault that simulates a concurrent writer appending to the file."""

    def inject_fault(location):
        with open(location, "a") as file:
            file.write(text)

    return inject_fault


def move_fault(new_location):
    """Return a fault that simulates another process moving the file."""
    return lambda location: os.rename(location, new_location)


@contextlib.contextmanager
def faulty_storage(tmp_path, name, strike=None, on=None):
    """Inject the fault `strike` when a file called `name` is opened.

    `on` limits the fault to the given open attempts, numbered from 0 across all tasks; by default
    it fires on every attempt. Yields a function that returns the number of attempts so far.
    """
    original_open_file = storage.open_file
    counter_dir = tempfile.mkdtemp(dir=tmp_path)

    def record_attempt():
        for attempt in itertools.count():
            with contextlib.suppress(FileExistsError):
                os.mkdir(f"{counter_dir}/{attempt}")
                return attempt

    def open_with_fault(path):
        if path.endswith(f"/{name}"):
            attempt = record_attempt()
            if strike and (on is None or attempt in on):
                strike(storage.locate(path)[1])
        return original_open_file(path)

    with pytest.MonkeyPatch.context() as patch:
        # The library's modules are pickled by value, so this patch also applies on executors.
        patch.setattr(storage, "open_file", open_with_fault)
        yield lambda: len(os.listdir(counter_dir))
