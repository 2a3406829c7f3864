"""Files that tasks write and read in the shared folder, in whatever store it is."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is complete.

    A repeated or speculative task writes the same bytes to a name of its own
    first, so readers never see a partial file.
    """
    store, path = place(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft, buffer_size=1 << 20) as out:
        yield out
    store.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open for reading at any position; a local file is mapped into memory."""
    store, path = place(uri)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path)
    return store.open_input_file(path)
