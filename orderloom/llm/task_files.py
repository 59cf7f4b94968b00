"""Files that tasks read and write themselves, on any shared store that PyArrow can reach."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path as Hadoop writes it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    store, location = _resolve_path(path)
    return store.open_input_file(location)


def map_file(path: str) -> pa.Buffer:
    """A file's bytes: memory-mapped on a mounted file system, and fetched from any other store."""
    store, location = _resolve_path(path)
    is_mounted = isinstance(store, fs.LocalFileSystem)
    with (
        pa.memory_map(location) if is_mounted else store.open_input_file(location)
    ) as file:
        return file.read_buffer()


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and give it ``path`` once it is whole.

    A task that is lost or run twice therefore never leaves half a file where readers look.
    """
    store, location = _resolve_path(path)
    draft = posixpath.join(posixpath.dirname(location), f"_draft-{uuid.uuid4().hex}")
    with store.open_output_stream(draft, compression=None, buffer_size=2**20) as stream:
        yield stream
    store.move(draft, location)
