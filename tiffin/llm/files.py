"""Binary files that tasks read and write themselves, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own name only once it is whole.

    A task that is lost leaves nothing that a reader sees, and its retry writes the file again.
    """
    file_system, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    file_system.create_dir(folder)
    draft = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Translate a path as Hadoop spells it."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri, re.DOTALL)
    if local:
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
