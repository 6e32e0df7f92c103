"""Byte files in the cluster's shared folder, written and read inside tasks."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def read_range(path: str, offset: int, length: int) -> bytes:
    """The bytes from offset on, fewer at the file's end."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        return file.read_at(length, offset)
