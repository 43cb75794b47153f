"""Files in the shared folder, for formats that Spark has no writer for."""

from __future__ import annotations

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and the folder's path in it."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and
                                  not uri.startswith("file://") else uri)
