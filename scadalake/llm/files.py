"""Plain files in the folders that a cluster shares, read and written inside tasks."""

from __future__ import annotations

import re

import pyarrow.fs


def open_folder(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and the path of a folder or file, given by path or URI."""
    # Hadoop writes local URIs with one slash.
    location = re.sub(r"^file:/+", "file:///", location)
    if "://" in location:
        return pyarrow.fs.FileSystem.from_uri(location)
    return pyarrow.fs.LocalFileSystem(), location
