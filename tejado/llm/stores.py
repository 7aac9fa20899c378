"""Files that tasks write themselves, in any store that Arrow can open."""

from __future__ import annotations

from pyarrow import fs


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder
