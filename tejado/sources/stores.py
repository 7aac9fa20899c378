"""Files that Python tasks read or write themselves, in any store that Arrow can open."""

from __future__ import annotations

from urllib.parse import unquote

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file or folder given as a path or a URI."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), unquote("/" + path.removeprefix("file:").lstrip("/"))
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
