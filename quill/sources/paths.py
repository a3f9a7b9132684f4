"""File system access for the few checks done outside Spark's readers."""

from __future__ import annotations

import os


def local_path(path: str) -> str | None:
    """The local path of ``path`` (plain or ``file:``), or None for other schemes."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def open_filesystem(path: str):
    """(pyarrow file system, path inside it) for a local path or a ``scheme://`` URI."""
    from pyarrow import fs as pafs

    local = local_path(path)
    if local is not None:
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def is_directory(path: str) -> bool:
    """True when ``path`` names a directory (a table of part files)."""
    from pyarrow import fs as pafs

    filesystem, inner = open_filesystem(path)
    return filesystem.get_file_info(inner).type == pafs.FileType.Directory


def files_below(folder: str) -> list[str]:
    """Every file below ``folder``, on whatever file system it lies."""
    from pyarrow import fs as pafs

    filesystem, inner = open_filesystem(folder)
    address = folder.removesuffix(inner) if local_path(folder) is None else ""
    found = filesystem.get_file_info(pafs.FileSelector(inner, recursive=True))
    return sorted(f"{address}{f.path}" for f in found if f.type == pafs.FileType.File)
