"""Small file-system helpers over ``pyarrow.fs``.

Paths may be plain local paths, ``file:`` URIs or any URI ``pyarrow.fs``
understands (HDFS, S3, GCS), so the same code serves a laptop and a cluster
with shared storage.
"""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def join(base: str, *parts: str) -> str:
    return posixpath.join(base.rstrip("/"), *parts)


def makedirs(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def write_bytes(path: str, data: bytes) -> None:
    fs, p = resolve(path)
    fs.create_dir(posixpath.dirname(p), recursive=True)
    # Without this, pyarrow packs what is written to a .gz file once more.
    with fs.open_output_stream(p, compression=None) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    fs, p = resolve(path)
    with fs.open_input_stream(p, compression=None) as src:
        return src.read()


def write_text_atomic(path: str, text: str) -> None:
    """Write ``text`` to a sibling temporary file, then move it into place."""
    fs, p = resolve(path)
    fs.create_dir(posixpath.dirname(p), recursive=True)
    tmp = posixpath.join(posixpath.dirname(p), "." + posixpath.basename(p) + ".tmp")
    with fs.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    fs.move(tmp, p)


def move(src: str, dst: str) -> None:
    fs, s = resolve(src)
    _, d = resolve(dst)
    fs.move(s, d)


def delete_dir(path: str) -> None:
    fs, p = resolve(path)
    fs.delete_dir(p)


def list_files(path: str) -> list[str]:
    """Files directly under ``path`` (not recursive), sorted by name.

    Their paths start like ``path``, so they name the same file system.
    """
    fs, p = resolve(path)
    info = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    return sorted(join(path, i.base_name) for i in info if i.type == pafs.FileType.File)


def list_entries(path: str) -> list[str]:
    """Names of everything directly under ``path``."""
    fs, p = resolve(path)
    info = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    return sorted(i.base_name for i in info)
