"""Binary files in shared storage, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a local path or a URI (file, hdfs, s3a, gs, ...)."""
    if "://" not in path and path.startswith("file:"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_file(path: str, parts: list) -> int:
    """Write all parts under a name of their own, then move the file to ``path``; returns its size.

    A task that runs twice leaves one whole file whichever attempt ends last.
    """
    system, target = _resolve(path)
    folder, _, name = target.rpartition("/")
    system.create_dir(folder, recursive=True)
    draft, size = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
    with system.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
            size += memoryview(part).nbytes
    system.move(draft, target)
    return size


def open_file(path: str):
    """A seekable file for random reads."""
    system, target = _resolve(path)
    return system.open_input_file(target)
