"""Binary files that tasks write to and read from the storage all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path`` (a URI or an absolute path) and the path in it."""
    return pafs.FileSystem.from_uri(path)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Opens a new file under ``folder`` for one attempt of one task; returns its path and the stream.

    A lost or repeated attempt leaves a file that no listing of the job names,
    so a retry never meets or completes another attempt's output.
    """
    fs, inner = locate(folder)
    fs.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    stream = fs.open_output_stream(f"{inner.rstrip('/')}/{name}", compression=None)  # as given, whatever the suffix
    return f"{folder.rstrip('/')}/{name}", stream
