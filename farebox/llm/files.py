"""Binary files in the folder that all executors share, on any file system that Arrow can open."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from farebox.session import new_work_dir


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    """A new file for one task attempt: its path and an open stream.

    Every attempt writes under a name of its own.  A table of the names that Spark's committed tasks
    returned is the list of valid files, so a lost or repeated attempt leaves at most an unlisted file.
    """
    where, path = _resolve(folder)
    where.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}"
    return f"{folder.rstrip('/')}/{name}", where.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_input(path: str) -> pa.NativeFile:
    where, at = _resolve(path)
    return where.open_input_file(at)


def read_buffer(path: str) -> memoryview:
    """A file's bytes: mapped into memory if it is on a mounted file system, else read."""
    where, at = _resolve(path)
    if isinstance(where, fs.LocalFileSystem):
        return memoryview(pa.memory_map(at).read_buffer())
    with where.open_input_file(at) as f:
        return memoryview(f.read_buffer())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: a lost executor then costs no earlier work."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
