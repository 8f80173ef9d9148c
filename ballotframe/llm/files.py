"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a URI or of an absolute local path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


@contextlib.contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file with a name of its own, so that a repeated task never touches an earlier one's file.

    Whoever writes it passes the name on in the task's result; files of failed
    attempts stay in the run's folder unnamed.
    """
    name = f"{uuid.uuid4().hex}{suffix}"
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield name, out


def save_array(folder: str, array: np.ndarray) -> str:
    """Write a numpy array to a new file and return its name."""
    with new_file(folder, ".npy") as (name, out):
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
        out.write(np.ascontiguousarray(array).data)
    return name


class MappedArrays:
    """Memory-maps arrays written by :func:`save_array`.

    A file on a mounted folder is mapped where it lies. One in an object store
    is first copied to the worker's temporary folder, until ``close``.
    """

    def __init__(self, folder: str) -> None:
        self.system, self.path = locate(folder)
        self.copies: tempfile.TemporaryDirectory | None = None

    def open(self, name: str) -> np.ndarray:
        path = f"{self.path}/{name}"
        if not isinstance(self.system, fs.LocalFileSystem):
            self.copies = self.copies or tempfile.TemporaryDirectory()
            path = os.path.join(self.copies.name, name)
            if not Path(path).exists():
                fs.copy_files(f"{self.path}/{name}", path, source_filesystem=self.system)
        return np.load(path, mmap_mode="r")

    def close(self) -> None:
        if self.copies:
            self.copies.cleanup()
