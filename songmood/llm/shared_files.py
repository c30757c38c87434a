"""Arrays in files of the cluster's shared folder, memory-mapped by workers."""

from __future__ import annotations

import mmap
import re
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def _place(uri: str) -> tuple[FileSystem, str]:
    """A folder's file system and path; ``file:/x`` and ``/x`` are local paths,
    ``s3a:`` is the name that Spark gives to ``s3:``."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", uri)))


def write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Write the arrays one after another to a new file and return its name.
    A repeated task writes another file, so readers never see half of one."""
    files, path = _place(folder)
    files.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with files.open_output_stream(f"{path}/{name}") as out:
        for x in arrays:
            out.write(np.ascontiguousarray(x).data.cast("B") if len(x) else b"")
    return name


def map_arrays(folder: str, name: str, kinds: list[np.dtype]) -> list[np.ndarray]:
    """The arrays of a file, all of one length, as views of the mapped file.
    A file that isn't on a mounted disk is copied to a nameless local one."""
    files, path = _place(folder)
    if isinstance(files, LocalFileSystem):
        source = open(f"{path}/{name}", "rb")
    else:
        source = tempfile.TemporaryFile()
        with files.open_input_stream(f"{path}/{name}") as remote:
            shutil.copyfileobj(remote, source)
        source.flush()
    with source:
        size = source.seek(0, 2)
        if not size:
            return [np.zeros(0, k) for k in kinds]
        data = mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ)
    n, at, out = size // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for kind in kinds:
        out.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return out


def delete_folder(folder: str) -> None:
    """Delete a folder that the caller made for this run."""
    files, path = _place(folder)
    files.delete_dir(path)
