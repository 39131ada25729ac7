"""Arrays that tasks write to the shared folder and memory-map from there."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or plain path."""
    local = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def save(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays as files under ``uri``.

    Each appears whole or not at all, so a task that runs again, or twice at once,
    leaves the same files.
    """
    system, path = located(uri)
    system.create_dir(path, recursive=True)
    for name, array in arrays.items():
        part = f"{path}/.{name}-{uuid.uuid4().hex}"
        with system.open_output_stream(part) as file:
            file.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
        system.move(part, f"{path}/{name}")


def save_together(uri: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file, for :func:`mapped_together`."""
    parts = [np.array([len(a) for a in arrays.values()], "<i8"), *arrays.values()]
    save(uri, {name: np.frombuffer(b"".join(a.tobytes() + bytes(-a.nbytes % 8) for a in parts), np.uint8)})


def mapped_together(uri: str, dtypes: dict[str, str]) -> dict[str, np.ndarray]:
    """Memory-map a file of several arrays, whose names and types are given in order."""
    data = mapped(uri, "u1")
    at, found = 8 * len(dtypes), {}
    for size, (name, dtype) in zip(data[:at].view("<i8").tolist(), dtypes.items()):
        end = at + size * np.dtype(dtype).itemsize
        found[name] = data[at:end].view(dtype)
        at = end + -end % 8
    return found


def mapped(uri: str, dtype: str) -> np.ndarray:
    """Memory-map an array, from a scratch copy where the folder isn't a mounted one."""
    system, path = located(uri)
    if system.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as file, system.open_input_stream(path) as source:
        shutil.copyfileobj(source, file, 1 << 24)
        file.flush()
        return np.memmap(file, dtype, "r")
