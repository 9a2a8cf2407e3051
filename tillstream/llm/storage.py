"""Binary file I/O on storage shared by all executors.

A path is either on a mounted filesystem or a URI of any filesystem that Arrow supports, such as HDFS or S3.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directories if needed."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. All attempts of a task must write identical content."""
    temp_suffix = f".{uuid.uuid4().hex}.draft"
    with create(path + temp_suffix) as file:
        yield file
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    if not filesystem.get_file_info(fs_path).is_file:
        filesystem.move(fs_path + temp_suffix, fs_path)


def read(path: str, offset: int, size: int) -> bytes:
    """Read ``size`` bytes from a file, starting at ``offset``."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read_at(size, offset)


def is_mounted(path: str) -> bool:
    """Return whether the path is on a local or locally mounted filesystem."""
    return isinstance(fs.FileSystem.from_uri(path)[0], fs.LocalFileSystem)


def map_or_read_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped on mounted filesystems so that workers on a host share its pages."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with (pa.memory_map if is_mounted(path) else filesystem.open_input_file)(
        fs_path
    ) as file:
        return file.read_buffer()
