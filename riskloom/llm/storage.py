"""Binary files that tasks write and read on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is whole.

    A lost task leaves at most a hidden file, which readers skip. Callers make a file's name and bytes a function
    of the task's rows, so a second attempt publishes the same file again.
    """
    file_system, path = _locate(uri)
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(unfinished, path)
