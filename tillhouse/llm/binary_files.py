"""Binary file I/O from within tasks, in a folder shared by all executors.

The folder is a mounted path or any URI supported by a pyarrow filesystem. Each task attempt writes
to a unique file name and returns that name in its result, so a file is committed only once Spark
accepts the task. Orphaned files from lost or duplicate attempts are never read.
"""

from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def get_local_path(folder: str) -> str | None:
    """Return the folder's local filesystem path, or None if it is in a remote store."""
    parsed_uri = urlparse(folder)
    if not parsed_uri.scheme:
        return folder
    return parsed_uri.path if parsed_uri.scheme == "file" else None


def create_file(folder: str, prefix: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in the folder and return its name and output stream."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    file_name = f"{prefix}-{uuid4().hex[:16]}.{extension}"
    return file_name, filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None
    )


def read_range(folder: str, file_name: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{file_name}") as source:
        return source.read_at(length, offset)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    path = get_local_path(folder)
    return (
        fs.FileSystem.from_uri(folder) if path is None else (fs.LocalFileSystem(), path)
    )
