"""Directory listing and small JSON file utilities for any Hadoop-compatible file system."""

import json
from itertools import count
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CONDITIONAL_UPLOAD_OPTION = "fs.option.create.conditional.overwrite"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. File system errors are raised, not treated as False."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, or raise ``FileExistsError`` if it already exists.

    Object stores use a conditional upload. Other file systems rename or link a temporary file.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.draft-{uuid4().hex}")
    try:
        if fs.hasPathCapability(target_path, _CONDITIONAL_UPLOAD_OPTION):
            _write_and_close(
                fs.createFile(target_path)
                .must(_CONDITIONAL_UPLOAD_OPTION, True)
                .build(),
                content,
            )
            return
        _write_and_close(fs.create(temp_path, False), content)
        if fs.getUri().getScheme() == "file":
            # A local rename would overwrite another writer's file, whereas a hard link fails.
            link_paths = [fs.pathToFile(p).toPath() for p in (target_path, temp_path)]
            spark._jvm.java.nio.file.Files.createLink(*link_paths)
        elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise OSError(f"could not create {path}")
    except (OSError, Py4JJavaError) as error:
        if fs.exists(target_path):
            raise FileExistsError(f"another writer has added {path}") from error
        raise
    finally:
        fs.delete(temp_path, False)


def _write_and_close(stream: Any, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/work-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class Journal:
    """An append-only log of JSON files numbered from 1. Only one writer can commit each number.

    Partial entries left by a failed writer are skipped and never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def last_number(self) -> int:
        """Find the latest entry number (0 if empty) by exponential search, avoiding a listing."""
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        # Nothing is appended after a partial entry, so only the last one needs checking.
        return low - 1 if low and self._find(low)[1] is None else low

    def read(self, number: int) -> dict[str, Any]:
        """Return the content of an entry."""
        path, content = self._find(number)
        if content is None:
            raise FileNotFoundError(f"there is no {path}")
        return content

    def write(self, number: int, content: dict[str, Any]) -> None:
        """Append an entry, or raise ``FileExistsError`` if another writer committed this number."""
        create_file_atomically(
            self.spark, self._find(number)[0], json.dumps(content, default=str).encode()
        )

    def _find(self, number: int) -> tuple[str, dict[str, Any] | None]:
        """Return an entry's path and content, or the next free path and None if uncommitted."""
        for attempt in count():
            path = self._path(number, attempt)
            try:
                return path, (
                    read_json(self.spark, path) if exists(self.spark, path) else None
                )
            except json.JSONDecodeError:
                continue

    def _path(self, number: int, attempt: int = 0) -> str:
        return f"{self.folder}/{number:08d}/entry{attempt or ''}.json"
