"""Small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

BeforePublish = Callable[[dict], None]


class ConcurrentWriteError(RuntimeError):
    """Another writer published an entry first."""


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        if not self.has("."):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child("."))
        )

    def create(self) -> None:
        self._files.mkdirs(self._child("."))

    def uri(self, name: str) -> str:
        """Return the file's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._child(name)).toUri().toString()

    def read(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by another process"
            )

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)


class Journal:
    """An append-only log of JSON files, one per entry and numbered consecutively from 1, readable as a Spark table.

    The ``before_publish`` hook receives each entry just before it becomes visible, and can abort the write by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before_publish: BeforePublish | None = None,
    ):
        self._folder = Folder(spark, path)
        self._before_publish = before_publish
        self._lock = threading.RLock()
        self._number, self._entry = 0, None

    @property
    def path(self) -> str:
        return self._folder.path

    def latest(self) -> tuple[int, dict | None]:
        """Return the number and content of the latest entry, or ``(0, None)`` if the journal is empty."""
        with self._lock:
            # Exponential search finds the last entry without listing years of files.
            number, stride = self._number, 1
            while stride:
                if self._folder.has(self._name(number + stride)):
                    number, stride = number + stride, stride * 2
                else:
                    stride //= 2
            if number != self._number:
                self._number, self._entry = number, self.entry(number)
            return self._number, self._entry

    def entry(self, number: int) -> dict:
        return json.loads(self._folder.read(self._name(number)))

    def append(self, entry: dict, after: int | None = None) -> int:
        """Append an entry and return its number. If ``after`` is given, fail unless it becomes entry ``after + 1``."""
        if self._before_publish:
            self._before_publish(entry)
        with self._lock:
            number = (self.latest()[0] if after is None else after) + 1
            payload = json.dumps(
                {**entry, "entry_no": number}, default=lambda value: value.isoformat()
            )
            self._folder.publish(self._name(number), payload)
            self._number, self._entry = number, json.loads(payload)
            return number

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
