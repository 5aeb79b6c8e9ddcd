"""Small records in a shared folder that later sessions can read.

A record is one JSON file with the next free number as its name.  A file that
exists is never written again, so of two runs that add a record at the same
time one fails, and readers see whole records only in order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Records:
    """The numbered records of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self.folder = folder
        self._path = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        if not self._files.exists(self._path):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._path)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def latest(self) -> dict | None:
        """The record with the highest number, or None if there is none."""
        numbers = self._numbers()
        return self._read(numbers[-1]) if numbers else None

    def all(self) -> list[dict]:
        """All records, the oldest first."""
        return list(map(self._read, self._numbers()))

    def newest_first(self) -> Iterator[dict]:
        """The records from the newest on, each read when it is asked for."""
        return map(self._read, reversed(self._numbers()))

    def add(self, record: dict) -> None:
        """Write the next record; fails if another run has just written it."""
        number = max(self._numbers(), default=0) + 1
        # Written in full under a hidden name first, so that no reader sees half a record.
        hidden = self._jvm.org.apache.hadoop.fs.Path(self._path, f".{number:012d}")
        with _closing(self._files.create(hidden, True)) as out:
            out.write(bytearray(json.dumps(record), "utf-8"))
        final = self._file(number)
        if self._files.exists(final) or not self._files.rename(hidden, final):
            raise FileExistsError(f"{final.toString()} was written by another run")

    def _file(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, f"{number:012d}.json")

    def _read(self, number: int) -> dict:
        with _closing(self._files.open(self._file(number))) as stream:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))


class _closing:
    """Closes a stream of the Java side at the end of a block."""

    def __init__(self, stream):
        self.stream = stream

    def __enter__(self):
        return self.stream

    def __exit__(self, *_):
        self.stream.close()
