"""A streaming source of the files that land below a folder: ``(path, size)`` of each, once.

Spark's own file source skips folders whose names start with ``_`` or ``.`` and files that end with ``._COPYING_``.
This one goes by a file's own name only. For each micro-batch it writes the new names to a numbered list in a log
folder; the offset of the stream is the number of the last list. A restarted stream reads the lists to know which
files it has had, and a repeated batch reads the same list again.
"""

from __future__ import annotations

import posixpath
import time
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from reviewlake.sources.filetree import TASK_BYTES, arrow_fs, qualified

FILES = pa.schema([("path", pa.string()), ("size", pa.int64())])


class Slice(InputPartition):
    """Rows ``start`` to ``stop`` of one list."""

    def __init__(self, number: int, start: int, stop: int):
        self.number, self.start, self.stop = number, start, stop


class LandedFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root, self.log = options["path"], options["log"]
        wait = options.get("wakeafter")
        self.wait = None if wait is None else float(wait)
        self.seen: set[str] | None = None
        self.last = 0
        self.due: deque[float] = deque()

    def _list_file(self, number: int) -> str:
        return posixpath.join(arrow_fs(self.log)[1], f"{number}.parquet")

    def _remember(self) -> None:
        from pyarrow import fs as pafs
        fs, log = arrow_fs(self.log)
        fs.create_dir(log, recursive=True)
        self.seen = set()
        lists = [x for x in fs.get_file_info(pafs.FileSelector(log)) if x.base_name.removesuffix(".parquet").isdigit()]
        for x in sorted(lists, key=lambda x: int(x.base_name.removesuffix(".parquet"))):
            self.last = int(x.base_name.removesuffix(".parquet"))
            self.seen.update(pq.read_table(x.path, filesystem=fs, columns=["path"])["path"].to_pylist())
            self.due.append(x.mtime.timestamp())

    def _new_files(self) -> Iterator[tuple[str, int]]:
        from pyarrow import fs as pafs
        fs, base = arrow_fs(self.root)
        folders = [base]
        while folders:
            for x in fs.get_file_info(pafs.FileSelector(folders.pop(), allow_not_found=True)):
                if x.type == pafs.FileType.Directory:
                    folders.append(x.path)
                elif x.type == pafs.FileType.File and x.base_name[0] not in "_.":
                    path = posixpath.relpath(x.path, base)
                    if path not in self.seen:
                        yield path, int(x.size or 0)

    def initialOffset(self) -> dict:
        return {"list": 0}

    def latestOffset(self) -> dict:
        """Lists what is new. With ``wakeAfter``, an empty list follows each list once it is that many seconds old."""
        if self.seen is None:
            self._remember()
        new, wake = sorted(self._new_files()), False
        while self.wait is not None and self.due and self.due[0] + self.wait <= time.time():
            self.due.popleft()
            wake = True
        if new or wake:
            paths, sizes = zip(*new, strict=True) if new else ((), ())
            fs, target = arrow_fs(self.log)[0], self._list_file(self.last + 1)
            pq.write_table(pa.table([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], schema=FILES),
                           target + ".part", filesystem=fs)
            fs.move(target + ".part", target)
            self.last += 1
            self.seen.update(paths)
            if new:
                self.due.append(time.time())
        return {"list": self.last}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        found = []
        for number in range(start["list"] + 1, end["list"] + 1):
            begin, held = 0, 0
            sizes = pq.read_table(self._list_file(number), filesystem=arrow_fs(self.log)[0], columns=["size"])["size"]
            for i, size in enumerate(sizes.to_pylist()):
                if held and held + size > TASK_BYTES:
                    found.append(Slice(number, begin, i))
                    begin, held = i, 0
                held += max(size, 1 << 14)  # opening a file costs about as much as reading so many bytes
            if begin < len(sizes):
                found.append(Slice(number, begin, len(sizes)))
        return found

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        listed = pq.read_table(self._list_file(partition.number), filesystem=arrow_fs(self.log)[0])
        yield from listed.slice(partition.start, partition.stop - partition.start).to_batches(max_chunksize=10_000)


class LandedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return "path string, size long"

    def streamReader(self, schema) -> LandedFilesReader:
        return LandedFilesReader(self.options)


def landed_files(spark: SparkSession, root: str, log: str, wake_after: float | None = None) -> DataFrame:
    """Streaming ``(path, size)`` of new files below ``root``, path relative to it.

    Left out are files whose own names start with ``_`` or ``.``. ``log`` is a folder on shared storage that belongs
    to one query, as its checkpoint does. A path counts once, whatever is written there later. With ``wake_after``
    there is also an empty batch that many seconds after each batch with files, for jobs that must act on time.
    """
    spark.dataSource.register(LandedFiles)
    reader = spark.readStream.format("landed_files").option("path", qualified(spark, root)).option("log", qualified(spark, log))
    if wake_after is not None:
        reader = reader.option("wakeAfter", wake_after)
    return reader.load()
