"""Lines of many text files, small or large, as rows ``(path, line_no, value, offset)``.

Small files are read whole, many in one task. Larger ones are cut into byte ranges that different tasks read: a line
belongs to the range in which it starts, and whoever owns it reads on to its end. Their ranges are first counted and
checked, so that every line gets its number in the whole file, and a file that is not UTF-8 gives no line at all.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.sources.filetree import TASK_BYTES, arrow_fs, qualified

RANGE_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20

#: ``line_no`` and ``value`` are null in the one row of a file that is not UTF-8; ``offset`` is then its size.
LINES = "path string, line_no long, value string, offset long"


def _newline(f, at: int, size: int) -> int:
    """The place after the first newline from ``at`` on, or the end of the file."""
    while at < size:
        f.seek(at)
        block = f.read(BLOCK_BYTES)
        found = block.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(block)
    return size


def _blocks(f, start: int, length: int, size: int) -> Iterator[tuple[int, bytes]]:
    """(offset, bytes) of the lines that start in a range, in blocks of whole lines."""
    at = start if start == 0 else _newline(f, start - 1, size)
    stop = start + length
    if at >= stop:
        return
    end = _newline(f, stop - 1, size)
    while at < end:
        to = end if end - at <= BLOCK_BYTES else min(end, _newline(f, at + BLOCK_BYTES - 1, size))
        f.seek(at)
        yield at, f.read(to - at)
        at = to


def split_lines(block: bytes) -> list[str]:
    r"""Lines of a block: each ends at ``\n``, and a ``\r`` before that is dropped. Raises where it is not UTF-8."""
    lines = block.decode("utf-8").split("\n")
    last = lines.pop()
    lines = [line.removesuffix("\r") for line in lines]
    return [*lines, last] if last else lines


def _count(root: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_fs(root)
        for batch in batches:
            counted = []
            for r in batch.to_pylist():
                try:
                    with fs.open_input_file(posixpath.join(base, r["path"])) as f:
                        n = sum(len(split_lines(b)) for _, b in _blocks(f, r["start"], r["length"], r["size"]))
                    counted.append({**r, "n": n, "valid": True})
                except UnicodeDecodeError:
                    counted.append({**r, "n": 0, "valid": False})
            yield pa.RecordBatch.from_pylist(counted)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["path", "line_no", "value", "offset"])


def _read(root: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_fs(root)
        rows, held = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                path, size, no = r["path"], r["size"], r["before"]
                try:
                    with fs.open_input_file(posixpath.join(base, path)) as f:
                        if r["valid"] is None and size > BLOCK_BYTES:  # all of it, before its first line goes out
                            for _, block in _blocks(f, 0, size, size):
                                block.decode("utf-8")
                        for at, block in _blocks(f, r["start"], r["length"], size) if r["valid"] is not False else ():
                            offsets = accumulate((len(x) + 1 for x in block.split(b"\n")), initial=at)
                            for line, offset in zip(split_lines(block), offsets, strict=False):
                                no += 1
                                rows.append((path, no, line, offset))
                            held += len(block)
                            if held > BLOCK_BYTES:
                                yield _batch(rows)
                                rows, held = [], 0
                except UnicodeDecodeError:
                    r["valid"] = False
                if r["valid"] is False:
                    rows.append((path, None, None, size))
        if rows:
            yield _batch(rows)
    return run


def whole_file_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Lines of the listed ``(path, size)`` files below ``root``, each file in one task; also for streams of files."""
    zero = F.lit(0).cast("long")
    return files.select("path", "size", zero.alias("start"), F.col("size").alias("length"), zero.alias("before"),
                        F.lit(None).cast("boolean").alias("valid")).mapInArrow(_read(qualified(spark, root)), LINES)


def read_lines(spark: SparkSession, root: str, files: DataFrame, range_bytes: int = RANGE_BYTES,
               task_bytes: int = TASK_BYTES) -> DataFrame:
    """Lines of the listed ``(path, size)`` files below ``root``, about ``task_bytes`` in each task.

    Files above ``range_bytes`` are read by ranges of that size, so neither a task nor a row ever holds a whole one.
    An empty file has no lines; a last line without a newline counts, and keeps its carriage return.
    """
    base, size = qualified(spark, root), F.col("size")
    parts = files.filter(size > range_bytes).select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(range_bytes))).alias("start"))
    parts = parts.withColumn("length", F.least(F.lit(range_bytes).cast("long"), size - F.col("start")))
    counted = parts.repartition("path", "start").mapInArrow(
        _count(base), "path string, size long, start long, length long, n long, valid boolean")
    file = Window.partitionBy("path")
    earlier = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    large = counted.select("path", "size", "start", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.min("valid").over(file).alias("valid")).filter("valid or start = 0")
    zero = F.lit(0).cast("long")
    small = files.filter(size <= range_bytes).select("path", "size", zero.alias("start"), size.alias("length"),
                                                     zero.alias("before"), F.lit(None).cast("boolean").alias("valid"))
    total = files.agg(F.sum("size")).first()[0] or 0
    return small.union(large).repartition(max(1, math.ceil(total / task_bytes))).mapInArrow(_read(base), LINES)


def lines_and_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``(path, line_no, value, offset)`` of text files, ``(path, size)`` of files that are not UTF-8)."""
    return rows.filter("line_no is not null"), rows.filter("line_no is null").select("path", F.col("offset").alias("size"))
