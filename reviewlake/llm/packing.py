"""Packing of documents into training sequences: all ids in one row, cut every ``length`` ids.

The first pass encodes the documents and writes their ids once; each task notes how many ids stand before each of
its documents. Prefix sums over the tasks' totals then give every document its place in the whole corpus, and the
second pass cuts it at multiples of the sequence length. No task needs another one's ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.texts import ROWS_OUT, read_documents
from reviewlake.llm.vocabulary import Words, once_per_worker, share_vocabulary, vocabulary_path
from reviewlake.session import new_work_dir

_ENCODED = "doc_id long, task int, before long, n long, ids binary"

#: Words whose ids a Python worker keeps; few of the rarer ones come again.
KEPT_WORDS = 200_000


def bounded_words(spec: str) -> Words:
    return Words(spec, KEPT_WORDS)


def encode_in_tasks(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Ids of each document (little-endian 32-bit, ``end_id`` last), with its task and the ids before it there."""
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    end = struct.pack("<I", end_id)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, before = once_per_worker(shared, bounded_words), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT // 4):
                part = batch.slice(at, ROWS_OUT // 4)
                ids = [words.encode(text.as_py() or "") + end for text in part.column(1)]
                counts = [len(x) // 4 for x in ids]
                places = [before := before + n for n in counts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([task] * len(ids), pa.int32()),
                     pa.array([p - n for p, n in zip(places, counts, strict=True)], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "task", "before", "n", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, _ENCODED)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids; only the last sequence may be shorter.

    Columns: doc_id, start (ids of the document before the piece), length, ids (binary, little-endian 32-bit),
    doc_tokens, sequence_id and offset, both from 0 without gaps. Every document ends with ``end_id``, so a null or
    empty text is that id alone. Repeated rows are packed as often as they occur; without rows there are no pieces.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    encode_in_tasks(docs, vocabulary, end_id).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.schema(_ENCODED).parquet(folder)
    # One row per task of the first pass.
    totals = encoded.groupBy("task").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("task_start"))
    placed = encoded.join(F.broadcast(places), "task").withColumn("at", F.col("task_start") + F.col("before"))

    def piece(k):
        begin = F.greatest(k * length, F.col("at"))
        n = F.least((k + 1) * length, F.col("at") + F.col("n")) - begin
        start = begin - F.col("at")
        return F.struct(start.alias("start"), n.alias("length"),
                        F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (n * 4).cast("int")).alias("ids"),
                        F.col("n").alias("doc_tokens"), k.alias("sequence_id"), (begin % length).alias("offset"))

    spans = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("n") - 1) / length))
    return placed.select("doc_id", F.inline(F.transform(spans, piece)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum in place of each piece's ids."""
    return with_checksums(pack_documents(read_documents(spark, folder), vocabulary_path("word_bpe_49k.json")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
