"""Packing of whole documents into training sequences with as little padding as possible.

Only the lengths of the documents matter for a good packing, and there are at most as many lengths as a sequence has
places. So the documents are encoded in tasks and counted by length, and the plan is made from that small table:

- A sequence starts with the longest length that is left. A single length, a pair or a triple that fills its gap
  exactly is looked up among the lengths still available.
- Without one, the longest length that fits goes in, and the smaller gap is looked up again.
- The same combination is used as often as its lengths last, so the plan stays small however many documents there are.

Each document then finds its place by its number among the documents of its length.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.packing import with_checksums
from reviewlake.llm.texts import ROWS_OUT, read_documents
from reviewlake.llm.vocabulary import Words, once_per_worker, share_vocabulary, vocabulary_path
from reviewlake.session import materialize, new_work_dir

_ENCODED = "doc_id long, task int, first int, nth long, full long, ids binary"


class Complements:
    """Finds one to three available lengths of a given sum. Availability may only fall.

    For each sum the search goes on where it last stopped: a combination that is no longer available never is again.
    """

    def __init__(self, available: list[int]):
        self.available = available
        self._pair_at = list(range(len(available)))
        self._triple_at = list(range(len(available)))

    def _pair(self, total: int) -> tuple[int, ...]:
        have = self.available
        for a in range(min(self._pair_at[total], total - 1), (total - 1) // 2, -1):
            b = total - a
            if have[a] and have[b] and (a != b or have[a] > 1):
                self._pair_at[total] = a
                return a, b
        self._pair_at[total] = 0
        return ()

    def find(self, total: int) -> tuple[int, ...]:
        """The lengths, longest first; nothing if no combination fills the total."""
        have = self.available
        if have[total]:
            return (total,)
        if pair := self._pair(total):
            return pair
        for a in range(min(self._triple_at[total], total - 2), 0, -1):
            if have[a]:
                have[a] -= 1  # the last document of this length cannot stand in the pair as well
                rest = self._pair(total - a)
                have[a] += 1
                if rest:
                    self._triple_at[total] = a
                    return a, *rest
        self._triple_at[total] = 0
        return ()


class Place(NamedTuple):
    """Where documents ``nth`` to ``nth + times * sequences - 1`` of one length go."""

    length: int
    nth: int
    sequences: int
    sequence_id: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> tuple[list[Place], int]:
    """Places for all documents, given how many have each length, and the number of sequences used."""
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    used, sequences, places = [0] * (capacity + 1), 0, []
    index = Complements(left)
    longest = capacity
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        left[longest] -= 1
        chosen, gap, fits = [longest], capacity - longest, longest
        while gap:
            exact = index.find(gap)
            if not exact:
                fits = next((n for n in range(min(gap, fits), 0, -1) if left[n]), 0)
                if not fits:
                    break
                exact = (fits,)
            for n in exact:
                left[n] -= 1
            chosen.extend(exact)
            gap -= sum(exact)
        each = Counter(chosen)
        times = 1 + min(left[n] // k for n, k in each.items())
        offset = 0
        for n, k in each.items():
            left[n] -= k * (times - 1)
            places.extend(Place(n, used[n] + i * times, times, sequences, offset + i * n) for i in range(k))
            used[n] += k * times
            offset += n * k
        sequences += times
    return places, sequences


def _encode(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Ids of each document, the length of its first piece, and its number among those of its task with that length."""
    shared, end = share_vocabulary(docs.sparkSession, vocabulary), struct.pack("<I", end_id)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = once_per_worker(shared, Words), TaskContext.get().partitionId()
        seen, full = np.zeros(capacity + 1, np.int64).tolist(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT // 4):
                part = batch.slice(at, ROWS_OUT // 4)
                ids = [words.encode(text.as_py() or "") + end for text in part.column(1)]
                firsts, nths, fulls = [], [], []
                for x in ids:
                    more, first = divmod(len(x) // 4 - 1, capacity)
                    firsts.append(first + 1)
                    nths.append(seen[first + 1])
                    fulls.append(full)
                    seen[first + 1] += 1
                    full += more
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([task] * len(ids), pa.int32()),
                     pa.array(firsts, pa.int32()), pa.array(nths, pa.int64()), pa.array(fulls, pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "task", "first", "nth", "full", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, _ENCODED)


def _place(numbered: DataFrame, places: list[Place]) -> DataFrame:
    """The sequence and offset of each first piece, from its length and its number among all of that length."""
    table = np.array(sorted(places), np.int64).reshape(-1, len(Place._fields))
    shared = numbered.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, nth, _, sequence, offset = shared.value.T
        begins = (length << 44) + nth  # lengths and numbers as one sorted key
        for batch in batches:
            first, number = batch.column("first").to_numpy().astype(np.int64), batch.column("number").to_numpy()
            row = np.searchsorted(begins, (first << 44) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "full", "first", "ids")),
                 pa.array(sequence[row] + number - nth[row]), pa.array(offset[row])],
                names=["doc_id", "full", "first", "ids", "sequence_id", "offset"])

    return numbered.select("doc_id", "full", "first", "ids", "number").mapInArrow(
        run, "doc_id long, full long, first int, ids binary, sequence_id long, offset long")


def pack_whole_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of documents in few sequences of at most ``capacity`` ids; only longer documents are cut.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length, ids (binary, little-endian
    32-bit), sequence_id (any numbers) and offset (from 0 without gaps). The first piece of a cut document may be
    shorter and shares its sequence with others; all later ones fill a sequence each. Every document ends with
    ``end_id``, so a null or empty text is that id alone. Repeated rows are packed as often as they occur; without
    rows there are no pieces.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "best_fit")
    _encode(docs, vocabulary, end_id, capacity).write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.schema(_ENCODED).parquet(f"{folder}/ids")
    totals = materialize(encoded.groupBy("task", "first").agg(F.count("*").alias("n")), f"{folder}/totals")
    # One row for each length, at most ``capacity``.
    places, sequences = plan({r["first"]: r["n"] for r in totals.groupBy("first").agg(F.sum("n").alias("n")).collect()},
                             capacity)
    earlier = Window.partitionBy("first").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = encoded.join(before, ["task", "first"]).select(
        "doc_id", "first", "ids", (F.shiftleft(F.col("task").cast("long"), 36) + F.col("full")).alias("full"),
        (F.col("before") + F.col("nth")).alias("number"))
    placed = _place(numbered, places)

    def piece(k):
        later = k > 0
        start = F.when(later, F.col("first") + (k - 1) * capacity).otherwise(0).cast("long")
        n = F.when(later, capacity).otherwise(F.col("first")).cast("long")
        return F.struct(
            k.cast("int").alias("piece"), start.alias("start"), n.alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (n * 4).cast("int")).alias("ids"),
            F.when(later, sequences + F.col("full") + k - 1).otherwise(F.col("sequence_id")).alias("sequence_id"),
            F.when(later, 0).otherwise(F.col("offset")).cast("long").alias("offset"))

    last = F.floor((F.octet_length("ids") / 4 - F.col("first")) / capacity)
    return placed.select("doc_id", F.inline(F.transform(F.sequence(F.lit(0).cast("long"), last), piece)))


def well_filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into sequences of at most 2048 ids, with a checksum in place of each piece's ids."""
    pieces = pack_whole_documents(read_documents(spark, folder), vocabulary_path("byte_bpe_50k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
