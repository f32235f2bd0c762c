"""Near-duplicate documents: HyperMinHash sketches propose links, full sets of word shingles decide on them.

Documents with the same set of shingles are one class, told by a 128-bit digest of that set and numbered. A class is
sketched as 128 minima of random hash functions, each stored as its number of leading zeros and ten bits after them.
Classes that agree in a band of four such registers meet in a bucket. Two steps then find all links without making all
pairs:

1. Each class is compared with one hub, the one of the smallest document id that it meets in any bucket. This joins most copies.
2. Buckets that still hold several components compare only classes of different ones, in blocks of bounded size.
   The sketches estimate the similarity, corrected for registers that are equal by chance; distances to a shared
   hub rule out more pairs, as Jaccard distance obeys the triangle inequality. A larger sketch, made only for
   classes that met another, settles most of the rest.

Whatever passes is confirmed on full sets. Of a million pairs with a similarity of just 0.75, all steps together lose
seven at most: five share no band, and the estimates drop two.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.texts import read_documents
from reviewlake.operators.graph import connected_components
from reviewlake.session import materialize, new_work_dir, remove_own_path

SHINGLE = 5
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Similarity of a link, in hundredths.
LINKED = 75
#: An estimate may fall short by this much: five standard deviations at the similarity of a link.
SLACK = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Registers of one byte each that classes with a bucket get in addition: they tell 0.70 from 0.75.
FINE = 1024
FINE_SLACK = 5 * (0.75 * 0.25 / FINE) ** 0.5
#: Classes of a bucket that are compared with as many others in one go.
BLOCK = 1000
#: Bits of the map that tells which rows a join can need: 8 MB, however many there are.
MAP_BITS = 1 << 26

_random = np.random.default_rng(20_240_501)
_SIGN_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTORS = _random.integers(1, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_FINE_FACTORS = _random.integers(1, 2**32, FINE, dtype=np.uint32) | np.uint32(1)
_FINE_SHIFTS = _random.integers(0, 2**32, FINE, dtype=np.uint32)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    return tuple(np.multiply.accumulate(np.where(np.arange(size) > 0, base, ones)) for base in (_BASE, _BASE_INVERSE))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words; of all words if there are fewer."""
    signs = np.frombuffer(text.encode().translate(_LOWER), np.uint8)
    blank = np.concatenate(([True], _IS_BLANK[signs], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    powers, inverse = _powers(1 << max(16, len(signs).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_SIGN_KEYS[signs] * powers[: len(signs)], dtype=np.uint64)))
    words = _mix((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])
    n = max(1, len(words) - SHINGLE + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        runs += words[k:k + n] * _PLACES[k]
    return np.unique(_mix(runs))


def minima(sets: list[np.ndarray], factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The least value of each hash function (columns) over each set (rows); none of the sets is empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(factors, shifts, strict=True)], 1)


def fine_registers(sets: list[np.ndarray]) -> np.ndarray:
    """One byte of each of many minima; different minima share it once in 256 times."""
    return ((minima(sets, _FINE_FACTORS, _FINE_SHIFTS) * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed minima for each set; none of the sets is empty."""
    least = minima(sets, _FACTORS, _SHIFTS)
    part, length = np.frexp(np.maximum(least, 1).astype(np.float64))
    mantissa = ((part * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return ((32 - length).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def chance(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How likely registers of different minima are equal, for sets of these sizes."""
    at = 2.0 ** -np.arange(33)

    def zeros(n: np.ndarray) -> np.ndarray:
        none_below = np.exp(-n[:, None] * at)
        return none_below[:, 1:] - none_below[:, :-1]

    return zeros(sizes) @ zeros(others).T / (1 << MANTISSA_BITS)


def _digest(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, same: digest of the set, registers, keys: one for each band); null for an empty set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = [shingles(text.as_py() or "") for text in part.column(1)]
                full = [i for i, s in enumerate(sets) if len(s)]
                found, keys = [None] * len(sets), [None] * len(sets)
                if full:
                    rows = registers([sets[i] for i in full])
                    spread = rows.reshape(len(full), BANDS, ROWS).astype(np.uint64)
                    banded = _mix(_mix((spread * _PLACES[:ROWS]).sum(2, dtype=np.uint64)) + _SIGN_KEYS[:BANDS])
                    for i, row, key in zip(full, rows, banded.view(np.int64), strict=True):
                        found[i], keys[i] = row.tobytes(), key
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_digest(s) for s in sets], pa.binary()),
                     pa.array(found, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "same", "registers", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, registers binary, keys array<long>")


def _possible(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the only column of ``wanted``, and a few others.

    Each wanted number sets one bit of a map that all tasks get, so a join that follows shuffles few rows in vain.
    """
    def place(name: str):
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(MAP_BITS))

    bits = (wanted.select(place(wanted.columns[0]).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("map_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map_bits")))
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("map_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(place(column)) == F.col("map_part")) & is_set, "left_semi")


def _full_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = [shingles(text.as_py() or "") for text in part.column(0)]
                some = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([r.tobytes() for r in fine_registers(some)], pa.binary())],
                    names=["same", "hashes", "fine"])

    found = docs.select("text").mapInArrow(run, "same binary, hashes binary, fine binary")
    return found.filter("same is not null").dropDuplicates(["same"])


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, other, shared, united): sizes of intersection and union of the full sets; pairs hold the ``hashes`` of id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, united = [], []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                shared.append(both)
                united.append(len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(united, pa.int64())],
                names=["id", "other", "shared", "united"])

    right = sets.select(F.col("id").alias("other"), F.col("hashes").alias("other_hashes"))
    both = pairs.join(right, "other").select("id", "other", "hashes", "other_hashes")
    return both.mapInArrow(run, "id long, other long, shared long, united long")


def _is_link():
    return 100 * F.col("shared") >= LINKED * F.col("united")


def _blocks(members: DataFrame) -> DataFrame:
    """The members of buckets with several components, dealt to the groups in which they are compared.

    Members of the hub's component need no comparison with each other, so they meet the others only. Both sides are
    cut into blocks of their own, and a member is copied once for each block of the other side: a few others in a
    large bucket leave one copy of each of its members.

    Similar classes agree in several bands, so they meet in as many buckets. Of buckets with the same members only that
    of the lowest band is dealt: a pair counts in the first band in which it agrees.
    """
    own = F.col("component") == F.col("main")
    same_members = [F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"members_{k}") for k in range(2)]
    buckets = (members.groupBy("key").agg(F.min("band").alias("band"), F.min("component").alias("main"),
                                          F.max("component").alias("last"), *same_members)
               .filter("main < last").groupBy("main", "members_0", "members_1")
               .agg(F.min(F.struct("band", "key")).alias("kept")).select("kept.key", "main"))
    sized = members.join(buckets, "key")
    sizes = sized.groupBy("key").agg(F.ceil(F.count_if(own) / BLOCK).alias("main_blocks"),
                                     F.ceil(F.count_if(~own) / BLOCK).alias("other_blocks"))
    block = F.pmod(F.xxhash64("id"), F.when(own, F.col("main_blocks")).otherwise(F.col("other_blocks")))
    mains = F.sequence(F.lit(0).cast("long"), F.col("main_blocks") - 1)
    others = F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)
    with_main = F.when(own, F.transform(others, lambda k: F.struct(F.lit(True).alias("with_main"), k.alias("i"), block.alias("j")))).otherwise(
        F.transform(mains, lambda k: F.struct(F.lit(True).alias("with_main"), block.alias("i"), k.alias("j"))))
    among_others = F.when(own, F.array().cast("array<struct<with_main:boolean,i:bigint,j:bigint>>")).otherwise(
        F.transform(others, lambda k: F.struct(F.lit(False).alias("with_main"), F.least(k, block).alias("i"),
                                               F.greatest(k, block).alias("j"))))
    return sized.join(sizes, "key").select(
        "key", "band", "id", "component", own.alias("own"), F.explode(F.concat(with_main, among_others)).alias("group"))


def _likely_pairs(blocks: DataFrame) -> DataFrame:
    """(id, other) of different components whose corrected estimate allows a link, once for all their buckets."""
    names = ["key", "group", "band", "id", "component", "hub", "distance", "n_shingles", "registers", "fine", "own"]

    def compare(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        _, group, band, ids, parts, hubs, far, sizes, found, fine, own = map(list, zip(*rows, strict=True))
        with_main = group[0]["with_main"]
        ids, parts, hubs, far, sizes, own = map(np.array, (ids, parts, hubs, far, sizes, own))
        found = np.frombuffer(b"".join(found), np.uint16).reshape(len(ids), REGISTERS)
        fine = np.frombuffer(b"".join(fine), np.uint8).reshape(len(ids), FINE)
        left = np.flatnonzero(~own)
        right = np.flatnonzero(own) if with_main else left
        for at in range(0, len(left), 16):
            some = left[at:at + 16]
            equal = (found[some][:, None] == found[right]).sum(2, dtype=np.int16)
            by_chance = chance(sizes[some], sizes[right])
            estimate = (equal / REGISTERS - by_chance) / (1 - by_chance)
            keep = (estimate >= LINKED / 100 - SLACK) & (parts[some][:, None] != parts[right])
            keep &= (hubs[some][:, None] != hubs[right]) | (
                np.abs(far[some][:, None] - far[right]) <= 1 - LINKED / 100 + 1e-9)
            if not with_main:
                keep &= ids[some][:, None] < ids[right]
            a, b = np.nonzero(keep)
            a, b = some[a], right[b]
            agree = (found[a] == found[b]).reshape(-1, BANDS, ROWS).all(2)
            first = agree.argmax(1) == band[0]
            a, b = a[first], b[first]
            closer = ((fine[a] == fine[b]).mean(1) - 1 / 256) / (1 - 1 / 256) >= LINKED / 100 - FINE_SLACK
            a, b = ids[a[closer]], ids[b[closer]]
            yield from zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[tuple]]:
            held: list[tuple] = []
            for batch in batches:
                for row in zip(*(batch.column(i).to_pylist() for i in range(len(names))), strict=True):
                    if held and row[:2] != held[0][:2]:
                        yield held
                        held = []
                    held.append(row)
            if held:
                yield held

        pairs: list[tuple[int, int]] = []
        schema = pa.schema([("id", pa.int64()), ("other", pa.int64())])
        for rows in groups():
            pairs.extend(compare(rows))
            if len(pairs) >= 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], schema=schema)
                pairs = []
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], schema=schema)

    dealt = blocks.select(*names).repartition("key", "group").sortWithinPartitions("key", "group")
    return dealt.mapInArrow(run, "id long, other long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents linked at a similarity of 0.75 or more, by their groups.

    The text is lower-cased (A to Z) and split at blanks. A link needs the sets of distinct five-word runs to share
    three quarters of their union. ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    document of that id. A null or blank text has no shingles and no links. Rows of one id count as one document
    with several texts; a null id keeps its row without any link. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near_duplicates")
    sketches = materialize(sketch(docs), f"{folder}/sketches")
    named = sketches.filter("doc_id is not null and same is not null")
    # Texts of one set have one sketch. The written numbers are used from here on, so a task that runs again cannot change them.
    classes = materialize(named.groupBy("same").agg(F.min("doc_id").alias("doc_id"),
                                                    *(F.first(c).alias(c) for c in ("n_shingles", "registers", "keys")))
                          .withColumn("id", F.monotonically_increasing_id()), f"{folder}/classes")
    sketches = materialize(sketches.select("doc_id", "n_shingles", "same"), f"{folder}/documents")
    named = sketches.filter("doc_id is not null and same is not null")
    remove_own_path(spark, f"{folder}/sketches")

    # Few keys are shared, so only those of several classes are joined with what else is known of a class.
    met = classes.select("id", "doc_id", F.posexplode("keys").alias("band", "key"))
    keys = materialize(met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"), f"{folder}/keys")
    buckets = materialize(_possible(met, "key", keys).join(keys, "key"), f"{folder}/buckets")
    hubs = buckets.groupBy("key").agg(F.min(F.struct("doc_id", "id")).alias("hub"))
    first = materialize(buckets.join(hubs, "key").groupBy("id").agg(F.min("hub")["id"].alias("hub")), f"{folder}/hubs")

    compared = materialize(_possible(classes.drop("keys"), "id", first.select("id")).join(first, "id"), f"{folder}/compared")
    sets = _full_sets(_possible(docs.select("doc_id", "text"), "doc_id", compared.select("doc_id")))
    sets = materialize(sets.join(compared.drop("doc_id"), "same").drop("same"), f"{folder}/sets")
    measured = materialize(_similarities(sets.filter("id <> hub").select("id", F.col("hub").alias("other"), "hashes"),
                                         _possible(sets, "id", first.select("hub"))), f"{folder}/hub_links")
    links = measured.filter(_is_link()).select(F.col("id").alias("src"), F.col("other").alias("dst"))
    joined = materialize(connected_components(first.select("id"), links, f"{folder}/stars"), f"{folder}/joined")

    members = materialize(buckets.select("key", "band", "id").join(joined, "id"), f"{folder}/members")
    blocks = materialize(_blocks(members), f"{folder}/blocks")
    distances = measured.select("id", (1 - F.col("shared") / F.col("united")).alias("distance"))
    details = (_possible(sets.drop("hashes"), "id", blocks.select("id")).join(distances, "id", "left").fillna({"distance": 0.0}))
    likely = materialize(_likely_pairs(blocks.join(details, "id")), f"{folder}/likely")
    left = likely.join(_possible(sets.select("id", "hashes"), "id", likely.select("id")), "id")
    right = _possible(sets, "id", likely.select("other"))
    more = (materialize(_similarities(left, right), f"{folder}/other_links").filter(_is_link())
            .join(joined, "id").withColumnRenamed("component", "src")
            .join(joined.select(F.col("id").alias("other"), F.col("component").alias("dst")), "other")
            .select("src", "dst"))
    # The texts of one document belong together.
    several = (named.groupBy("doc_id").agg(F.min(F.xxhash64("same")).alias("first"), F.max(F.xxhash64("same")).alias("last"))
               .filter("first < last").select("doc_id"))
    texts = (named.select("doc_id", "same").join(several, "doc_id", "left_semi").distinct()
             .join(classes.select("same", "id"), "same").select("doc_id", "id"))
    texts = texts.join(texts.groupBy("doc_id").agg(F.min("id").alias("one")), "doc_id").select("id", "one").distinct()
    component = joined.select("id", "component")
    own = (texts.join(component, "id", "left").join(component.select(F.col("id").alias("one"), F.col("component").alias("dst")), "one", "left")
           .select(F.coalesce("component", "id").alias("src"), F.coalesce("dst", "one").alias("dst")))
    own = materialize(own, f"{folder}/own_links")
    parts = joined.select(F.col("component").alias("id")).union(own.select("src")).distinct()
    merged = connected_components(parts, more.union(own.filter("src <> dst")), f"{folder}/merged")
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("merged"))
    placed = (classes.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
              .join(merged, "component", "left").select("same", "doc_id", F.coalesce("merged", "component").alias("merged")))
    placed = materialize(placed, f"{folder}/placed")
    least = placed.groupBy("merged").agg(F.min("doc_id").alias("component_id"))
    labelled = placed.join(least, "merged").select("same", "component_id")
    return (sketches.select("doc_id", "n_shingles", "same").join(labelled, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder))
