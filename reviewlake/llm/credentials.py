"""Secrets in texts, told apart from examples by who else has them.

A key that many owners hold was copied from some manual. A key that a single owner holds looks live, also if others
have copies of the document it stands in. Candidates are found in each text, their hashes are counted over the whole
corpus by distinct repositories and owners, and the counts go back to the documents. Copies are told by samples of
their words. Everything runs inside Spark; texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.expressions import let, words_of
from reviewlake.llm.texts import read_documents
from reviewlake.session import materialize, new_work_dir

#: Kind -> (pattern, group with the secret, its least length), in the order in which spans that start together are listed.
#: The last kind is not reported if it is an example, as any long identifier looks like it.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "bare": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")
#: What a bare key holds, each at least once.
BARE_SIGNS = ("[0-9]", "[A-Z]", "[a-z]")
#: A candidate that so many owners have in documents of their own is an example.
COPIED_OWNERS = 3
#: Distinct words that are kept of a text, those of the lowest hashes. Two texts that share half of them are copies.
SAMPLED_WORDS = 64
#: Texts of fewer distinct words may be alike by chance, so they are nobody's copies.
LEAST_WORDS = 5

#: Matches of a text that are handled together. Arrays and texts grow by copying, which this keeps short.
BLOCK = 256

_FOUND = "array<struct<start:int,rank:int,end:int,secret:binary>>"


def _blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements."""
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.when(F.size(values) > 0, F.transform(starts, lambda i: F.slice(values, i * BLOCK + 1, BLOCK))).otherwise(F.array())


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """(before: what stood before each value, all: what there is in the end), starting from 0."""
    start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(values, start, lambda s, x: F.struct(
        add(s["all"], x).alias("all"), F.concat(s["before"], F.array(s["all"])).alias("before")))


def _matches(text: Column, kind: str) -> Column:
    """(start, rank, end, hash of the secret) of a kind's matches. Positions follow from the lengths of the pieces
    between matches, which ``split`` gives."""
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)
    whole, secret = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("match"), secret.alias("secret"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                 F.unhex(F.sha2(part["secret"], 256)).alias("secret")))
        good = F.length(part["secret"]) >= least  # null for the piece after the last match
        if kind == "bare":
            for sign in BARE_SIGNS:
                good = good & part["secret"].rlike(sign)
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(good, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda f: F.struct(
            (f["start"] + by).alias("start"), f["rank"], (f["end"] + by).alias("end"), f["secret"]))

    def joined(blocks: Column) -> Column:
        before = _running(F.transform(blocks, lambda b: b["at"]), lambda total, n: total + n)["before"]
        return F.flatten(F.zip_with(blocks, before, moved))

    blocks = F.transform(let(parts, _blocks), lambda b: F.aggregate(b, none, step))
    return F.when(text.rlike(pattern), let(blocks, joined)).otherwise(F.array().cast(_FOUND))


def _sample(text: Column) -> Column:
    """Hashes of some of the text's words, the same ones in every copy; none for a very short text."""
    hashes = F.array_sort(F.array_distinct(F.transform(words_of(text), lambda w: F.xxhash64(w))))
    return let(hashes, lambda x: F.when(F.size(x) >= LEAST_WORDS, F.slice(x, 1, SAMPLED_WORDS)).otherwise(
        F.array().cast("array<long>")))


def _are_copies(sample: Column, other: Column) -> Column:
    lowest = F.slice(F.array_sort(F.array_union(sample, other)), 1, SAMPLED_WORDS)
    shared = F.size(F.array_intersect(lowest, F.array_intersect(sample, other)))
    return (shared > 0) & (2 * shared >= F.size(lowest))


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """(row, doc_id, text_hash, repository, owner, found, sample); ``row`` tells repeated rows apart once written.

    ``sample`` is null for texts without candidates.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.array_sort(F.concat(*(_matches(text, kind) for kind in KINDS)))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        let(found, lambda x: F.struct(x.alias("found"), F.when(F.size(x) > 0, _sample(text)).alias("sample"))).alias("x"),
    ).select("row", "doc_id", "text_hash", "repository", "owner", "x.*")


def origins(found: DataFrame, folder: str) -> DataFrame:
    """(secret, origins): owners with documents of their own that hold a secret, counted up to ``COPIED_OWNERS``.

    One document of each secret is taken, and with it go its copies and all else of its owner. What is left belongs to
    further owners, so this is repeated until the count is full.
    """
    left = materialize(found.select(F.explode("found.secret").alias("secret"), F.coalesce("owner", F.lit("")).alias("owner"),
                                    "sample").distinct(), f"{folder}/held")
    held = left.select("secret").distinct()
    for i in range(1, COPIED_OWNERS):
        first = left.groupBy("secret").agg(F.min(F.struct("owner", "sample")).alias("first"))
        others = left.join(first, "secret").filter(
            (F.col("owner") != F.col("first.owner")) & ~_are_copies(F.col("sample"), F.col("first.sample")))
        # Written before it is grouped again, so that Spark may split a key that many texts hold.
        left = materialize(others.select("secret", "owner", "sample"), f"{folder}/held_{i}")
        held = held.union(left.select("secret").distinct())
    return held.groupBy("secret").agg(F.count(F.lit(1)).alias("origins"))


def ownership(found: DataFrame, folder: str) -> DataFrame:
    """(secret, repositories, owners, origins) over the whole corpus. Every step adds up before it shuffles, so a key
    that stands in a third of all texts is no heavier than others. A null owner counts as one owner of its own."""
    held = found.select("repository", F.coalesce("owner", F.lit("")).alias("owner"),
                        F.explode("found.secret").alias("secret"))
    by_owner = held.distinct().groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    counts = by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    return counts.join(origins(found, folder), "secret")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """(doc_id, text_hash, spans) for every row; spans have start, rank in KINDS, end, secret, repositories, owners and
    origins.

    ``origins`` are the owners when copies of a document count once, up to ``COPIED_OWNERS``. Spans of the base kinds
    always stay; a bare identifier goes if it has that many origins. Positions count characters from 0, the end being
    exclusive. Null and empty texts have no spans; repeated rows stay repeated.
    """
    folder = new_work_dir(docs.sparkSession, "secrets")
    found = materialize(candidates(docs, repository, owner), f"{folder}/candidates")
    some = found.filter(F.size("found") > 0)
    # The join only adds columns, so Spark may split a key that many texts hold.
    rated = materialize(some.select("row", F.inline("found")).join(ownership(some, folder), "secret"), f"{folder}/rated")
    spans = (rated.filter((F.col("rank") < len(BASE)) | (F.col("origins") < COPIED_OWNERS)).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "secret", "repositories", "owners", "origins")))
                  .alias("spans")))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id", "text_hash").join(spans, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", empty).alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap are replaced together."""
    def masked_part(part: Column, block: Column, begin: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            start, end = span["start"] - begin, span["end"] - begin
            before = F.substring(part, state["at"] + 1, start - state["at"])
            return F.when(start < state["at"], F.struct(
                F.greatest(state["at"], end).alias("at"), state["text"].alias("text"))).otherwise(
                F.struct(end.alias("at"), F.concat(state["text"], before, F.lit(mask)).alias("text")))

        return F.aggregate(block, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda s: s["text"])

    def up_to_its_last_end(block: Column, begin: Column) -> Column:
        last = F.array_max(F.transform(block, lambda s: s["end"]))
        return let(F.substring(text, begin + 1, F.greatest(last - begin, F.lit(0))), lambda part: masked_part(part, block, begin))

    def joined(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.array_max(F.transform(b, lambda s: s["end"])))
        return let(_running(ends, F.greatest), lambda done: F.concat(
            F.array_join(F.zip_with(blocks, done["before"], up_to_its_last_end), ""),
            F.substring(text, done["all"] + 1, F.length(text))))

    return F.when(F.size(spans) > 0, let(_blocks(spans), joined)).otherwise(text)


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with all spans as text and a digest of the base ones.

    ``n_live`` and ``n_copied`` are the spans whose secret a single owner has, and those that ``COPIED_OWNERS`` have;
    copies of one document count as a single owner.
    """
    return summarize(find_secrets(read_documents(spark, folder)))


def summarize(found: DataFrame) -> DataFrame:
    def number(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(rank: int) -> Column:
        return number(lambda s: s["rank"] == rank)

    counts = [of_kind(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE)]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"), number(lambda s: s["origins"] == 1).alias("n_live"),
                        number(lambda s: s["origins"] >= COPIED_OWNERS).alias("n_copied"))
