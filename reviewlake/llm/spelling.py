"""Spelling variants: words that differ by one letter, and the common word behind each rare one.

Neighbours are found by walking all words through one trie at the same time. The trie is a table of edges (node,
letter), each node being named by the letters that lead to it, and the walk is a frontier of states (word, position,
node, edits). For each depth of the trie the states there are joined with the edges there: a state follows its next
letter, and one without an edit may also take another letter or skip one of its own. A state that has made its edit
and used up its word at the end of another word has found a neighbour.

Three things keep the frontier small:

- One edit leaves the first or the second half of a word as it is. Words therefore also enter the trie backwards, and
  edits are made in the second half only, where few words share a node.
- A longer neighbour finds the shorter one, and the smaller letter the greater one.
- Each edge carries a 64-bit filter of the endings below it, which ends most hopeless walks at once.

A walk takes as many rounds as the longest word has letters. Words from ``LONG`` letters on (joined text, sequence
data) are therefore compared in a single round, by what is left when any one of their letters is taken out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import materialize, new_work_dir

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

#: From this length on, words are compared without the trie.
LONG = 32

#: Stands before the letters of words that are walked backwards.
BACKWARDS = "<"

#: Different words that a task counts at a time.
COUNTED = 500_000

_PRIME, _BASE = (1 << 61) - 1, 0x1B873593_5BD1E995 % ((1 << 61) - 1)


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of runs of Latin letters over all texts, A to Z in lower case."""
    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        long_enough = re.compile(f"{LETTERS.pattern[:-1]}{{{least_length},}}")
        for batch in batches:
            for text in batch.column(0):
                lowered = (text.as_py() or "").encode().lower().decode()  # bytes know only the letters A to Z
                counts.update(map(re.Match.group, long_enough.finditer(lowered)))
                if len(counts) > COUNTED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


def _from(text: Column, at: Column) -> Column:
    """What stands from a position (from 0) on."""
    return F.substring(text, at + 1, F.lit(1 << 30))


def _letter(text: Column, at: Column) -> Column:
    return F.substring(text, at + 1, F.lit(1))


def _bit(ending: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(ending), F.lit(64)))


def _second_half(word: Column) -> Column:
    """The first position of a word at which edits are made."""
    mark = word.startswith(BACKWARDS).cast("int")
    return (mark + F.floor((F.length(word) - mark) / 2)).cast("int")


def _edges(words: DataFrame) -> DataFrame:
    """(depth, node, letter, endings): what follows each node in the second halves; no letter where a word ends."""
    word, depth = F.col("word"), F.col("depth")
    steps = words.select("word", F.explode(F.sequence(_second_half(word), F.length(word))).alias("depth"))
    return steps.groupBy("depth", F.left(word, depth).alias("node"), _letter(word, depth).alias("letter")).agg(
        F.bit_or(_bit(_from(word, depth + 1))).alias("endings"))


def _step(words: DataFrame, states: DataFrame | None, edges: DataFrame, depth: int) -> DataFrame:
    """The states one letter below ``depth``; ``found`` where a walk has ended at a word, which is then the node."""
    word, at, letter, edited = F.col("word"), F.col("position"), F.col("letter"), F.col("edits") == 1
    started = words.filter((_second_half(word) <= depth) & (F.length(word) > depth)).select(
        "word", F.lit(depth).alias("position"), F.left(word, F.lit(depth)).alias("node"), F.lit(0).alias("edits"))
    own, following = _letter(word, at), _letter(word, at + 1)

    def moved_to(position: Column, allowed: Column) -> Column:
        return F.when(allowed & (F.col("endings").bitwiseAND(_bit(_from(word, position))) != 0), position)

    same_or_other = moved_to(at + 1, F.when(edited, letter == own).otherwise(letter > own))
    # Of equal letters in a row only the last one is skipped, as the results are the same.
    without_own = moved_to(at + 2, ~edited & (letter == following) & (own != following))
    return (started.unionByName(states) if states else started).join(edges, "node").select(
        "word", F.explode(F.array_compact(F.array(same_or_other, without_own))).alias("position"),
        F.concat("node", letter).alias("node"), F.lit(1).alias("edits"), (letter == "").alias("found"))


def _walk(words: DataFrame, folder: str) -> DataFrame:
    """Pairs (word, other) of words that differ by one letter; each pair in one or both orders."""
    spark = words.sparkSession
    both = materialize(words.select("word").union(words.select(F.concat(F.lit(BACKWARDS), F.reverse("word")))),
                       f"{folder}/words")
    _edges(both).write.partitionBy("depth").parquet(f"{folder}/edges")
    edges = spark.read.schema("node string, letter string, endings long, depth int").parquet(f"{folder}/edges")
    first, last = both.agg(F.min(_second_half(F.col("word"))), F.max(F.length("word"))).first()
    states, ends = None, []
    for depth in range(first or 0, (last or 0) + 1):
        here = edges.filter(F.col("depth") == depth).drop("depth")
        ends.append(materialize(_step(both, states, here, depth), f"{folder}/states/{depth}"))
        states = ends[-1].filter("not found").drop("found")

    def forwards(word: Column) -> Column:
        return F.when(word.startswith(BACKWARDS), F.reverse(_from(word, F.lit(1)))).otherwise(word)

    found = spark.read.schema(ends[0].schema).parquet(*(f"{folder}/states/{d}" for d in range(first or 0, (last or 0) + 1)))
    return found.filter("found").select(forwards(F.col("word")).alias("word"), forwards(F.col("node")).alias("other"))


def _shortened(word: str) -> Iterator[tuple[int, int]]:
    """(position, name of what is left without its letter), and the word's own name at -1; linear in its length."""
    names = list(accumulate(map(ord, word), lambda h, c: (h * _BASE + c) % _PRIME, initial=0))
    yield -1, names[-1]
    ending, power = 0, 1
    for i in range(len(word) - 1, -1, -1):
        yield i, (names[i] * power + ending) % _PRIME
        ending = (ord(word[i]) * power + ending) % _PRIME
        power = power * _BASE % _PRIME


def _compare_long(words: DataFrame, folder: str) -> DataFrame:
    """The pairs of ``_walk`` for words of any length, in one round.

    Words that differ in one letter are equal without it. A shorter neighbour equals the longer one without a letter.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column(0):
                rows = list(_shortened(word.as_py()))
                for i in range(0, len(rows), 100_000):
                    at, name = zip(*rows[i:i + 100_000], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([rows[0][1]] * len(at), pa.int64()), pa.array(at, pa.int32()), pa.array(name, pa.int64()),
                         pa.array([word.as_py() if p < 0 else None for p in at], pa.string())],
                        names=["id", "at", "name", "word"])

    names = materialize(words.select("word").mapInArrow(run, "id long, at int, name long, word string"), folder)
    whole, less = names.filter("at < 0").select("id", "word"), names.filter("at >= 0").select("id", "at", "name")
    replaced = less.join(less.withColumnRenamed("id", "other_id"), ["at", "name"]).filter("id < other_id")
    skipped = less.join(whole.select(F.col("id").alias("other_id")), F.col("name") == F.col("other_id"))
    pairs = replaced.select("id", "other_id").union(skipped.select("id", "other_id"))
    other = whole.select(F.col("id").alias("other_id"), F.col("word").alias("other"))
    near = F.levenshtein("word", "other", 1) == 1  # names of different texts may agree by chance
    return pairs.distinct().join(whole, "id").join(other, "other_id").filter(near).select("word", "other")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): where a word's forms lead in the end. Counts grow tenfold with each form, so paths are short."""
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.select("word", "root").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/{turn}")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        turn += 1


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of the corpus with its most frequent neighbour, if that is ``times`` as frequent.

    Columns: word, form (that neighbour, or null; of equally frequent ones the first in code-point order), root (the
    form's form and so on to the last; the word itself without a form), n (occurrences), n_near (words that differ
    from it by one letter inserted, deleted or replaced) and form_n (occurrences of the form). Words are runs of Latin
    letters of ``least_length`` or more that occur ``least_count`` times in all texts together, A to Z in lower case.
    Null and empty texts have no words; repeated rows count again.
    """
    folder = new_work_dir(docs.sparkSession, "spelling")
    words = materialize(count_words(docs, least_length, least_count), f"{folder}/counts")
    length = F.length("word")
    pairs = _walk(words.filter(length <= LONG), f"{folder}/trie").union(
        _compare_long(words.filter(length >= LONG), f"{folder}/long"))
    near = pairs.union(pairs.select("other", "word")).distinct()
    best = near.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    roots = _roots(forms.filter("form is not null"), f"{folder}/roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
