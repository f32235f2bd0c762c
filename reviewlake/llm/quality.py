"""Quality rules for texts: length, repetition, and how far a text's make-up is from that of its language.

The make-up is two histograms: kinds of characters, and common words. Both are compared with references, one pair for
each language, by Jensen-Shannon distance. The common words and the references are counted over the whole corpus, so
nothing has to be known about a language beforehand. Everything runs inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.expressions import let, words_of
from reviewlake.llm.texts import read_documents
from reviewlake.session import materialize, new_work_dir

#: So many of the most common words of a language make its histogram.
COMMON_WORDS = 10
#: Word counts of a language are merged in so many parts first, since every task has some for every language. All counts
#: of a task go to one part, so that it holds one table for each language.
PARTS = 128
#: Character kinds: lower case, upper case, numbers, blanks, and letters without case with their marks; what is left are
#: signs.
CHARACTERS = [r"\p{Ll}+", r"\p{Lu}+", r"\p{N}+", r"\s+", r"[\p{L}\p{M}]+"]
#: Fewer words say nothing certain about repetition or make-up.
LEAST_WORDS = 50
#: Words are fewer than characters, so their histogram is steady only from so many words on.
STEADY_WORDS = 200
#: Largest distances of a kept text. They run from 0 (equal) to 1 (nothing in common). Ordinary prose stays below
#: 0.23 by characters and 0.19 by words. In texts of fewer than ``STEADY_WORDS``, chance adds to the distance by words,
#: so its limit rises evenly to the second value at ``LEAST_WORDS``.
MOST_CHARACTER_DISTANCE = 0.28
MOST_WORD_DISTANCE = 0.21
MOST_SHORT_WORD_DISTANCE = 0.285


def _repeated_words(words: Column) -> Column:
    """Words within runs of three that occur twice or more, the first occurrence included."""
    runs = F.transform(F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3)), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["run"] == F.get(ordered, i - 1)["run"])
                         | (x["run"] == F.get(ordered, i + 1)["run"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def counted(runs: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(runs, lambda x: x["run"])))
        return F.when(distinct < F.size(runs), let(F.sort_array(runs), covered)).otherwise(0)

    return F.when(F.size(words) > 3, let(runs, counted)).otherwise(0).cast("long")


def _character_counts(text: Column, kinds: list[str] = CHARACTERS) -> Column:
    """Characters of each kind and of none, each found in what the kinds before have left."""
    if not kinds:
        return F.array(F.length(text))
    rest = F.regexp_replace(text, kinds[0], "")
    return let(rest, lambda r: F.concat(F.array(F.length(text) - F.length(r)), _character_counts(r, kinds[1:])))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most common words of each language in ``lang``, twice as many as needed.

    The counts behind this order are estimates, too high by a few in 10,000 words at most. So the final choice is left
    to ``references``, which counts exactly.
    """
    words = let(words_of(F.lower("text")), lambda x: F.when(F.size(x) >= LEAST_WORDS, x))
    parts = (docs.filter("lang is not null").select("lang", (F.spark_partition_id() % PARTS).alias("part"),
                                                    F.explode(words).alias("word"))
             .groupBy("lang", "part").agg(F.expr("approx_top_k_accumulate(word, 20000)").alias("counts")))
    top = parts.groupBy("lang").agg(F.expr("approx_top_k_estimate(approx_top_k_combine(counts, 20000), 100)").alias("top"))
    spelled = F.filter(F.col("top.item"), lambda w: w.rlike(r"^[\p{L}\p{M}'\u2019]+$"))
    return {row["lang"]: row["words"] for row in top.select("lang", F.slice(spelled, 1, 2 * COMMON_WORDS).alias("words")).collect()}


def _common_counts(words: Column, common: list[str]) -> Column:
    """Occurrences of each common word that is there."""
    longest = max(map(len, common), default=0)
    lowered = F.transform(F.filter(words, lambda w: F.length(w) <= longest), F.lower)

    def each(found: Column) -> Column:
        return F.map_from_entries(F.transform(F.array_distinct(found), lambda word: F.struct(
            word, F.size(F.filter(found, lambda w: w == word)))))

    return let(F.filter(lowered, lambda w: w.isin(common)), each)


def measure(docs: DataFrame, common: list[str]) -> DataFrame:
    """Counts that the rules need, one row for each document; the texts are left behind."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeated_words(words).alias("n_repeat_words"), _common_counts(words, common).alias("common"))

    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("lang").alias("language"), let(words_of(text), counts).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _character_counts(text).alias("characters"),
    ).select("doc_id", "text_hash", "language", "w.*", "n_symbols", "n_dup_lines", "characters")


def references(measured: DataFrame, common: dict[str, list[str]]) -> list[tuple[list[float], list[str], list[float]]]:
    """(shares of character kinds, common words, their shares and that of all others) of each language in the corpus: a
    few dozen numbers for each, however large the corpus."""
    if not common:
        return []
    known = measured.filter(F.col("language").isNotNull() & (F.col("n_words") >= LEAST_WORDS))
    kinds = F.array(*(F.sum(F.get("characters", F.lit(i)).cast("double")) for i in range(len(CHARACTERS) + 1)))
    totals = known.groupBy("language").agg(kinds.alias("characters"), F.sum("n_words").alias("n_words")).collect()
    own = F.create_map(*(F.lit(x) for pair in common.items() for x in pair))
    counted = (known.select("language", F.explode("common").alias("word", "n"))
               .filter(F.array_contains(F.try_element_at(own, F.col("language")), F.col("word")))
               .groupBy("language", "word").agg(F.sum("n").alias("n")).collect())
    found = []
    for row in totals:
        most = sorted((-x["n"], x["word"]) for x in counted if x["language"] == row["language"])[:COMMON_WORDS]
        shares = [-n / row["n_words"] for n, _ in most]
        found.append(([x / sum(row["characters"]) for x in row["characters"]], [word for _, word in most],
                      [*shares, 1 - sum(shares)]))
    return found


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _most_word_distance(n_words: Column) -> Column:
    missing = F.greatest(STEADY_WORDS - n_words, F.lit(0)) / (STEADY_WORDS - LEAST_WORDS)
    return MOST_WORD_DISTANCE + (MOST_SHORT_WORD_DISTANCE - MOST_WORD_DISTANCE) * missing


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three. ``kept``: not failed,
    and close enough to some language in both histograms. The distances are those to the language that suits best. The
    language column only sorts texts into references; it does not decide about a text, so it may be wrong or null.
    Without any reference no text is too far. Null and empty texts have no words and fail; repeated rows stay repeated.
    """
    common = common_words(docs)
    every = sorted({word for words in common.values() for word in words})
    measured = materialize(measure(docs, every), new_work_dir(docs.sparkSession, "quality"))
    known = references(measured, common)
    most_word_distance = _most_word_distance(F.col("n_words"))

    def compared(own: Column) -> Column:
        def with_language(language: Column) -> Column:
            counts = F.transform(language["words"], lambda w: F.coalesce(F.try_element_at("common", w), F.lit(0)).cast("double"))
            others = let(counts, lambda x: F.concat(x, F.array(F.col("n_words") - F.aggregate(x, F.lit(0.0), lambda a, n: a + n))))
            both = F.struct(distance(own, language["characters"]).alias("characters"),
                            distance(_shares(others), language["shares"]).alias("words"))
            return let(both, lambda d: F.struct(
                F.greatest(d["characters"] / MOST_CHARACTER_DISTANCE, d["words"] / most_word_distance).alias("worst"),
                d["characters"].alias("characters"), d["words"].alias("words")))

        languages = F.array(*(F.struct(F.lit(characters).alias("characters"), F.lit(words).cast("array<string>").alias("words"),
                                       F.lit(shares).alias("shares")) for characters, words, shares in known))
        return F.array_min(F.transform(languages, with_language))

    nearest = let(_shares(F.col("characters").cast("array<double>")), compared) if known else F.struct(
        F.lit(0.0).alias("worst"), F.lit(0.0).alias("characters"), F.lit(0.0).alias("words"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("nearest", nearest)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.col("nearest.worst") <= 1)).alias("kept"),
                    F.col("nearest.characters").alias("character_distance"), F.col("nearest.words").alias("word_distance"),
                    "text_hash"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict of every document."""
    return judge(read_documents(spark, folder))
