import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import quality
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, saved


def plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_computation(spark, tmp_path):
    r = random.Random(4)
    bits = ["a", "b", "the", "of", "#", "|x|", "\n", "\n\n", "\t", "é", "😀", "\r\n", "<b>", "\x0b", " "]
    texts = ODD_TEXTS + [" ".join(r.choices(bits, k=r.randint(1, 80))) for _ in range(300)] + ["a a a", "a a a a", "same"] * 2
    got = quality.document_quality(spark, saved(spark, documents(spark, texts), tmp_path)).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = plain(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.base_failed and row.kept)


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    m = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    expected = math.sqrt(sum(a * math.log2(a / c) / 2 for x in (p, q) for a, c in zip(x, m, strict=True) if a))
    df = spark.range(1).select(quality.distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q))).alias("d"))
    assert df.first().d == pytest.approx(expected)


def test_labelled_texts(spark):
    folder = os.path.join(data_root(), "sf0.01")
    judged = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = judged.filter("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {r.quality: r.kept for r in rows.collect()}
    assert shares[1] > 0.995 and shares.get(0, 0) < 0.6


def test_short_tables_are_not_kept(spark):
    r = random.Random(9)

    def word():
        return "".join(r.choices("aeiounrst", k=6))

    prose = [" ".join(r.choice(["the", "of", "and", "to", "in"]) if r.random() < 0.2 else word() for _ in range(n))
             for n in [60, 90, 150, 400] * 10]
    tables = [" | ".join(word() for _ in range(n)) for n in (30, 50, 90)]
    kept = {x.doc_id: x.kept for x in quality.judge(documents(spark, prose + tables)).collect()}
    assert [kept[i] for i in range(len(prose), len(kept))] == [False] * 3
    assert all(kept[i] for i in range(len(prose)))


def test_every_language_of_the_corpus_has_a_reference(spark):
    r = random.Random(10)

    def prose(common, letters, n):
        return " ".join(r.choice(common) if r.random() < 0.2 else "".join(r.choices(letters, k=6)) for _ in range(n))

    # Invented words between real common ones.
    languages = {"en": (["the", "of", "and", "to", "in"], "aeiounrst"), "fi": (["ja", "on", "ei", "joka", "mutta"], "aeiouklst"),
                 "hi": (["के", "में", "है", "और", "से"], "कखगचजतदनपबमरलस")}
    langs = [name for name in languages for _ in range(20)]
    texts = [prose(*languages[name], 300) for name in langs]
    table = " | ".join("".join(r.choices("aeiounrst", k=6)) for _ in range(200))
    judged = quality.judge(documents(spark, [*texts, table], lang=[*langs, "en"])).collect()
    assert {x.doc_id for x in judged if not x.kept} == {len(texts)}


def test_unknown_languages_and_empty_table(spark):
    text = " ".join(f"word{i}" for i in range(60))
    assert quality.judge(documents(spark, [text], lang=[None])).first().kept
    assert quality.judge(documents(spark, [])).count() == 0
