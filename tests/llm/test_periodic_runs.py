import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.llm.periodic_runs import WORDS, find_runs, repetition, without_repeats
from tests.llm.rows import ODD_TEXTS, documents


def all_runs(words: list) -> list[tuple]:
    """Every run by trying all periods at all places; kept only with its smallest period."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(parts=st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 7)), max_size=8))
def test_runs_equal_all_tried_periods(parts):
    words = list("".join(word * times for word, times in parts))
    assert [tuple(r) for r in find_runs(words)] == all_runs(words)


def test_long_periods_and_prose():
    r = random.Random(5)
    for period in (1, 2, 3, 5, 16, 17, 33, 64, 100):
        block = [str(r.randrange(12)) for _ in range(period)]
        words = [str(r.randrange(40)) for _ in range(50)] + block * 4 + block[:period // 2] + ["end"]
        assert [tuple(x) for x in find_runs(words)] == all_runs(words)


def test_rows_of_odd_texts(spark):
    looped = "stop it now " * 5 + "please"
    texts = [*ODD_TEXTS, looped, looped, "x " * 6, "x " * 5]
    docs = documents(spark, texts).withColumn("period", F.lit("a column of the same name"))
    got = {r.doc_id: r for r in repetition(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = all_runs(words) if len(words) < 100 else [tuple(r) for r in find_runs(words)]
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (got[i].n_runs, got[i].runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        assert (got[i].start is None) == (not runs)
    row = got[len(ODD_TEXTS)]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 15, 3, 5000)
    assert row.collapsed_sha256 == hashlib.sha256(b"stop it now please").hexdigest()
    assert got[len(texts) - 1].n_runs == 0 and got[len(texts) - 2].n_runs == 1
    assert repetition(documents(spark, [])).count() == 0


def test_words_of_overlapping_runs_are_dropped_once():
    words = list("aaaaaabababab")
    runs = find_runs(words)
    assert [tuple(r) for r in runs] == [(0, 6, 1), (5, 8, 2)]
    assert "".join(without_repeats(words, runs)) == "ab"
