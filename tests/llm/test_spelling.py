import random
import re
from collections import Counter, defaultdict

from reviewlake.llm.spelling import spelling_variants
from tests.llm.rows import ODD_TEXTS, documents


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list) -> list[tuple]:
    """All pairs of words compared letter by letter."""
    lowered = ("".join(c.lower() if c.isascii() else c for c in t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zA-ZÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    links, rows = {}, {}
    by_length = defaultdict(list)
    for w in counts:
        by_length[len(w)].append(w)
    for w, n in counts.items():
        others = [v for k in (-1, 0, 1) for v in by_length[len(w) + k] if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        links[w] = best if best and counts[best] >= 10 * n else None
        rows[w] = (n, len(others))
    found = []
    for w, (n, k) in rows.items():
        root = w
        while links[root]:
            root = links[root]
        found.append((w, links[w], root, n, k, counts[links[w]] if links[w] else None))
    return sorted(found)


def test_variants_equal_all_pairs(spark):
    r = random.Random(11)
    stems = ["".join(r.choices("abÀÿé", k=r.randint(6, 9))) for _ in range(25)]
    stems += ["aaaaaaaa", "abababab", "Übermäßig", "x" * 31, "y" * 30 + "zz", "q" * 3000]  # made-up words

    def misspelt(word: str) -> str:
        i = r.randrange(len(word) + 1)
        return word[:i] + r.choice(["", "a", "b", "é"]) + word[i + r.randint(0, 1):]

    words = []
    for stem in stems:
        words += [stem] * r.choice([2, 30, 300])
        for _ in range(12):
            words += [misspelt(stem)] * r.choice([1, 2, 3, 25])
            words += [misspelt(misspelt(stem))] * 2
    r.shuffle(words)
    texts = [*ODD_TEXTS, *(" ".join(words[i:i + 50]) for i in range(0, len(words), 50)), "ABCDEFGÀ abcdefgà abcdefgÀ"]
    docs = documents(spark, texts).withColumnRenamed("source", "word")
    got = sorted(tuple(x) for x in spelling_variants(docs).collect())
    want = expected(texts)
    assert got == want
    assert sum(1 for w in want if w[1]) > 50 and any(w[1] != w[2] and w[1] for w in want)


def test_without_words(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
    assert spelling_variants(documents(spark, [None, "", "short words only", "singular"])).count() == 0
