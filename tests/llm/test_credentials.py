import hashlib
import random
import re

from pyspark.sql import functions as F

from reviewlake.llm import credentials
from tests.llm.rows import ODD_TEXTS, documents, saved

PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain(text: str) -> str:
    """Spans of the base kinds by an ordinary search."""
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_base_kinds_equal_a_plain_search(spark, tmp_path):
    r = random.Random(2)
    # Made-up credentials in invented strings.
    bits = ["token", "Secret", "API_KEY", "apikey", "password", "passwd", "=", ":", " ", '"', "'", "abc", "0123456789abcdef",
            "AKIA", "ABCDEFGH12345678", "==", "😀", "é", "\n", ".", "x1", "deadbeef" * 4]
    texts = ODD_TEXTS + ["".join(r.choices(bits, k=r.randint(1, 14))) for _ in range(3000)]
    texts += ["secret:token:abcdefgh", "token = " + "a1" * 30_000, "token=abcdef " * 500]
    got = credentials.document_secrets(spark, saved(spark, documents(spark, texts), tmp_path)).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = plain(texts[row.doc_id] or "")
        base = ",".join(s for s in row.spans.split(",") if not s.startswith("bare"))
        assert base == expected, texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(expected.count(f"{kind}:") for kind in PATTERNS)


def test_ownership_separates_examples_from_live_keys(spark):
    example, live = "Ab3dEf6hIj9lMn2pQr5tUv8x", "Zy9wVu7sRq5oNm3kJi1gFe8c"  # made-up keys
    texts = [f"use {example} here"] * 5 + [f"mine is {live}", f"again {live}", f"token = {example}", "nothing"]
    sources = ["a", "b", "c", "d", None, "e", "e", "f", "f"]
    got = credentials.summarize(credentials.find_secrets(documents(spark, texts, source=sources))).collect()
    rows = {r.doc_id: r for r in got}
    assert rows[0].spans == "" and rows[5].spans == "bare:8:32" and rows[6].n_live == 1
    assert rows[7].n_assign == 1 and rows[7].n_copied == 1 and rows[7].n_live == 0 and rows[8].spans == ""
    assert credentials.find_secrets(documents(spark, [])).count() == 0


def test_copies_of_a_document_count_as_one_owner(spark):
    r = random.Random(3)

    def text(key):
        return " ".join(r.choices("abcdefghijklmnop", k=3) + [f"w{r.randrange(10**6)}" for _ in range(100)] + [key])

    copied, shared, example = "Qw3eRt6yUi9oPa2sDf5gHj8k", "Mn4bVc7xZl1kJh3gFd6sAp9o", "Tg5bNh8mJu2kIl4oPq7wEr1t"  # made-up keys
    original = text(copied)
    texts = [original] * 4 + [original.replace(" w", f" edit{i} w", 5) for i in range(4)]
    texts += [text(shared) for _ in range(2)] + [text(example) for _ in range(3)]
    sources = [*"abcdefgh", *"ab", *"abc"]
    got = credentials.summarize(credentials.find_secrets(documents(spark, texts, source=sources))).collect()
    rows = {x.doc_id: (x.spans.count("bare"), x.n_live, x.n_copied) for x in got}
    assert [rows[i] for i in range(13)] == [(1, 1, 0)] * 8 + [(1, 0, 0)] * 2 + [(0, 0, 0)] * 3


def test_bare_keys_are_judged_by_their_own_letters(spark):
    key = "x" * 45 + "7Q"  # a made-up key whose digit comes late
    texts = ["id 550e8400-e29b-41d4-a716-446655440000. Then", "see how-to-install-python-3-on-ubuntu by Canonical", f"Key {key} here"]
    found = credentials.summarize(credentials.find_secrets(documents(spark, texts))).collect()
    assert sorted((r.doc_id, r.spans) for r in found) == [(0, ""), (1, ""), (2, "bare:4:51")]


def test_long_lists_of_secrets(spark, tmp_path):
    r = random.Random(6)
    # Made-up checksums and tokens, some of them next to or inside each other, over several blocks of matches.
    parts = ["".join(r.choices("0123456789abcdef", k=40)) for _ in range(1500)] + ["token=" + "é".join(["ab12cd34" * 4] * 2)] * 300
    r.shuffle(parts)
    text = "".join(p + r.choice([" ", "\n", " é ", "; token="]) for p in parts)
    docs = documents(spark, [text, "nothing", None, "all=secret:" + "f" * 30])
    found = credentials.find_secrets(docs)
    rows = docs.join(found, "doc_id").select("doc_id", "text", "spans", credentials.masked(F.col("text"), F.col("spans")).alias("masked"))
    for row in rows.collect():
        written = ",".join(f"{list(credentials.KINDS)[s.rank]}:{s.start}:{s.end}" for s in row.spans if s.rank < 3)
        assert written == plain(row.text or "")
        want, at = [], 0
        for s in row.spans:
            if s.start >= at:
                want += [row.text[at:s.start], "[secret]"]
            at = max(at, s.end)
        assert row.masked == (None if row.text is None else "".join(want) + row.text[at:])
