import itertools
import os

import numpy as np

from reviewlake.llm import languages
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents


def test_best_paths_equal_all_paths():
    r = np.random.default_rng(1)
    texts = [r.normal(0, 12, (n, 3)).astype(np.float32) for n in (1, 5, 7, 2, 7, 1, 3)]
    for scores, path in zip(texts, languages.best_paths(texts), strict=True):
        def value(p):
            return sum(scores[i, k] for i, k in enumerate(p)) - languages.SWITCH * sum(a != b for a, b in itertools.pairwise(p))
        assert np.isclose(value(path), max(map(value, itertools.product(range(3), repeat=len(scores)))), atol=1e-3)


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, folder).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_scripts_and_odd_rows(spark):
    # Invented training texts in two languages of different scripts.
    taught = documents(spark, ["the cat and the dog"] * 5 + ["это кот и собака"] * 5 + [None, "x"], lang=["en"] * 5 + ["ru"] * 5 + ["en", None])
    scores = languages.learn(taught)
    texts = ["the cat and the dog and the cat это кот и собака это кот", *ODD_TEXTS]
    got = {r.doc_id: r for r in languages.identify(documents(spark, texts), scores).collect()}
    assert [(texts[0][s.start:s.end], s.lang) for s in got[0].spans] == [
        ("the cat and the dog and the cat", "en"), ("это кот и собака это кот", "ru")]
    for i, text in enumerate(texts):
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert languages.learn(documents(spark, [])) is None
    assert languages.identify(documents(spark, ["a"]), None).first().lang_pred == "und"


def test_marks_make_no_word(spark):
    # Invented training texts.
    scores = languages.learn(documents(spark, ["the cat and the dog"] * 5, lang=["en"] * 5))
    texts = ["\u2764\ufe0f 123", "\u0301\u0302", "caf\u0065\u0301 \u2764\ufe0f", "\ufe0fa"]
    found = {r.doc_id: r.lang_pred for r in languages.identify(documents(spark, texts), scores).collect()}
    assert found == {0: languages.UNKNOWN, 1: languages.UNKNOWN, 2: "en", 3: "en"}
