import random

import corpus_pipeline
from tests.llm.rows import documents, saved


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(8)
    common = ["the", "of", "and", "to", "in", "is"]

    def prose(n):
        return " ".join(r.choice(common) if r.random() < 0.3 else f"{''.join(r.choices('aeiounrst', k=6))}" for _ in range(n))

    clean = [prose(120) for _ in range(30)]
    key = "0123456789abcdef" * 2  # a made-up key
    texts = [*clean, clean[0], clean[1] + " more", "1234 5678", None, "too short", f"{prose(80)} token = {key} end", clean[2]]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 1), None])
    docs = docs.union(docs.filter("doc_id = 3")).selectExpr("*", "'x' as score", "1 as kept").cache()
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        after[name] = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: sorted(-1 if x.doc_id is None else x.doc_id for x in rows) for name, rows in after.items()}
    assert ids["language"] == sorted([-1, *range(32), 3, 34, 35])
    assert ids["quality"] == sorted([-1, *range(32), 3, 35])
    assert ids["near duplicates"] == ids["secrets"] == [-1, *range(30), 35]
    changed = next(x for x in after["secrets"] if x.doc_id == 35)
    assert changed.text.endswith(" [secret]\x20end") and changed.n_chars == len(changed.text) and key not in changed.text
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {x.doc_id for x in pieces.collect()} == {None, *range(30), 35}


def test_run_and_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, saved(spark, documents(spark, []), tmp_path)).count() == 0
