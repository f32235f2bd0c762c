import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm import near_duplicates as nd
from tests.llm.rows import ODD_TEXTS, documents, saved


def brute_force(texts: dict) -> dict:
    """Components by comparing every document with every other."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[i] = runs
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                lo, hi = sorted((top(a), top(b)))
                group[hi] = lo
    return {i: (len(sets[i]), top(i)) for i in texts}


def edited(r: random.Random, words: list, times: int) -> str:
    words = list(words)
    for _ in range(times):
        words[r.randrange(len(words))] = f"edit{r.randrange(10**9)}"
    return " ".join(words)


def check(spark, texts, folder):
    expected = brute_force(dict(enumerate(texts)))
    got = nd.document_near_duplicates(spark, saved(spark, documents(spark, texts).repartition(4), folder)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_equal_brute_force(spark, tmp_path):
    r = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # families whose copies differ by a little or a lot, so that some links are indirect
        base = [f"w{r.randrange(5000)}" for _ in range(r.choice([3, 8, 40, 150, 400]))]
        texts += [edited(r, base, r.choice([0, 1, 2, 4, 7, 10])) for _ in range(r.randint(2, 25))]
    texts += ["One two  three\nFOUR five six", "one two three four five six", "one two three", "ONE two\tthree"]
    r.shuffle(texts)
    check(spark, texts, tmp_path)


def test_buckets_larger_than_a_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    r = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    check(spark, [edited(r, base, r.choice([1, 2, 3, 5, 6, 8])) for _ in range(150)] + [" ".join(base)] * 30, tmp_path)


def test_estimate_is_close_for_known_sets():
    a, b = nd.shingles(" ".join(map(str, range(3000)))), nd.shingles(" ".join(map(str, range(600, 3600))))
    rows = nd.registers([a, b])
    by_chance = nd.chance(np.array([len(a)]), np.array([len(b)]))[0, 0]
    equal = (rows[0] == rows[1]).mean()
    assert abs((equal - by_chance) / (1 - by_chance) - 2 / 3) < 0.13


def test_null_ids_repeated_rows_and_empty_table(spark, tmp_path):
    text = "a b c d e f g"
    docs = documents(spark, [text, text, text, "x"], doc_id=[None, 4, 4, None])
    got = sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 3, None, True), (4, 3, 4, True), (4, 3, 4, True), (None, 1, None, True)], key=str)
    assert nd.near_duplicates(documents(spark, [])).count() == 0


def test_every_text_of_a_document_has_its_links(spark):
    r = random.Random(7)
    bases = [[f"w{r.randrange(10**6)}" for _ in range(100)] for _ in range(6)]
    texts = [" ".join(words) for words in bases] + [edited(r, words, 1) for words in bases]
    got = nd.near_duplicates(documents(spark, texts, doc_id=[5] * 6 + [*range(6, 11), 2])).collect()
    assert len(got) == 12 and {x.component_id for x in got} == {2}
    assert [x.doc_id for x in got if x.kept] == [2]


def test_all_steps_together_lose_few_links():
    def dropped(registers, slack):
        """How likely an estimate of so many registers falls short by more, at a similarity of 0.75."""
        least = math.ceil((0.75 - slack) * registers)
        return sum(math.comb(registers, i) * 3**i for i in range(least)) / 4**registers

    no_band = (1 - 0.75**nd.ROWS) ** nd.BANDS
    assert no_band + dropped(nd.REGISTERS, nd.SLACK) + dropped(nd.FINE, nd.FINE_SLACK) < 1e-5


def test_one_outlier_leaves_one_copy_of_each_member(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 10)

    def dealt(size, outliers):
        rows = [(7, 0, i, 0 if i >= outliers else 10_000 + i, 0, 0.0, 9, b"", b"") for i in range(size)]
        members = spark.createDataFrame(rows, "key long, band int, id long, component long, hub long, distance double, "
                                              "n_shingles long, registers binary, fine binary")
        return nd._blocks(members).select("id", "own", "group").collect()

    for size in (100, 200, 400):
        # one copy of each main member; the outlier meets each of their blocks, and itself
        assert len(dealt(size, 1)) == size - 1 + -(-(size - 1) // 10) + 1
    found = dealt(60, 25)
    groups = {}
    for x in found:
        groups.setdefault(x.group, set()).add(x.id)
    together = {(a, b) for ids in groups.values() for a in ids for b in ids}
    assert all((a, b) in together for a in range(25) for b in range(60))


def test_likely_pairs_equal_a_plain_walk(spark):
    """Groups of one, two and many classes: the pairs are those whose sketches allow a link, one by one."""
    r = random.Random(8)
    rows, expected = [], set()
    for key, size in enumerate((1, 2, 2, 3, 45)):
        base = [f"w{r.randrange(10**6)}" for _ in range(120)]
        sets = [nd.shingles(edited(r, base, r.choice([1, 3, 6, 12]))) for _ in range(size)]
        found, fine = nd.registers(sets), nd.fine_registers(sets)
        for i in range(size):
            rows.append((key, (False, 0, 0), 0, 100 * key + i, i % 7, i, 0.0, len(sets[i]), found[i].tobytes(), fine[i].tobytes(), False))
            for j in range(i):
                by_chance = nd.chance(np.array([len(sets[i])]), np.array([len(sets[j])]))[0, 0]
                estimate = ((found[i] == found[j]).mean() - by_chance) / (1 - by_chance)
                closer = ((fine[i] == fine[j]).mean() - 1 / 256) / (1 - 1 / 256)
                agree = (found[i] == found[j]).reshape(nd.BANDS, nd.ROWS).all(1)
                if i % 7 != j % 7 and estimate >= 0.75 - nd.SLACK and closer >= 0.75 - nd.FINE_SLACK and agree.argmax() == 0:
                    expected.add((100 * key + j, 100 * key + i))
    blocks = spark.createDataFrame(rows, "key long, group struct<with_main: boolean, i: long, j: long>, band int, id long, "
                                         "component long, hub long, distance double, n_shingles long, registers binary, "
                                         "fine binary, own boolean")
    got = [tuple(x) for x in nd._likely_pairs(blocks).collect()]
    assert expected and len(got) == len(set(got)) and set(got) == expected


def test_buckets_of_the_same_members_are_dealt_once(spark):
    meetings = {(3, 33): [1, 2], (1, 31): [1, 2], (2, 32): [1, 2, 5], (4, 34): [2, 5], (5, 35): [1, 2, 5], (0, 30): [5, 6]}
    component = {1: 1, 2: 2, 5: 5, 6: 5}
    members = spark.createDataFrame([(key, band, i, component[i]) for (band, key), ids in meetings.items() for i in ids],
                                    "key long, band int, id long, component long")
    dealt = nd._blocks(members).select("band", "key", "id").distinct().collect()
    found = {}
    for x in dealt:
        found.setdefault((x.band, x.key), set()).add(x.id)
    assert found == {(1, 31): {1, 2}, (2, 32): {1, 2, 5}, (4, 34): {2, 5}}


def test_joins_shuffle_little_and_run_once(spark, monkeypatch, capsys):
    """Only classes that met another are joined by id, and buckets are joined with their components once."""
    plans, sources, materialize = {}, {}, nd.materialize

    def noted(found, path):
        step = path.rsplit("/", 1)[1]
        capsys.readouterr()
        found.explain()
        plans[step] = capsys.readouterr().out
        sources[step] = {file.split("/")[-2] for file in found.inputFiles()}
        return materialize(found, path)

    monkeypatch.setattr(nd, "materialize", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        words = [f"w{i}" for i in range(60)]
        nd.near_duplicates(documents(spark, [" ".join(words), " ".join(words[1:]), " ".join(words[:45]), "x"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plans["compared"] and "BroadcastHashJoin" in plans["compared"]
    assert sources["blocks"] == {"members"}


def test_only_possible_rows_are_joined(spark):
    rows, wanted = spark.range(50_000), spark.range(0, 50_000, 10).select((F.col("id") - 20).alias("number"))
    found = {r.id for r in nd._possible(rows, "id", wanted).collect()}
    assert set(range(0, 49_980, 10)) <= found
    assert len(found) < 5_100


def test_texts_stay_where_they_are_read(spark, monkeypatch, capsys):
    """However many documents have to be looked at again, their texts are not sorted and joined by id."""
    plans, full_sets = [], nd._full_sets

    def explained(docs):
        capsys.readouterr()
        docs.explain()
        plans.append(capsys.readouterr().out)
        return full_sets(docs)

    monkeypatch.setattr(nd, "_full_sets", explained)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nd.near_duplicates(documents(spark, ["a b c d e f g", "a b c d e f g h", "x"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1
    assert "SortMergeJoin" not in plans[0] and "BroadcastHashJoin" in plans[0]
