import math
import random

from reviewlake.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: dict, every: int, k: int) -> list:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    found = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_results_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    r = random.Random(9)
    rows = {i: [r.choice([-0.5, 0.0, 0.25, r.gauss(0, 0.2)]) for _ in range(6)] for i in range(-40, 900)}
    rows |= {i: rows[i - 900] for i in range(900, 1000)} | {1000: [], 1001: [0.1], 1003: [3.0] * 6}  # ties and odd lengths
    df = spark.createDataFrame([(i, v, 0) for i, v in rows.items()], SCHEMA)
    exact = {x.vec_id: x.embedding for x in df.collect()}  # as 32-bit numbers
    odd = [(5000, None, 0), (5100, [None] * 6, 0), (5200, [float("nan")] * 6, 1), (5300, [float("inf")] * 6, 1), (None, [9.0] * 6, 1)]
    table = df.union(df.limit(50)).union(spark.createDataFrame(odd, SCHEMA)).repartition(7)
    got = sorted(map(tuple, vector_search.most_similar(table, every=20, k=10).collect()))
    assert got == brute_force(exact, 20, 10)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0)], SCHEMA)
    assert list(map(tuple, vector_search.most_similar(few).collect())) == [(0, 1, 1, 512 * 1024)]
    assert vector_search.most_similar(few.filter("vec_id < 0")).count() == 0
