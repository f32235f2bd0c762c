from collections import Counter

import pytest

from reviewlake.operators.graph import pagerank
from reviewlake.plans.graph import user_pagerank
from reviewlake.session import new_work_dir
from reviewlake.sources.files import read_raw


def solve(lists: dict[str, list[str]]) -> dict[str, float]:
    edges = [(f, u) for u, friends in lists.items() for f in friends or [] if f in lists]
    out = Counter(f for f, _ in edges)
    ranks = dict.fromkeys(lists, 0.15)
    for _ in range(300):
        new = dict.fromkeys(lists, 0.15)
        for f, u in edges:
            new[u] += 0.85 * ranks[f] / out[f]
        ranks = new
    return ranks


def test_small_graph(spark):
    lists = {"a": ["b"], "b": [], "c": None, "d": ["d", "a", "a", "nobody"], "e": ["d", "a"]}
    users = spark.createDataFrame(list(lists.items()), "user_id string, friends array<string>")
    got = {r.user_id: r.pagerank for r in pagerank(users, new_work_dir(spark, "pagerank_test")).collect()}
    assert got == pytest.approx(solve(lists), rel=0.005)
    assert got["a"] == pytest.approx(0.2775)


def test_all_users(spark, dataset):
    lists = {r.user_id: r.friends for r in read_raw(spark, dataset, "jl_user").select("user_id", "friends").collect()}
    got = {r.user_id: r.pagerank for r in user_pagerank(spark, dataset).collect()}
    assert got == pytest.approx(solve(lists), rel=0.005)
