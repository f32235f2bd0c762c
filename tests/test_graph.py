import pytest

from reviewlake.plans import graph as G
from tests.oracle import assert_same

CASES = [
    (G.assign_vertex_ids, G.ASSIGN_VERTEX_IDS_SQL),
    (G.friend_graph_edges, G.FRIEND_GRAPH_EDGES_SQL),
    (G.graph_size, G.GRAPH_SIZE_SQL),
    (G.out_degrees, G.OUT_DEGREES_SQL),
    (G.in_degrees, G.IN_DEGREES_SQL),
    (G.top_in_degree, G.TOP_IN_DEGREE_SQL),
    (G.user_communities, G.USER_COMMUNITIES_SQL),
    (G.strong_components, G.STRONG_COMPONENTS_SQL),
    (G.friend_reciprocity, G.FRIEND_RECIPROCITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    assert_same(job(spark, dataset), dataset, sql)


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, tmp_path, seed):
    import random
    from reviewlake.operators.graph import connected_components
    rnd = random.Random(seed)
    n = 200
    # A chain plus random edges exercises long paths and merging stars.
    edges = [(i + 1, i) for i in range(0, 60)] + [(rnd.randrange(n), rnd.randrange(n)) for _ in range(120)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(v, e, str(tmp_path)).collect()}
    roots = _union_find(n, edges)
    assert got == {i: roots[i] for i in range(n)}


def _tarjan_min(n, edges):
    import sys
    sys.setrecursionlimit(10000)
    adj = [[] for _ in range(n)]
    for a, b in edges:
        adj[a].append(b)
    index, low, on, stack, comp = {}, {}, set(), [], {}
    counter = [0]

    def visit(v):
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        for w in adj[v]:
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            members = []
            while True:
                w = stack.pop()
                on.discard(w)
                members.append(w)
                if w == v:
                    break
            for w in members:
                comp[w] = min(members)
    for v in range(n):
        if v not in index:
            visit(v)
    return comp


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strong_components_match_tarjan(spark, tmp_path, seed):
    import random
    from reviewlake.operators.graph import strong_components
    rnd = random.Random(seed)
    n = 80
    edges = [(i, (i + 1) % 20) for i in range(20)] + [(rnd.randrange(n), rnd.randrange(n)) for _ in range(110)]
    edges += [(60 + i, 61 + i) for i in range(5)] + [(65, 60)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    out = strong_components(v, e, str(tmp_path))
    got = {r.id: r.component for r in out.collect()}
    assert got == _tarjan_min(n, edges)


def test_long_path_and_long_cycle_settle_in_few_rounds(spark, tmp_path):
    from reviewlake.operators.graph import strong_components
    n = 10_000
    path = [(i, i + 1) for i in range(1, n)]
    cycle = [(n + i, n + (i + 7) % n) for i in range(n)]  # 7 and 10,000 have no common divisor, so all lie on one cycle
    e = spark.createDataFrame([*path, *cycle], "src long, dst long")
    got = strong_components(spark.range(1, 2 * n), e, str(tmp_path)).filter("component <> id").groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(n, n - 1)]
    assert sum(1 for p in (tmp_path / "contract-0").iterdir() if p.name.startswith("marked")) < 40
