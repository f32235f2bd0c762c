"""Friend graph: vertex ids, edges, degrees, connected and strongly connected components.

Vertices are users numbered densely in ``user_id`` order; an edge runs from a
friend to the user whose list names that friend. Iterative algorithms run as
rounds of joins and aggregations; every round is written to the shared
checkpoint folder and read back, so lineage stays one round long and a lost
executor costs at most one round.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.dashboards import ranked
from reviewlake.operators.ids import dense_ids
from reviewlake.operators.warehouse import explode_friends
from reviewlake.session import materialize, remove_own_path


def assign_vertex_ids(users: DataFrame, work_dir: str) -> DataFrame:
    """``(user_id, id)``: ids 0..n-1 in code-point order of ``user_id``."""
    return dense_ids(users.select("user_id"), ["user_id"], "id", f"{work_dir}/vertex_ids", start=0)


def friend_edges(users: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(src, dst)``: one edge per friend-list entry naming a user, from the friend to the list owner.

    Entries naming no user are dropped; repeats give parallel edges. The join
    on ``friend_id`` is skewed (one user is in many lists); adaptive execution
    splits that partition, or broadcasts the vertices when they are small.
    """
    pairs = explode_friends(users)
    by_friend = vertices.select(F.col("user_id").alias("friend_id"), F.col("id").alias("src"))
    by_owner = vertices.select("user_id", F.col("id").alias("dst"))
    return pairs.join(by_friend, "friend_id").join(by_owner, "user_id").select("src", "dst")


def friend_entries(users: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: the friend-list entries that name a user, repeats included."""
    known = users.select(F.col("user_id").alias("friend_id"))
    return explode_friends(users).join(known, "friend_id", "left_semi").select("user_id", "friend_id")


def graph_size(users: DataFrame) -> DataFrame:
    """One row: vertex and edge counts, from one aggregation over both inputs."""
    marks = (users.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
             .unionByName(friend_entries(users).select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return marks.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("num_vertices"),
                     F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("num_edges"))


def out_degrees(users: DataFrame) -> DataFrame:
    """How many list entries name each user; users in no list are left out."""
    return friend_entries(users).groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(users: DataFrame) -> DataFrame:
    """How many entries of each user's list name users; users without one are left out."""
    return friend_entries(users).groupBy("user_id").agg(F.count(F.lit(1)).alias("in_degree"))


def top_in_degree(in_deg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest in-degrees (ties by user id) with a printable line."""
    top = ranked(in_deg, [F.col("in_degree").desc(), F.col("user_id").asc()], k)
    return top.select("rank", "user_id", "in_degree",
                      F.concat(F.col("user_id"), F.lit(" has indeg of "), F.col("in_degree").cast("string"))
                      .alias("line"))


def pagerank(users: DataFrame, work_dir: str, damping: float = 0.85, steps: int = 5, tolerance: float = 1e-3,
             max_rounds: int = 200) -> DataFrame:
    """``(user_id, pagerank)``: every friend passes ``damping`` of its rank on, shared among the lists naming it.

    A user's rank is ``1 - damping`` plus what its friends pass on, so ranks are
    not rescaled. Ranks start at their least value and only rise. Each round
    takes ``steps`` steps and is written to the shared folder; the last is the
    one in which no rank rose by more than ``tolerance`` of itself. Raises when
    ranks do not settle within ``max_rounds``.
    """
    spark = users.sparkSession
    entries = materialize(friend_entries(users).groupBy(F.col("friend_id").alias("src"), F.col("user_id").alias("dst"))
                          .agg(F.count(F.lit(1)).alias("n")), f"{work_dir}/entries")
    named = entries.groupBy("src").agg(F.sum("n").alias("lists"))
    edges = materialize(entries.join(named, "src")
                        .select("src", "dst", (F.lit(damping) * F.col("n") / F.col("lists")).alias("share")),
                        f"{work_dir}/edges")
    least = users.select("user_id", F.lit(1 - damping).alias("pagerank"))
    previous = f"{work_dir}/ranks-0"
    ranks = materialize(least, previous)
    for i in range(1, max_rounds + 1):
        new = ranks
        for _ in range(steps):
            passed = edges.join(new.withColumnRenamed("user_id", "src"), "src").select(
                F.col("dst").alias("user_id"), (F.col("share") * F.col("pagerank")).alias("pagerank"))
            new = least.unionByName(passed).groupBy("user_id").agg(F.sum("pagerank").alias("pagerank"))
        current = f"{work_dir}/ranks-{i}"
        new = materialize(new, current)
        settled = (new.join(ranks.withColumnRenamed("pagerank", "before"), "user_id")
                   .filter(F.col("pagerank") - F.col("before") > tolerance * F.col("pagerank")).isEmpty())
        remove_own_path(spark, previous)
        if settled:
            return new
        ranks, previous = new, current
    raise RuntimeError(f"ranks did not settle within {max_rounds} rounds")


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .filter(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    # m(x): the smallest of x and its neighbours; each larger neighbour of x is linked to m(x).
    m = e.groupBy(F.col("hi").alias("x")).agg(F.min("lo").alias("m"))
    # Duplicates are left in: the small-star step that follows aggregates them away.
    return e.join(m, e["lo"] == m["x"], "left").select("hi", F.coalesce("m", "lo").alias("lo"))


def _small_star(e: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours are linked to the smallest of them.
    m = e.groupBy(F.col("hi").alias("x")).agg(F.min("lo").alias("m"))
    linked = (e.join(m, e["hi"] == m["x"]).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
              .filter(F.col("hi") != F.col("lo")))
    return linked.unionByName(m.select(F.col("x").alias("hi"), F.col("m").alias("lo"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a node to its component minimum (one edge per non-root node).

    One aggregation over node roles: a node may be the larger end of at most
    one edge and may not be both a larger and a smaller end.
    """
    roles = (e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo"))
             .unionByName(e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))))
    counts = roles.groupBy("node").agg(F.sum("as_hi").alias("h"), F.sum("as_lo").alias("l"))
    return counts.filter((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") >= 1))).isEmpty()


def _fingerprint(e: DataFrame) -> tuple:
    """Edge count and an order-independent hash sum: one aggregation stage, no shuffle of rows."""
    row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(vertex_ids: DataFrame, edges: DataFrame, work_dir: str,
                         max_rounds: int = 100) -> DataFrame:
    """``(id, component)``: component = smallest vertex id reachable ignoring edge direction.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    turn every component into a star around its minimum in O(log^2 n)
    rounds. A round that leaves the edge set's fingerprint unchanged is
    confirmed with an exact star-forest check. Raises when the stars do not
    settle within ``max_rounds``.
    """
    spark = vertex_ids.sparkSession
    previous = f"{work_dir}/round-0"
    e = materialize(_undirected(edges), previous)
    mark = _fingerprint(e)
    for i in range(1, max_rounds + 1):
        current = f"{work_dir}/round-{i}"
        e = materialize(_small_star(_large_star(e)), current)
        remove_own_path(spark, previous)
        previous = current
        new_mark = _fingerprint(e)
        if new_mark == mark and _is_star_forest(e):
            labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            return (vertex_ids.select("id").join(labels, "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
        mark = new_mark
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


#: Rounds of a contraction that are undone before the result is written.
PUT_BACK = 3


def _spread_min(labels: DataFrame, edges: DataFrame, folder: str, steps: int, max_rounds: int) -> DataFrame:
    """``(id, label)`` after the smallest label has spread along all ``(src, dst)`` edges.

    Each round takes ``steps`` steps and is written to the shared folder, so a lost executor costs one round.
    """
    # With an edge to itself each vertex keeps its label, and a step reads the labels only once.
    loops = labels.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    edges = materialize(edges.select("src", "dst").unionByName(loops), f"{folder}/edges")
    labels = materialize(labels, f"{folder}/0")
    for i in range(1, max_rounds + 1):
        new = labels
        for _ in range(steps):
            new = edges.join(new.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
                F.min("label").alias("label"))
        new = materialize(new, f"{folder}/{i}")
        if new.join(labels.withColumnRenamed("label", "before"), "id").filter("label < before").isEmpty():
            return new
        labels = new
    raise RuntimeError(f"labels did not settle within {max_rounds} rounds")


def _mark_removable(edges: DataFrame, turn: int) -> DataFrame:
    """``(src, dst, src_goes, dst_goes)``: which ends a round of ``_contract`` takes out of the graph.

    These are all vertices without an incoming or without an outgoing edge, and of those with a single one as many as
    have no neighbour that goes as well. A hash that changes with each turn decides between neighbours.
    """
    ends = edges.select(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(0).alias("into"), F.lit(1).alias("out")).unionByName(
        edges.select(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(1).alias("into"), F.lit(0).alias("out")))
    fewest = F.least(F.sum("into"), F.sum("out"))
    draw = F.when(fewest == 0, -1).when(fewest == 1, F.shiftrightunsigned(F.xxhash64("id", F.lit(turn)), 1))
    draws = ends.groupBy("id").agg(draw.alias("draw")).filter("draw is not null")
    lowest = ends.select("id", "other").join(draws.select(F.col("id").alias("other"), F.col("draw").alias("others")), "other").groupBy(
        "id").agg(F.min("others").alias("others"))
    going = draws.join(lowest, "id", "left").filter("draw = -1 or others is null or draw < others").select("id")

    def goes(end: str) -> DataFrame:
        return going.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_goes"))

    return edges.join(goes("src"), "src", "left").join(goes("dst"), "dst", "left").select(
        "src", "dst", F.coalesce("src_goes", F.lit(False)).alias("src_goes"), F.coalesce("dst_goes", F.lit(False)).alias("dst_goes"))


def _contract(edges: DataFrame, folder: str, worth: float = 0.03) -> tuple[DataFrame, list[DataFrame]]:
    """The graph without its thin parts, and the marked edges of each round, from which they are put back.

    Edges that led through a vertex are joined, so all others reach each other as before. A third of a path goes in
    each round, whatever its length. The last round is one that touches a smaller share of the edges than ``worth``;
    thin parts that are left come up again once the components of the rest are out of the way.
    """
    rounds: list[DataFrame] = []
    while True:
        marked = materialize(_mark_removable(edges, len(rounds)), f"{folder}/marked-{len(rounds)}")
        touched, total = marked.agg(F.count_if(F.col("src_goes") | F.col("dst_goes")), F.count("*")).first()
        if touched <= worth * total:
            return edges, rounds
        rounds.append(marked)
        into = marked.filter("dst_goes").select("src", F.col("dst").alias("via"))
        out = marked.filter("src_goes").select(F.col("src").alias("via"), "dst")
        joined = into.join(out, "via").filter("src <> dst").select("src", "dst")
        edges = materialize(marked.filter("not src_goes and not dst_goes").select("src", "dst").union(joined).distinct(),
                            f"{folder}/edges-{len(rounds)}")


def _put_back(marked: DataFrame, components: DataFrame) -> DataFrame:
    """``(id, component)`` of vertices taken out in one round that lie on a cycle.

    Such a vertex has a neighbour before it and one after it in the same component, and belongs there too.
    """
    near = marked.filter("dst_goes").select(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(1).alias("into")).union(
        marked.filter("src_goes").select(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(0).alias("into")))
    known = components.select(F.col("id").alias("other"), "component")
    return near.join(known, "other", "left").groupBy("id", F.coalesce("component", "other").alias("component")).agg(
        F.min("into").alias("out"), F.max("into").alias("into")).filter("into = 1 and out = 0").select("id", "component")


def strong_components(vertex_ids: DataFrame, edges: DataFrame, work_dir: str, steps: int = 4,
                      max_rounds: int = 10_000) -> DataFrame:
    """``(id, component)``: component = smallest vertex id of the strongly connected component.

    Thin parts of the graph are contracted first, in a number of rounds that
    grows with the logarithm of a path's length. The rest is coloured (Orzan
    2004): the smallest id that reaches a vertex is its colour, and the vertices
    of a colour that reach the vertex of that id are its component. Found
    components are removed, and what is left is contracted and coloured again.
    At the end the contracted vertices are put back, the last ones first. The
    method is the same for every size. Raises if it does not settle.
    """
    spark = vertex_ids.sparkSession
    left = materialize(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct(), f"{work_dir}/edges")
    contracted: list[DataFrame] = []
    found = [materialize(spark.createDataFrame([], "id long, component long"), f"{work_dir}/found")]

    def all_found() -> DataFrame:
        return functools.reduce(DataFrame.unionByName, found)

    for turn in range(max_rounds):
        left, rounds = _contract(left, f"{work_dir}/contract-{turn}")
        contracted += rounds
        if left.isEmpty():
            break
        ids = left.select(F.col("src").alias("id")).distinct()
        colours = _spread_min(ids.select("id", F.col("id").alias("label")), left, f"{work_dir}/colour-{turn}", steps, max_rounds)
        # Components never cross colours.
        inside = materialize(
            left.join(colours.select(F.col("id").alias("src"), F.col("label").alias("colour")), "src")
            .join(colours.select(F.col("id").alias("dst"), F.col("label").alias("other")), "dst")
            .filter("colour = other").select("src", "dst"), f"{work_dir}/inside-{turn}")
        start = colours.select("id", (F.col("id") != F.col("label")).cast("int").alias("label"))
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        reaching = _spread_min(start, back, f"{work_dir}/back-{turn}", steps, max_rounds).filter("label = 0").select("id")
        done = materialize(colours.join(reaching, "id").select("id", F.col("label").alias("component")), f"{work_dir}/done-{turn}")
        found.append(done)
        left = materialize(inside.join(done.select(F.col("id").alias("src")), "src", "left_anti")
                           .join(done.select(F.col("id").alias("dst")), "dst", "left_anti"), f"{work_dir}/left-{turn}")
    else:
        raise RuntimeError(f"strong components did not settle within {max_rounds} rounds")
    while contracted:
        known, last = all_found(), []
        for marked in reversed(contracted[-PUT_BACK:]):
            last.append(_put_back(marked, functools.reduce(DataFrame.unionByName, last, known)))
        found.append(materialize(functools.reduce(DataFrame.unionByName, last), f"{work_dir}/put-back-{len(contracted)}"))
        del contracted[-PUT_BACK:]
    labelled = materialize(vertex_ids.select("id").join(all_found(), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label")), f"{work_dir}/labels")
    smallest = labelled.groupBy("label").agg(F.min("id").alias("component"))
    return labelled.join(smallest, "label").select("id", "component")
