"""Friend-graph jobs over raw users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import graph as g
from reviewlake.operators.warehouse import explode_friends
from reviewlake.session import new_database, new_work_dir
from reviewlake.sinks.graph import export_graph, friend_graph_tables
from reviewlake.sinks.tables import overwrite_table
from reviewlake.sources.graph import load_graph
from reviewlake.sources.files import read_raw


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "jl_user").select("user_id", "friends")


def friend_graph(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(vertices ``(user_id, id)``, edges ``(src, dst)``) of the friend graph."""
    work = work_dir or new_work_dir(spark, "friend_graph")
    users = _users(spark, source_dir)
    vertices = g.assign_vertex_ids(users, work)
    return vertices, g.friend_edges(users, vertices)


def assign_vertex_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.assign_vertex_ids(_users(spark, source_dir), new_work_dir(spark, "vertex_ids"))


def friend_graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return friend_graph(spark, source_dir)[1]


def graph_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.graph_size(_users(spark, source_dir))


def out_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.out_degrees(_users(spark, source_dir))


def in_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.in_degrees(_users(spark, source_dir))


def top_in_degree(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return g.top_in_degree(g.in_degrees(_users(spark, source_dir)), k)


def user_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every user in the friend graph."""
    return g.pagerank(_users(spark, source_dir), new_work_dir(spark, "pagerank"))


def communities(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """``(user_id, community_id)`` for every user."""
    vertices, edges = friend_graph(spark, source_dir, work_dir)
    comp = g.connected_components(vertices, edges, f"{work_dir}/components")
    return vertices.join(comp, "id").select("user_id", F.col("component").alias("community_id"))


def user_communities(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Connected friend communities, written over the ``user_community`` table."""
    db = database or new_database(spark, "graph")
    work = new_work_dir(spark, "communities")
    overwrite_table(communities(spark, source_dir, work), f"`{db}`.user_community")
    return spark.table(f"`{db}`.user_community")


def strong_components(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "strong_components")
    vertices, edges = friend_graph(spark, source_dir, work)
    comp = g.strong_components(vertices, edges, f"{work}/scc")
    return vertices.join(comp, "id").select("user_id", F.col("component").alias("component_id"))


def friend_reciprocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mutual and one-way friendships among distinct (user, friend) pairs of two different users."""
    users = _users(spark, source_dir)
    pairs = (explode_friends(users).filter(F.col("user_id") != F.col("friend_id"))
             .join(users.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
             .select("user_id", "friend_id").distinct())
    sides = (pairs.groupBy(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))
    return sides.agg(F.count(F.when(F.col("n") == 2, 1)).alias("mutual_pairs"),
                     F.count(F.when(F.col("n") == 1, 1)).alias("one_way_pairs"))


def write_friend_graph(spark: SparkSession, source_dir: str, target: str) -> None:
    """Export user nodes and FRIEND relationships for a graph store."""
    export_graph(*friend_graph_tables(*friend_graph(spark, source_dir)), target)


def export_friend_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the friend graph and return the relationships as read back."""
    target = new_work_dir(spark, "graph_export")
    write_friend_graph(spark, source_dir, target)
    rels = spark.read.option("header", True).csv(f"{target}/relationships")
    return rels.select(F.col("src_key").alias("src_user_id"), F.col("dst_key").alias("dst_user_id"), "type")


def load_friend_subgraph(spark: SparkSession, graph_dir: str) -> DataFrame:
    """User-FRIEND-User relationships of an exported graph, as user-id pairs."""
    pairs = load_graph(spark, graph_dir, "User", ["FRIEND"], "User")
    return pairs.select(F.col("src_key").alias("src_user_id"), F.col("dst_key").alias("dst_user_id"))


_VERTICES_SQL = "SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS id FROM jl_user"

_PAIRS_SQL = """SELECT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM jl_user)
WHERE friend_id IS NOT NULL"""

ASSIGN_VERTEX_IDS_SQL = _VERTICES_SQL

FRIEND_GRAPH_EDGES_SQL = f"""
WITH v AS ({_VERTICES_SQL}), p AS ({_PAIRS_SQL})
SELECT vf.id AS src, vo.id AS dst FROM p JOIN v vf ON p.friend_id = vf.user_id JOIN v vo ON p.user_id = vo.user_id
"""

GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM jl_user) AS num_vertices, (SELECT count(*) FROM ({FRIEND_GRAPH_EDGES_SQL})) AS num_edges
"""

OUT_DEGREES_SQL = f"""
WITH v AS ({_VERTICES_SQL}), e AS ({FRIEND_GRAPH_EDGES_SQL})
SELECT v.user_id, count(*) AS out_degree FROM e JOIN v ON e.src = v.id GROUP BY v.user_id
"""

IN_DEGREES_SQL = f"""
WITH v AS ({_VERTICES_SQL}), e AS ({FRIEND_GRAPH_EDGES_SQL})
SELECT v.user_id, count(*) AS in_degree FROM e JOIN v ON e.dst = v.id GROUP BY v.user_id
"""

TOP_IN_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, user_id) AS INTEGER) AS rank, user_id, in_degree,
       user_id || ' has indeg of ' || CAST(in_degree AS VARCHAR) AS line
FROM ({IN_DEGREES_SQL}) ORDER BY rank LIMIT 20
"""

USER_COMMUNITIES_SQL = f"""
WITH RECURSIVE v AS ({_VERTICES_SQL}), e AS ({FRIEND_GRAPH_EDGES_SQL}),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, u.b FROM reach r JOIN u ON r.b = u.a)
SELECT v.user_id, min(reach.b) AS community_id FROM reach JOIN v ON reach.a = v.id GROUP BY v.user_id
"""

STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE v AS ({_VERTICES_SQL}), e AS (SELECT DISTINCT src, dst FROM ({FRIEND_GRAPH_EDGES_SQL})),
fwd(a, b) AS (SELECT id, id FROM v UNION SELECT f.a, e.dst FROM fwd f JOIN e ON f.b = e.src)
SELECT v.user_id, min(f1.b) AS component_id
FROM fwd f1 JOIN fwd f2 ON f1.a = f2.b AND f1.b = f2.a JOIN v ON f1.a = v.id
GROUP BY v.user_id
"""

FRIEND_RECIPROCITY_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, friend_id FROM ({_PAIRS_SQL})
           WHERE user_id <> friend_id AND friend_id IN (SELECT user_id FROM jl_user)),
s AS (SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, count(*) AS n FROM p GROUP BY 1, 2)
SELECT count(*) FILTER (WHERE n = 2) AS mutual_pairs, count(*) FILTER (WHERE n = 1) AS one_way_pairs FROM s
"""

EXPORT_FRIEND_GRAPH_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT p.friend_id AS src_user_id, p.user_id AS dst_user_id, 'FRIEND' AS type
FROM p WHERE p.friend_id IN (SELECT user_id FROM jl_user)
"""
