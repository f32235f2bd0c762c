"""Triangles in the friend graph: how many of a user's friends know each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.graph import friend_entries
from reviewlake.session import materialize


def friend_triangles(users: DataFrame, work_dir: str) -> DataFrame:
    """``(user_id, friends, triangles, clustering)`` of every user; two users are friends if one of them lists the other.

    ``clustering`` is the share of pairs of friends who are friends themselves,
    null with fewer than two friends. Each friendship is written from the user
    of fewer friends to the one of more. No user has more than the square root
    of twice all friendships that way, so these lists stay short even for the
    most popular users, and each triangle is found once: at the friendship
    whose two lists have the third user in common.
    """
    known = users.select("user_id")
    pairs = materialize(friend_entries(users).filter("user_id <> friend_id").select(
        F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")).distinct(), f"{work_dir}/pairs")
    degrees = materialize(pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(
        F.count("*").alias("friends")), f"{work_dir}/degrees")

    def rank(end: str) -> DataFrame:
        return degrees.select(F.col("user_id").alias(end), F.struct("friends", "user_id").alias(f"rank_{end}"))

    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    edges = materialize(ranked.select(F.least("rank_a", "rank_b")["user_id"].alias("low"),
                                      F.greatest("rank_a", "rank_b")["user_id"].alias("high")), f"{work_dir}/edges")
    more = edges.groupBy("low").agg(F.collect_list("high").alias("more"))
    common = F.array_intersect("more", "more_of_high")
    third = edges.join(more, "low").join(more.select(F.col("low").alias("high"), F.col("more").alias("more_of_high")), "high").select(
        "low", "high", F.explode(common).alias("third"))
    triangles = third.select(F.explode(F.array("low", "high", "third")).alias("user_id")).groupBy("user_id").agg(
        F.count("*").alias("triangles"))
    friends = F.coalesce("friends", F.lit(0).cast("long"))
    found = F.coalesce("triangles", F.lit(0).cast("long"))
    return known.join(degrees, "user_id", "left").join(triangles, "user_id", "left").select(
        "user_id", friends.alias("friends"), found.alias("triangles"),
        F.when(friends > 1, found / (friends * (friends - 1) / 2)).alias("clustering"))
