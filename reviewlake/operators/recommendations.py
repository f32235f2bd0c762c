"""Recommendations of businesses: what a user's friends liked, and what reviewers of a business also went to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.graph import friend_entries
from reviewlake.session import materialize

#: Businesses of one user that are paired with as many others in one go.
BLOCK = 1000
#: A friend who likes more businesses than this is counted once for all users with the same such friends.
MANY = 100


def recommend_from_friends(users: DataFrame, reviews: DataFrame, businesses: DataFrame, work_dir: str, k: int = 10,
                           min_stars: int = 4) -> DataFrame:
    """``(user_id, rank, business_id, name, friends)``: the ``k`` businesses that most friends of a user liked.

    A friend likes a business with a review of ``min_stars`` or more. Businesses
    that the user has reviewed are left out, and ties go to the smaller id.

    What a friend liked is counted for each user, unless it is more than
    ``MANY`` businesses. Users with the same friends of that kind share one
    ranking of what those liked. Each takes ``k`` businesses from its top, and
    one more for each that the user reviewed or that another friend liked.
    """
    friends = materialize(friend_entries(users).filter(F.col("user_id") != F.col("friend_id")).distinct(), f"{work_dir}/friends")
    reviewed = materialize(reviews.groupBy("user_id", "business_id").agg(F.max("stars").alias("best")), f"{work_dir}/reviewed")
    liked = (reviewed.filter(F.col("best") >= min_stars)
             .join(businesses.select("business_id"), "business_id", "left_semi")
             .select(F.col("user_id").alias("friend_id"), "business_id"))
    keen = materialize(liked.groupBy("friend_id").agg(F.count("*").alias("n")).filter(F.col("n") > MANY).select("friend_id"),
                       f"{work_dir}/keen")
    counts = materialize(friends.join(keen, "friend_id", "left_anti").join(liked, "friend_id")
                         .groupBy("user_id", "business_id").agg(F.count("*").alias("friends")), f"{work_dir}/counts")

    followers = materialize(friends.join(keen, "friend_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list("friend_id")).alias("keen")).withColumn("circle", F.md5(F.to_json("keen"))), f"{work_dir}/followers")
    shared = (followers.dropDuplicates(["circle"]).select("circle", F.explode("keen").alias("friend_id"))
              .join(liked, "friend_id").groupBy("circle", "business_id").agg(F.count("*").alias("keen_friends")))
    order = Window.partitionBy("circle").orderBy(F.col("keen_friends").desc(), "business_id")
    shared = materialize(shared.withColumn("place", F.row_number().over(order).cast("long")), f"{work_dir}/shared")
    followers = followers.select("user_id", "circle")
    passed = (counts.select("user_id").unionAll(reviewed.select("user_id")).join(followers, "user_id", "left_semi")
              .groupBy("user_id").agg(F.count("*").alias("passed")))
    depth = F.least("last", F.coalesce("passed", F.lit(0)) + k)
    top = (followers.join(passed, "user_id", "left").join(shared.groupBy("circle").agg(F.max("place").alias("last")), "circle")
           .select("user_id", "circle", F.explode(F.sequence(F.lit(1).cast("long"), depth)).alias("place"))
           .join(shared, ["circle", "place"]).select("user_id", "business_id", F.col("keen_friends").alias("friends")))
    both = (counts.join(followers, "user_id").join(shared, ["circle", "business_id"])
            .select("user_id", "business_id", (F.col("friends") + F.col("keen_friends")).alias("friends")))
    # A business may come from all three; the sum is the greatest.
    counts = counts.unionAll(top).unionAll(both).groupBy("user_id", "business_id").agg(F.max("friends").alias("friends"))

    unseen = counts.join(reviewed.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("friends").desc(), "business_id")
    best = unseen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return (best.join(businesses.select("business_id", "name"), "business_id")
            .select("user_id", "rank", "business_id", "name", "friends"))


def _pairs_in_blocks(visits: DataFrame) -> DataFrame:
    """``(business_id, similar_id)`` for each two businesses of a user, the smaller id first."""
    users = visits.groupBy("user_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = visits.join(users, "user_id").withColumn("own", F.pmod(F.xxhash64("business_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("user_id", "business_id", F.col("own").alias("i"), every.alias("j"))
    right = dealt.select("user_id", F.col("business_id").alias("similar_id"), F.col("own").alias("j"), every.alias("i"))
    return (left.join(right, ["user_id", "i", "j"]).filter(F.col("business_id") < F.col("similar_id"))
            .select("business_id", "similar_id"))


def _looked_up(pairs: DataFrame, active: DataFrame) -> DataFrame:
    """Those of ``pairs`` with an active reviewer in common, once for each, unless both businesses are ``paired``."""
    few = active.filter("not paired").select(F.col("business_id").alias("one"), "user_id")
    ends = pairs.select(F.explode(F.array(F.struct(F.col("business_id").alias("one"), F.col("similar_id").alias("other")),
                                          F.struct(F.col("similar_id").alias("one"), F.col("business_id").alias("other")))).alias("end"))
    others = active.select(F.col("business_id").alias("other"), "user_id", "paired")
    found = ends.select("end.*").join(few, "one").join(others, ["other", "user_id"]).filter(F.col("paired") | (F.col("one") < F.col("other")))
    return found.select(F.least("one", "other").alias("business_id"), F.greatest("one", "other").alias("similar_id"))


def similar_businesses(businesses: DataFrame, reviews: DataFrame, work_dir: str, k: int = 10, min_common: int = 2) -> DataFrame:
    """``(business_id, rank, similar_id, common, similarity)``: the ``k`` businesses that share most of a business's reviewers.

    ``common`` counts users who reviewed both, and ``similarity`` divides it by those who reviewed either; ties go to
    the smaller id, and pairs with fewer than ``min_common`` are left out. Businesses with fewer reviewers than that
    and users of one business are dropped before pairs are made.

    A user of more than ``BLOCK`` businesses is active. Two businesses whose common reviewers are all active have
    ``min_common`` active ones each, so active users make pairs of such businesses only, in blocks, so that no task
    gets all of them. Other active reviewers are looked up for the pairs that the remaining users make.
    """
    visits = (reviews.select("business_id", "user_id").dropna().distinct()
              .join(businesses.select("business_id"), "business_id", "left_semi"))
    visits = materialize(visits, f"{work_dir}/visits")
    sizes = materialize(visits.groupBy("business_id").agg(F.count("*").alias("reviewers")).filter(
        F.col("reviewers") >= min_common), f"{work_dir}/sizes")
    useful = visits.join(sizes, "business_id", "left_semi")
    users = materialize(useful.groupBy("user_id").agg(F.count("*").alias("n")).filter("n > 1"), f"{work_dir}/users")
    usual = useful.join(users.filter(F.col("n") <= BLOCK), "user_id", "left_semi")
    pairs = (usual.join(usual.withColumnRenamed("business_id", "similar_id"), "user_id")
             .filter(F.col("business_id") < F.col("similar_id"))
             .groupBy("business_id", "similar_id").agg(F.count("*").alias("common")))
    pairs = materialize(pairs, f"{work_dir}/pairs")

    active = useful.join(users.filter(F.col("n") > BLOCK).select("user_id"), "user_id")
    met = active.groupBy("business_id").agg((F.count("*") >= min_common).alias("paired"))
    active = materialize(active.join(met, "business_id"), f"{work_dir}/active")
    parts = pairs.unionAll(_pairs_in_blocks(active.filter("paired")).withColumn("common", F.lit(1).cast("long")))
    parts = parts.unionAll(_looked_up(pairs, active).withColumn("common", F.lit(1).cast("long")))
    pairs = (parts.groupBy("business_id", "similar_id").agg(F.sum("common").alias("common"))
             .filter(F.col("common") >= min_common))
    either = F.col("reviewers") + F.col("others") - F.col("common")
    rated = (pairs.join(sizes, "business_id")
             .join(sizes.select(F.col("business_id").alias("similar_id"), F.col("reviewers").alias("others")), "similar_id")
             .withColumn("similarity", F.col("common") / either))
    both = rated.select(F.explode(F.array(F.struct("business_id", "similar_id"), F.struct(
        F.col("similar_id").alias("business_id"), F.col("business_id").alias("similar_id")))).alias("pair"), "common", "similarity")
    order = Window.partitionBy("business_id").orderBy(F.col("similarity").desc(), "similar_id")
    return (both.select("pair.*", "common", "similarity").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("business_id", "rank", "similar_id", "common", "similarity"))
