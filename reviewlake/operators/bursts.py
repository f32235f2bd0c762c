"""Bursts: stretches of events that follow each other without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize


def review_bursts(reviews: DataFrame, work_dir: str, max_gap: int = 2_592_000_000, min_reviews: int = 3) -> DataFrame:
    """``(business_id, first_date, last_date, reviews, users, avg_stars)`` of each burst of reviews of a business.

    A review continues a run if it comes at most ``max_gap`` milliseconds after
    the one before; runs of ``min_reviews`` or more are bursts. Reviews without
    a date are left out. Reviews are ordered in ranges over all businesses, so
    those of a busy business may lie in many tasks. Each task finds where runs
    start in its slice; what the slice before ended with comes from a small
    table with one row for each slice and business.
    """
    ranged = materialize(reviews.filter("date is not null").select("business_id", "date", "user_id", "stars")
                         .repartitionByRange("business_id", "date").withColumn("slice", F.spark_partition_id()), f"{work_dir}/ranged")
    slices = Window.partitionBy("business_id").orderBy("slice")
    ends = ranged.groupBy("business_id", "slice").agg(F.max("date").alias("end")).select(
        "business_id", "slice", F.lag("end").over(slices).alias("before"))
    here = Window.partitionBy("slice", "business_id").orderBy("date")
    last = F.coalesce(F.lag("date").over(here), "before")
    starts = ranged.join(ends, ["business_id", "slice"]).withColumn(
        "start", F.when(last.isNull() | (F.col("date") - last > max_gap), F.col("date")))
    # Reviews of one date belong together, so the frame by date value suits: it holds all of them.
    begun = materialize(starts.withColumn("first_date", F.max("start").over(here)), f"{work_dir}/begun")
    earlier = begun.groupBy("business_id", "slice").agg(F.max("start").alias("start")).select(
        "business_id", "slice", F.max("start").over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    by_user = begun.drop("before", "start").join(earlier, ["business_id", "slice"]).groupBy(
        "business_id", F.coalesce("first_date", "carried").alias("first_date"), "user_id").agg(
        F.max("date").alias("last_date"), F.count("*").alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    return by_user.groupBy("business_id", "first_date").agg(
        F.max("last_date").alias("last_date"), F.sum("n").alias("reviews"), F.count("user_id").alias("users"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars")).filter(F.col("reviews") >= min_reviews)
