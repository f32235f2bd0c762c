"""Aggregates behind the search dashboards (map, categories, states, ratings, sign-ups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.calendar import month_start


def business_map(business: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Business count and centroid per square grid cell of ``cell_deg`` degrees."""
    if cell_deg <= 0:
        raise ValueError("cell_deg must be positive")
    located = business.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.groupBy(F.floor(F.col("latitude") / cell_deg).cast("long").alias("cell_lat"),
                            F.floor(F.col("longitude") / cell_deg).cast("long").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("businesses"), F.avg("latitude").alias("center_lat"),
                 F.avg("longitude").alias("center_lon")))


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k per partition plus a merge of k rows
    per partition; the rank window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories(business_docs: DataFrame, k: int = 10) -> DataFrame:
    """Categories with the most businesses (ties by name), ranked."""
    counts = (business_docs.select(F.explode("categories").alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("businesses")))
    out = ranked(counts, [F.col("businesses").desc(), F.col("category").asc()], k)
    return out.select("rank", "category", "businesses")


def businesses_per_state(business_docs: DataFrame) -> DataFrame:
    return business_docs.groupBy("state").agg(F.count(F.lit(1)).alias("businesses"))


def rating_over_time(review_docs: DataFrame) -> DataFrame:
    """Mean stars per business and calendar month of the review date."""
    rows = review_docs.filter(F.col("id").isNotNull() & F.col("stars").isNotNull()
                              & F.col("review_date").isNotNull())
    return (rows.groupBy("business_id", month_start(F.to_date("review_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def top_rated_businesses(business: DataFrame, k: int = 10) -> DataFrame:
    """Highest stars, then most reviews, then id; NULLs last."""
    order = [F.col("stars").desc_nulls_last(), F.col("review_count").desc_nulls_last(),
             F.col("id").asc_nulls_last()]
    return ranked(business, order, k).select("rank", "id", "name", "stars", "review_count")


def user_signups(user_docs: DataFrame) -> DataFrame:
    """New users per calendar month of ``create_date``."""
    return (user_docs.filter(F.col("create_date").isNotNull())
            .groupBy(month_start(F.to_date("create_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("signups")))
