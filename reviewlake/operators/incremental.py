"""Incremental loads: bag appends, keyed merges, partition-scoped merges and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.calendar import strict_date

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "date", "cool", "funny", "useful"]


def append_delta(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Bag union by column name; repeated rows stay."""
    return base.unionByName(delta)


def review_version_rank(df: DataFrame) -> Column:
    """Ordering of review versions: later valid date, then invalid dates by text, then stars, then text.

    NULL ranks lowest in every field; the remaining columns break exact ties
    so the choice never depends on input order.
    """
    valid = strict_date(F.col("date")).isNotNull()
    return F.struct(valid.alias("valid"), F.col("date"), F.col("stars"), F.col("text"),
                    F.col("user_id"), F.col("business_id"), F.col("cool"), F.col("funny"), F.col("useful"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each review id once, in its latest version (see ``review_version_rank``).

    A single ``max`` is a partial aggregate: each task reduces its own rows
    per key before the shuffle. The ranking holds every column, so the result
    is taken from it and each text travels once.
    """
    best = reviews.groupBy("review_id").agg(F.max(review_version_rank(reviews)).alias("best"))
    return best.select("review_id", "best.*").select(*REVIEW_COLUMNS)


def merge_by_key(base: DataFrame, delta: DataFrame, key: str, rank: Column, columns: list[str]) -> DataFrame:
    """Upsert ``delta`` into ``base`` by ``key``: any delta row beats any base row, then ``rank`` decides.

    ``rank`` is a struct that holds every column but the key.
    """
    tagged = (base.select(*columns).withColumn("_side", F.lit(0))
              .unionByName(delta.select(*columns).withColumn("_side", F.lit(1))))
    best = tagged.groupBy(key).agg(F.max(F.struct(F.col("_side"), rank.alias("row"))).alias("best"))
    return best.select(key, "best.row.*").select(*columns)


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning or
    on the order of rows, so reruns on re-partitioned input pick the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample without replacement; cheaper than ``sample_by_key`` but tied to the partitioning."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
