"""Review analytics and data-quality reports.

Review facts are aggregated per business or per user *before* they are joined
to anything: the hot business collapses to one row in the partial
aggregation, so the joins that follow are never skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.calendar import month_start, strict_date
from reviewlake.functions.hours import clock_minutes, open_minutes


def review_stats(reviews: DataFrame, by: str) -> DataFrame:
    """Per ``by`` key: review count, count and sum of non-null stars."""
    return reviews.groupBy(by).agg(F.count(F.lit(1)).alias("reviews"),
                                   F.count("stars").alias("rated"),
                                   F.sum("stars").alias("stars_sum"))


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def user_review_activity(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Stated review count and average next to the reviews actually on file, per user."""
    stats = review_stats(latest, "user_id")
    return (users.select("user_id", F.col("review_count").alias("stated_review_count"),
                         F.col("average_stars").alias("stated_average_stars"))
            .join(stats, "user_id", "left")
            .select("user_id", "stated_review_count", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    "stated_average_stars", _mean("stars_sum", "rated").alias("avg_stars")))


def elite_users_per_year(users: DataFrame) -> DataFrame:
    """Users and their mean fans per elite year (each user once per distinct year)."""
    years = users.select(F.explode(F.array_distinct("elite")).alias("year"), "fans").filter(F.col("year").isNotNull())
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("users"), F.avg("fans").alias("avg_fans"))


def monthly_review_volume(latest: DataFrame) -> DataFrame:
    """Reviews and mean stars per calendar month, over reviews with a valid date."""
    dated = latest.withColumn("_d", strict_date(F.col("date"))).filter(F.col("_d").isNotNull())
    return (dated.groupBy(month_start(F.col("_d")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def tips_per_weekday(tips: DataFrame) -> DataFrame:
    """Tips and total likes per weekday name (tips with a valid date)."""
    return (tips.filter(F.col("dayofweek").isNotNull()).groupBy("dayofweek")
            .agg(F.count(F.lit(1)).alias("tips"), F.sum("likes").alias("likes")))


def duplicate_review_report(raw: DataFrame) -> DataFrame:
    """Review ids delivered more than once: row count and number of distinct versions.

    Identical rows are collapsed first (NULL equals NULL, votes field by
    field), with map-side partial counting, then counted per review id.
    """
    cols = ["review_id", "user_id", "business_id", "stars", "text", "date", "type",
            F.col("votes.cool").alias("v_cool"), F.col("votes.funny").alias("v_funny"),
            F.col("votes.useful").alias("v_useful"), F.col("votes").isNull().alias("v_null")]
    keys = ["review_id", "user_id", "business_id", "stars", "text", "date", "type",
            "v_cool", "v_funny", "v_useful", "v_null"]
    versions = raw.select(*cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("review_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


def weekly_open_hours(raw: DataFrame) -> DataFrame:
    """Days open and total opening minutes per week for businesses with hours."""
    days, minutes = [], []
    for d in schemas.WEEKDAYS_SUNDAY_FIRST:
        s = F.col("hours").getField(d)
        o, c = s.getField("open"), s.getField("close")
        counted = s.isNotNull() & clock_minutes(o).isNotNull() & clock_minutes(c).isNotNull()
        days.append(F.when(counted, 1).otherwise(0))
        minutes.append(F.when(counted, open_minutes(o, c)).otherwise(0))
    total_days = days[0]
    for x in days[1:]:
        total_days = total_days + x
    total_minutes = minutes[0].cast("long")
    for x in minutes[1:]:
        total_minutes = total_minutes + x
    return (raw.filter(F.col("hours").isNotNull())
            .select("business_id", total_days.cast("int").alias("days_open"), total_minutes.alias("open_minutes")))


def category_rating_summary(businesses: DataFrame, latest: DataFrame) -> DataFrame:
    """Per category: businesses carrying it, their reviews and the mean of non-null stars."""
    cats = (businesses.select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
            .filter(F.col("category").isNotNull()))
    stats = review_stats(latest, "business_id")
    joined = cats.join(stats, "business_id", "left")
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.sum("rated").alias("rated"), F.sum("stars_sum").alias("stars_sum"))
    return agg.select("category", "businesses", "reviews", _mean("stars_sum", "rated").alias("avg_stars"))


def review_reference_check(latest: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews naming an unknown business, user or both (NULL counts as unknown)."""
    known_b = businesses.select(F.col("business_id").alias("_b"), F.lit(True).alias("b_ok")).distinct()
    known_u = users.select(F.col("user_id").alias("_u"), F.lit(True).alias("u_ok")).distinct()
    checked = (latest.select("review_id", "business_id", "user_id")
               .join(known_b, F.col("business_id") == F.col("_b"), "left")
               .join(known_u, F.col("user_id") == F.col("_u"), "left"))
    missing = (F.when(F.col("b_ok").isNull() & F.col("u_ok").isNull(), F.lit("both"))
               .when(F.col("b_ok").isNull(), F.lit("business"))
               .when(F.col("u_ok").isNull(), F.lit("user")))
    return (checked.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .select("review_id", "business_id", "user_id", "missing"))


def approx_reviewers_per_business(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact review count and HyperLogLog++ distinct-reviewer estimate per business.

    Sketches merge across tasks, so the hot business costs one small sketch
    per task instead of a distinct set of all its reviewers.
    """
    return (reviews.filter(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_reviewers")))


def approx_review_length_quantiles(latest: DataFrame, businesses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of review length (code points) per state."""
    states = businesses.filter(F.col("state").isNotNull()).select("business_id", "state")
    lengths = (latest.filter(F.col("text").isNotNull())
               .select("business_id", F.length("text").alias("len"))
               .join(states, "business_id"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("state").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
            .select("state", "reviews", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def community_review_summary(communities: DataFrame, latest: DataFrame) -> DataFrame:
    """Per friend community: members, their latest-version reviews and mean stars."""
    stats = review_stats(latest, "user_id")
    joined = communities.join(stats, "user_id", "left")
    agg = joined.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.sum("rated").alias("rated"), F.sum("stars_sum").alias("stars_sum"))
    return agg.select("community_id", "members", "reviews", _mean("stars_sum", "rated").alias("avg_stars"))


def business_activity_summary(businesses: DataFrame, latest: DataFrame, tips: DataFrame,
                              checkins: DataFrame) -> DataFrame:
    """One row per business: latest-version reviews and their mean stars, tips and likes, check-ins.

    Each fact table is reduced to one row per business before the joins, so
    the joins are one-to-one however hot a business is.
    """
    r = review_stats(latest, "business_id")
    t = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"), F.sum("likes").alias("tip_likes"))
    c = checkins.groupBy("business_id").agg(F.sum("checkins").alias("checkins"))
    out = (businesses.select("business_id", "name", "city", "state")
           .join(r, "business_id", "left").join(t, "business_id", "left").join(c, "business_id", "left"))
    return out.select("business_id", "name", "city", "state",
                      F.coalesce("reviews", F.lit(0)).alias("reviews"), _mean("stars_sum", "rated").alias("avg_stars"),
                      F.coalesce("tips", F.lit(0)).alias("tips"), F.coalesce("tip_likes", F.lit(0)).alias("tip_likes"),
                      F.coalesce("checkins", F.lit(0)).alias("checkins"))
