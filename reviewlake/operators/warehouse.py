"""Warehouse transforms: raw nested records to the normalized warehouse tables.

The warehouse holds ``business``, ``categories`` (dimension), ``business_category``
(bridge), ``business_hour`` (one struct per weekday), ``user``, ``user_friends``,
``review`` and ``tip``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.calendar import calendar_columns, date_parts
from reviewlake.operators.ids import dense_ids

BUSINESS_COLUMNS = ["business_id", "categories", "city", "full_address", "latitude", "longitude",
                    "name", "neighborhoods", "open", "review_count", "stars", "state"]

VOTE_KINDS = ["cool", "funny", "useful"]

# Compliment columns of the warehouse user table, in table order.
USER_COMPLIMENTS = ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]


def project_businesses(raw: DataFrame) -> DataFrame:
    """The 12-column business table; attributes, hours and type are not carried."""
    return raw.select(*BUSINESS_COLUMNS)


def project_tips(raw: DataFrame) -> DataFrame:
    return raw.select("user_id", "business_id", "likes", "text", "date")


def flatten_reviews(raw: DataFrame) -> DataFrame:
    """Six review columns plus the three vote counters (NULL when absent)."""
    return raw.select("review_id", "user_id", "business_id", "stars", "text", "date",
                      *[F.col("votes").getField(k).alias(k) for k in VOTE_KINDS])


def flatten_users(raw: DataFrame) -> DataFrame:
    """21 user columns: votes and compliments flattened by name, NULL (never 0) when absent."""
    return raw.select(
        "user_id", "name", "review_count", "member_since",
        F.col("votes.useful").alias("useful"), F.col("votes.funny").alias("funny"),
        F.col("votes.cool").alias("cool"), "fans", "elite", "average_stars",
        *[F.col("compliments").getField(k).alias(f"compliment_{k}") for k in USER_COMPLIMENTS],
    )


def hours_by_weekday(raw: DataFrame) -> DataFrame:
    """One ``struct<close, open>`` column per weekday, Sunday first; NULL for an absent day."""
    return raw.select("business_id", *[F.col("hours").getField(d).alias(d.lower())
                                       for d in schemas.WEEKDAYS_SUNDAY_FIRST])


def hours_flat(hours: DataFrame) -> DataFrame:
    """``business_id`` plus ``<day>_open`` and ``<day>_close`` text for every weekday."""
    cols = []
    for d in schemas.WEEKDAYS_SUNDAY_FIRST:
        day = d.lower()
        cols += [F.col(day).getField("open").alias(f"{day}_open"), F.col(day).getField("close").alias(f"{day}_close")]
    return hours.select("business_id", *cols)


def explode_friends(users: DataFrame) -> DataFrame:
    """``(user_id, friend_id)`` per non-null friend-list element; repeats stay, NULL lists give nothing."""
    return (users.select("user_id", F.explode("friends").alias("friend_id"))
            .filter(F.col("friend_id").isNotNull()))


def explode_categories(businesses: DataFrame) -> DataFrame:
    """``(business_id, category)`` per non-null category element, repeats kept."""
    return (businesses.select("business_id", F.explode("categories").alias("category"))
            .filter(F.col("category").isNotNull()))


def number_categories(businesses: DataFrame, work_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """``(id int, description)`` for category names not yet in ``existing``.

    Names are the distinct non-null category elements (exact text), numbered
    in code-point order from the current maximum id plus one (from 1 when
    there is no dimension yet). Existing names keep their ids.
    """
    names = explode_categories(businesses).select(F.col("category").alias("description")).distinct()
    start = 1
    if existing is not None:
        names = names.join(existing.select("description"), "description", "left_anti")
        start = (existing.agg(F.max("id")).first()[0] or 0) + 1
    numbered = dense_ids(names, ["description"], "id", work_dir, start=start)
    return numbered.select(F.col("id").cast("int").alias("id"), "description")


def category_dimension(businesses: DataFrame, work_dir: str) -> DataFrame:
    """Category dimension: distinct category names numbered from 1 in code-point order."""
    return number_categories(businesses, work_dir)


def category_bridge(businesses: DataFrame, dimension: DataFrame) -> DataFrame:
    """``(business_id, category_id)`` per category element, the name replaced by its id.

    The dimension is small but its size is not assumed: adaptive execution
    broadcasts it when the measured size is under the broadcast threshold and
    falls back to a sort-merge join (with skew splitting) otherwise.
    """
    pairs = explode_categories(businesses)
    return (pairs.join(dimension, pairs["category"] == dimension["description"])
            .select("business_id", F.col("id").alias("category_id")))


def businesses_per_category(bridge: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bridge rows per category description (repeats inside a business count).

    Counts are pre-aggregated per id before the join, so the join sees one row
    per category however hot a category is.
    """
    per_id = bridge.groupBy("category_id").agg(F.count(F.lit(1)).alias("num_businesses"))
    return (per_id.join(dimension, per_id["category_id"] == dimension["id"])
            .select("description", "num_businesses"))


def businesses_per_city(business: DataFrame, more_than: int = 30) -> DataFrame:
    """Business count per exact city text, keeping counts strictly above ``more_than``."""
    return (business.groupBy("city").agg(F.count(F.lit(1)).alias("num_businesses"))
            .filter(F.col("num_businesses") > more_than))


def friend_counts(user_friends: DataFrame) -> DataFrame:
    """Friend-list entries per user as ``num``."""
    return user_friends.groupBy("user_id").agg(F.count(F.lit(1)).alias("num"))


def fans_and_friends(user: DataFrame, user_friends: DataFrame) -> DataFrame:
    """``(user_id, fans, num)`` for users with at least one friend-list entry."""
    counts = friend_counts(user_friends)
    return user.select("user_id", "fans").join(counts, "user_id", "inner")


def with_calendar(df: DataFrame, date_col: str = "date", compat: bool = False) -> DataFrame:
    """Add year, month, day, month_name, dayofweek and weekofyear from a date text."""
    return df.withColumns(calendar_columns(date_col, compat))


def with_date_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add integer year, month and day cut from the date text (no calendar check)."""
    return df.withColumns(date_parts(date_col))


def warehouse_reviews(raw: DataFrame, compat: bool = False) -> DataFrame:
    """The 15-column review table: flattened votes plus calendar columns."""
    return with_calendar(flatten_reviews(raw), compat=compat)


def warehouse_tips(raw: DataFrame, compat: bool = False) -> DataFrame:
    """The 11-column tip table with calendar columns."""
    return with_calendar(project_tips(raw), compat=compat)


def explode_checkins(raw: DataFrame) -> DataFrame:
    """``(business_id, hour, weekday, checkins)`` from the sparse ``"<hour>-<day>"`` map.

    Keys must be ``h-d`` with h in 0-23 and d in 0-6 (0 is Sunday), values
    decimal digits; other entries are skipped. Counts of one cell add up.
    """
    entries = raw.select("business_id", F.explode("checkin_info").alias("k", "v"))
    hour = F.regexp_extract("k", r"^([0-9]+)-([0-9]+)\z", 1).try_cast("int")
    day = F.regexp_extract("k", r"^([0-9]+)-([0-9]+)\z", 2).try_cast("int")
    count = F.when(F.col("v").rlike(r"^[0-9]+\z"), F.col("v").try_cast("long"))
    valid = (F.col("k").rlike(r"^[0-9]+-[0-9]+\z") & hour.between(0, 23) & day.between(0, 6)
             & count.isNotNull())
    return (entries.filter(valid)
            .groupBy("business_id", hour.alias("hour"), day.alias("weekday"))
            .agg(F.sum(count).alias("checkins")))


def checkin_heatmap(checkins: DataFrame) -> DataFrame:
    """Total check-ins for every (weekday, hour) of the 7 x 24 grid; empty cells are 0."""
    spark = checkins.sparkSession
    totals = checkins.groupBy("weekday", "hour").agg(F.sum("checkins").alias("checkins"))
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    # At most 168 rows on either side.
    return (grid.join(F.broadcast(totals), ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("checkins", F.lit(0)).cast("long").alias("checkins")))


def checkin_peak_hours(checkins: DataFrame) -> DataFrame:
    """Busiest (weekday, hour) of each business, with that cell's and the week's check-ins.

    Ties go to the earliest weekday, then hour. A business has at most 168
    cells, so the per-business aggregation is bounded however busy it is.
    """
    cells = checkins.select("business_id", "weekday", "hour", "checkins")
    best = F.max(F.struct(F.col("checkins"), (-F.col("weekday")).alias("w"), (-F.col("hour")).alias("h")))
    agg = cells.groupBy("business_id").agg(best.alias("_best"), F.sum("checkins").alias("week_checkins"))
    return agg.select("business_id", (-F.col("_best.w")).cast("int").alias("peak_weekday"),
                      (-F.col("_best.h")).cast("int").alias("peak_hour"),
                      F.col("_best.checkins").alias("peak_checkins"), "week_checkins")
