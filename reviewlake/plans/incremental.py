"""Incremental review and user loads against warehouse tables."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.calendar import int_slice
from reviewlake.operators import incremental as inc
from reviewlake.operators.history import first_history, next_history
from reviewlake.operators.warehouse import flatten_reviews
from reviewlake.plans.warehouse import load_reviews, load_tips, load_users
from reviewlake.session import materialize, new_database, new_work_dir, remove_own_path
from reviewlake.sinks.tables import append_table, reload_snapshot, save_managed_table, table_exists
from reviewlake.sources.files import read_raw


def latest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.latest_reviews(flatten_reviews(read_raw(spark, source_dir, "jl_review")))


def merge_reviews_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_reviews(spark, source_dir)


_RANKED_SQL = """
SELECT review_id, user_id, business_id, stars, text, date, votes.cool AS cool, votes.funny AS funny,
       votes.useful AS useful,
       row_number() OVER (PARTITION BY review_id ORDER BY
         (regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL) DESC,
         date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
         business_id DESC NULLS LAST, votes.cool DESC NULLS LAST, votes.funny DESC NULLS LAST,
         votes.useful DESC NULLS LAST) AS rn
FROM jl_review
"""

MERGE_REVIEWS_LATEST_SQL = f"""
SELECT review_id, user_id, business_id, stars, text, date, cool, funny, useful FROM ({_RANKED_SQL}) WHERE rn = 1
"""


def sample_users(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    users = read_raw(spark, source_dir, "jl_user").select("user_id", "name")
    return inc.sample_by_key(users, fraction, seed, ["user_id"])


def append_reviews(spark: SparkSession, delta: DataFrame, table: str) -> DataFrame:
    """Append a delivery of flattened reviews to ``table`` by column name; repeats stay."""
    append_table(delta.select(*inc.REVIEW_COLUMNS), table)
    return spark.table(table)


def merge_partitions(spark: SparkSession, delta: DataFrame, table: str, key: str, columns: list[str],
                     rank: Column, with_partitions: Callable[[DataFrame], DataFrame],
                     partition_cols: list[str]) -> DataFrame:
    """Merge ``delta`` into a partitioned ``table`` by ``key``, rewriting only the partitions it touches.

    Touched partitions are those the delta's rows land in and those currently
    holding its keys. Their rows and the delta are merged (any delta row beats
    any stored row, then ``rank``), ``with_partitions`` recomputes each
    winner's partition values, and the result replaces exactly those
    partitions (dynamic partition overwrite, staged first because the table is
    read while it is rewritten). A touched partition left without rows is
    dropped, so no key stays behind in an old partition. The touched list has
    one row per partition and is applied as a static partition filter, so the
    scan reads only those partitions.
    """
    current = spark.table(table)
    staging = new_work_dir(spark, "partition_merge")
    # The delta is read three times: for its keys, its partitions and the merge.
    delta = materialize(with_partitions(delta.select(*columns)), f"{staging}/delta")
    keys = delta.select(key).distinct()
    touched = (delta.select(*partition_cols)
               .unionByName(current.join(keys, key, "left_semi").select(*partition_cols))
               .distinct())
    parts = [tuple(r) for r in touched.collect()]
    if not parts:
        remove_own_path(spark, staging)
        return current
    in_touched = F.lit(False)
    for values in parts:
        match = F.lit(True)
        for c, v in zip(partition_cols, values):
            match = match & F.col(c).eqNullSafe(F.lit(v))
        in_touched = in_touched | match
    affected = current.filter(in_touched)
    merged = with_partitions(inc.merge_by_key(affected, delta, key, rank, columns))
    staged = materialize(merged, f"{staging}/rows")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Cluster rows by partition so each partition gets few files; rebalance splits a huge one.
        (staged.select(*spark.table(table).columns).hint("rebalance", *partition_cols)
         .write.insertInto(table, overwrite=True))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    written = {tuple(r) for r in staged.select(*partition_cols).distinct().collect()}
    for values in parts:
        if values in written:
            continue
        spec = ", ".join(f"{c} = {v}" if v is not None else f"{c} = '__HIVE_DEFAULT_PARTITION__'"
                         for c, v in zip(partition_cols, values))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    remove_own_path(spark, staging)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def merge_review_partitions(spark: SparkSession, delta: DataFrame, table: str) -> DataFrame:
    """Merge flattened reviews into the review table partitioned by year and month, by review id."""
    return merge_partitions(spark, delta, table, "review_id", inc.REVIEW_COLUMNS, inc.review_version_rank(delta),
                            with_year_month, ["year", "month"])


def with_year_month(df: DataFrame) -> DataFrame:
    """Partition columns year and month cut from characters 1-4 and 6-7 of the date text."""
    return df.withColumns({"year": int_slice("date", 1, 4), "month": int_slice("date", 6, 2)})


def create_partitioned_reviews(base: DataFrame, table: str) -> None:
    """Create the review table partitioned by year and month from flattened reviews."""
    (base.select(*inc.REVIEW_COLUMNS)
     .transform(with_year_month)
     .hint("rebalance", "year", "month")
     .write.format("parquet").partitionBy("year", "month").saveAsTable(table))


def reload_business_snapshot(spark: SparkSession, snapshot: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` by a complete business snapshot, widening its schema as needed."""
    reload_snapshot(snapshot, table)
    return spark.table(table)


def load_snapshot(spark: SparkSession, snapshot: DataFrame, table: str, key: str, date: datetime.date) -> DataFrame:
    """Load a complete snapshot into the history table ``table``, which is created when absent, and return the table."""
    if table_exists(spark, table):
        reload_snapshot(next_history(spark.table(table), snapshot, key, date), table)
    else:
        save_managed_table(first_history(snapshot, date), table)
    return spark.table(table)


#: Warehouse tables with their columns that name users.
USER_COLUMNS = {"user": ["user_id"], "user_friends": ["user_id", "friend_id"], "review": ["user_id"], "tip": ["user_id"]}


def erase_users(spark: SparkSession, ids: DataFrame, database: str) -> DataFrame:
    """Remove every row that names one of the users in ``ids`` (column ``user_id``) from the warehouse tables.

    Each table is written anew without them and swapped in, so no data file
    still holds an erased id. Returns ``(table_name, erased, kept)``.
    """
    ids, report = ids.select("user_id").distinct(), []
    for name, columns in USER_COLUMNS.items():
        table = f"`{database}`.`{name}`"
        before, left = spark.table(table).count(), spark.table(table)
        for c in columns:
            left = left.join(ids.withColumnRenamed("user_id", c), c, "left_anti").select(*left.columns)
        reload_snapshot(left, table)
        kept = spark.table(table).count()
        report.append((name, before - kept, kept))
    return spark.createDataFrame(report, "table_name string, erased long, kept long")


def erase_inactive_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the warehouse, then erase all users without reviews to their name."""
    database = new_database(spark, "warehouse")
    for load in (load_users, load_reviews, load_tips):
        load(spark, source_dir, database)
    return erase_users(spark, read_raw(spark, source_dir, "jl_user").filter("review_count = 0"), database)


ERASE_INACTIVE_USERS_SQL = """
WITH ids AS (SELECT user_id FROM jl_user WHERE review_count = 0),
friends AS (SELECT user_id, unnest(friends) AS friend_id FROM jl_user),
named AS (SELECT 'user' AS table_name, user_id IN (FROM ids) AS gone FROM jl_user
          UNION ALL SELECT 'user_friends', user_id IN (FROM ids) OR friend_id IN (FROM ids) FROM friends WHERE friend_id IS NOT NULL
          UNION ALL SELECT 'review', user_id IN (FROM ids) FROM jl_review
          UNION ALL SELECT 'tip', user_id IN (FROM ids) FROM jl_tip)
SELECT table_name, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept FROM named GROUP BY ALL
"""
