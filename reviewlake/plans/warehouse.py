"""Warehouse jobs: load raw businesses, users, reviews and tips into warehouse tables,
and the queries the warehouse serves.

Each job takes the dataset folder holding the raw tables. Jobs that write
tables take a catalog database; when none is given they create a fresh one
whose files live below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import warehouse as wh
from reviewlake.session import new_database, new_work_dir
from reviewlake.sinks.tables import append_table, open_database
from reviewlake.sources.files import dataset_path, read_raw


def _database(spark: SparkSession, database: str | None, label: str) -> str:
    if database is None:
        return new_database(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


# --- category dimension, bridge and counts ----------------------------------------------

def category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "jl_business")
    return wh.category_dimension(raw, new_work_dir(spark, "category_dimension"))


def category_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "jl_business")
    dim = wh.category_dimension(raw, new_work_dir(spark, "category_bridge"))
    return wh.category_bridge(raw, dim)


def businesses_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: category dimension, bridge, then a count per description."""
    raw = read_raw(spark, source_dir, "jl_business")
    dim = wh.category_dimension(raw, new_work_dir(spark, "businesses_per_category"))
    return wh.businesses_per_category(wh.category_bridge(raw, dim), dim)


CATEGORY_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY description) AS INTEGER) AS id, description
FROM (SELECT DISTINCT c AS description
      FROM (SELECT unnest(categories) AS c FROM jl_business) WHERE c IS NOT NULL)
"""

CATEGORY_BRIDGE_SQL = f"""
WITH dim AS ({CATEGORY_DIMENSION_SQL})
SELECT b.business_id, d.id AS category_id
FROM (SELECT business_id, unnest(categories) AS c FROM jl_business) b
JOIN dim d ON b.c = d.description
"""

BUSINESSES_PER_CATEGORY_SQL = f"""
WITH dim AS ({CATEGORY_DIMENSION_SQL}), bridge AS ({CATEGORY_BRIDGE_SQL})
SELECT d.description, count(*) AS num_businesses
FROM bridge b JOIN dim d ON b.category_id = d.id
GROUP BY d.description
"""

# --- simple warehouse queries ------------------------------------------------------------

def businesses_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.businesses_per_city(read_raw(spark, source_dir, "jl_business"))


BUSINESSES_PER_CITY_SQL = """
SELECT city, count(*) AS num_businesses FROM jl_business GROUP BY city HAVING count(*) > 30
"""


def hours_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.hours_by_weekday(read_raw(spark, source_dir, "jl_business"))


HOURS_BY_WEEKDAY_SQL = """
SELECT business_id, hours.Sunday AS sunday, hours.Monday AS monday, hours.Tuesday AS tuesday,
       hours.Wednesday AS wednesday, hours.Thursday AS thursday, hours.Friday AS friday,
       hours.Saturday AS saturday
FROM jl_business
"""


def hours_flat_view(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the weekly hours table and define the flat catalog view ``v_business_hour`` over it."""
    db = _database(spark, database, "hours")
    append_table(wh.hours_by_weekday(read_raw(spark, source_dir, "jl_business")), f"`{db}`.business_hour")
    cols = ", ".join(f"{d}.open AS {d}_open, {d}.close AS {d}_close"
                     for d in ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"])
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.v_business_hour AS SELECT business_id, {cols} FROM `{db}`.business_hour")
    return spark.table(f"`{db}`.v_business_hour")


HOURS_FLAT_VIEW_SQL = "SELECT business_id, " + ", ".join(
    f'hours."{d}"."open" AS {d.lower()}_open, hours."{d}"."close" AS {d.lower()}_close'
    for d in ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]) + " FROM jl_business"


def explode_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.explode_friends(read_raw(spark, source_dir, "jl_user"))


EXPLODE_FRIENDS_SQL = """
SELECT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM jl_user)
WHERE friend_id IS NOT NULL
"""


def friend_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.friend_counts(wh.explode_friends(read_raw(spark, source_dir, "jl_user")))


FRIEND_COUNTS_SQL = f"SELECT user_id, count(*) AS num FROM ({EXPLODE_FRIENDS_SQL}) GROUP BY user_id"


def fans_and_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "jl_user")
    return wh.fans_and_friends(wh.flatten_users(raw), wh.explode_friends(raw))


FANS_AND_FRIENDS_SQL = f"""
SELECT u.user_id, u.fans, c.num FROM jl_user u JOIN ({FRIEND_COUNTS_SQL}) c ON u.user_id = c.user_id
"""


def explode_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.explode_checkins(read_raw(spark, source_dir, "jl_checkin"))


EXPLODE_CHECKINS_SQL = """
WITH e AS (
  SELECT business_id, unnest(map_keys(checkin_info)) AS k, unnest(map_values(checkin_info)) AS v
  FROM jl_checkin),
p AS (
  SELECT business_id, TRY_CAST(regexp_extract(k, '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS hour,
         TRY_CAST(regexp_extract(k, '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS weekday,
         CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS n
  FROM e WHERE regexp_full_match(k, '[0-9]+-[0-9]+'))
SELECT business_id, hour, weekday, CAST(sum(n) AS BIGINT) AS checkins FROM p
WHERE hour BETWEEN 0 AND 23 AND weekday BETWEEN 0 AND 6 AND n IS NOT NULL
GROUP BY business_id, hour, weekday
"""


def checkin_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.checkin_heatmap(wh.explode_checkins(read_raw(spark, source_dir, "jl_checkin")))


CHECKIN_HEATMAP_SQL = f"""
WITH c AS ({EXPLODE_CHECKINS_SQL}),
grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
         FROM range(7) t1(w), range(24) t2(h))
SELECT g.weekday, g.hour, CAST(coalesce(sum(c.checkins), 0) AS BIGINT) AS checkins
FROM grid g LEFT JOIN c ON g.weekday = c.weekday AND g.hour = c.hour
GROUP BY g.weekday, g.hour
"""

def checkin_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busiest hour of the week per business, from the sparse check-in maps."""
    return wh.checkin_peak_hours(wh.explode_checkins(read_raw(spark, source_dir, "jl_checkin")))


CHECKIN_PEAK_HOURS_SQL = f"""
WITH c AS ({EXPLODE_CHECKINS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY checkins DESC, weekday, hour) AS rn,
             sum(checkins) OVER (PARTITION BY business_id) AS week_checkins FROM c)
SELECT business_id, weekday AS peak_weekday, hour AS peak_hour, checkins AS peak_checkins,
       CAST(week_checkins AS BIGINT) AS week_checkins
FROM r WHERE rn = 1
"""

# --- review and tip tables ---------------------------------------------------------------

_CALENDAR_SQL = """
TRY_CAST(regexp_extract(substr(date, 1, 4), '^[0-9]+$') AS INTEGER) AS year,
TRY_CAST(regexp_extract(substr(date, 6, 2), '^[0-9]+$') AS INTEGER) AS month,
TRY_CAST(regexp_extract(substr(date, 9, 2), '^[0-9]+$') AS INTEGER) AS day,
CASE TRY_CAST(regexp_extract(substr(date, 6, 2), '^[0-9]+$') AS INTEGER)
  WHEN 1 THEN 'January' WHEN 2 THEN 'February' WHEN 3 THEN 'March' WHEN 4 THEN 'April'
  WHEN 5 THEN 'May' WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August'
  WHEN 9 THEN 'September' WHEN 10 THEN 'October' WHEN 11 THEN 'November'
  WHEN 12 THEN 'December' ELSE 'Unknown' END AS month_name,
dayname(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS dayofweek,
CAST(weekofyear(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS INTEGER) AS weekofyear
"""


def review_date_parts_view(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the flattened reviews and define the catalog view ``v_review`` with date parts."""
    db = _database(spark, database, "reviews")
    append_table(wh.flatten_reviews(read_raw(spark, source_dir, "jl_review")), f"`{db}`.review_flat")
    spark.sql(f"""CREATE OR REPLACE VIEW `{db}`.v_review AS
        SELECT *, try_cast(regexp_extract(substring(date, 1, 4), r'^[0-9]+\\z', 0) AS INT) AS year,
               try_cast(regexp_extract(substring(date, 6, 2), r'^[0-9]+\\z', 0) AS INT) AS month,
               try_cast(regexp_extract(substring(date, 9, 2), r'^[0-9]+\\z', 0) AS INT) AS day
        FROM `{db}`.review_flat""")
    return spark.table(f"`{db}`.v_review")


REVIEW_DATE_PARTS_VIEW_SQL = """
SELECT review_id, user_id, business_id, stars, text, date, votes.cool AS cool, votes.funny AS funny,
       votes.useful AS useful, TRY_CAST(regexp_extract(substr(date, 1, 4), '^[0-9]+$') AS INTEGER) AS year,
       TRY_CAST(regexp_extract(substr(date, 6, 2), '^[0-9]+$') AS INTEGER) AS month, TRY_CAST(regexp_extract(substr(date, 9, 2), '^[0-9]+$') AS INTEGER) AS day
FROM jl_review
"""


def review_calendar_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewlake.functions.calendar import legacy_calendar_columns
    raw = read_raw(spark, source_dir, "jl_review")
    return raw.select("review_id", "date", *[c.alias(n) for n, c in legacy_calendar_columns("date").items()])


REVIEW_CALENDAR_COMPAT_SQL = """
SELECT review_id, date,
  CASE TRY_CAST(regexp_extract(substr(date, 6, 2), '^[0-9]+$') AS INTEGER)
    WHEN 1 THEN 'January' WHEN 2 THEN 'Febuary' WHEN 3 THEN 'March' WHEN 4 THEN 'April'
    WHEN 5 THEN 'May' WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August'
    WHEN 9 THEN 'September' WHEN 10 THEN 'October' WHEN 11 THEN 'November'
    WHEN 12 THEN 'December' ELSE 'Unknown' END AS month_name,
  dayname(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS dayofweek,
  CAST(weekofyear(CASE WHEN regexp_full_match(substr(date, 1, 4), '[0-9]{4}')
                       THEN TRY_CAST(substr(date, 1, 4) || '-01-01' AS DATE) END) AS INTEGER) AS weekofyear
FROM jl_review
"""

# --- the four imports --------------------------------------------------------------------

def _count_report(spark: SparkSession, db: str, tables: list[str]) -> DataFrame:
    parts = [spark.table(f"`{db}`.`{t}`").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_businesses(spark: SparkSession, input_dir: str, database: str) -> list[str]:
    """Load raw businesses into categories, business_category, business and business_hour.

    A repeated load keeps existing category ids and numbers only new names.
    """
    raw = read_raw(spark, input_dir, "jl_business")
    # Four tables come from one scan; a JSON dump is parsed once and kept, Parquet is re-read by column.
    is_json = dataset_path(spark, input_dir, "jl_business")[1] == "json"
    if is_json:
        raw = raw.persist()
    dim_name = f"`{database}`.categories"
    existing = spark.table(dim_name) if spark.catalog.tableExists(f"{database}.categories") else None
    new_names = wh.number_categories(raw, new_work_dir(spark, "categories"), existing)
    append_table(new_names, dim_name)
    append_table(wh.category_bridge(raw, spark.table(dim_name)), f"`{database}`.business_category")
    append_table(wh.project_businesses(raw), f"`{database}`.business")
    append_table(wh.hours_by_weekday(raw), f"`{database}`.business_hour")
    if is_json:
        raw.unpersist()
    return ["categories", "business_category", "business", "business_hour"]


def load_users(spark: SparkSession, input_dir: str, database: str) -> list[str]:
    """Load raw users into user (votes and compliments flattened) and user_friends."""
    raw = read_raw(spark, input_dir, "jl_user")
    append_table(wh.flatten_users(raw), f"`{database}`.`user`")
    append_table(wh.explode_friends(raw), f"`{database}`.user_friends")
    return ["user", "user_friends"]


def load_reviews(spark: SparkSession, input_dir: str, database: str) -> list[str]:
    """Load raw reviews into the 15-column review table."""
    append_table(wh.warehouse_reviews(read_raw(spark, input_dir, "jl_review")), f"`{database}`.review")
    return ["review"]


def load_tips(spark: SparkSession, input_dir: str, database: str) -> list[str]:
    """Load raw tips into the 11-column tip table."""
    append_table(wh.warehouse_tips(read_raw(spark, input_dir, "jl_tip")), f"`{database}`.tip")
    return ["tip"]


IMPORTERS: dict[str, Callable[[SparkSession, str, str], list[str]]] = {
    "business": load_businesses,
    "user": load_users,
    "review": load_reviews,
    "tip": load_tips,
}


def run_import(spark: SparkSession, kind: str, input_dir: str, database: str) -> DataFrame:
    """Run the import named by ``kind`` (case and surrounding blanks ignored) into ``database``.

    The database lives in the warehouse folder, where later processes find its
    tables again. Returns one row per table written with the number of rows it holds. An
    unknown kind raises before anything is written.
    """
    key = (kind or "").strip().lower()
    if key not in IMPORTERS:
        raise ValueError(f"unknown import kind {kind!r}; expected one of {sorted(IMPORTERS)}")
    open_database(spark, database)
    tables = IMPORTERS[key](spark, input_dir, database)
    return _count_report(spark, database, tables)


def category_sizes(spark: SparkSession, database: str) -> DataFrame:
    """``(id, description, num_businesses)`` of each category in a database that earlier runs may have filled."""
    open_database(spark, database)
    sizes = spark.table(f"`{database}`.business_category").groupBy(F.col("category_id").alias("id")).agg(
        F.count(F.lit(1)).alias("num_businesses"))
    return spark.table(f"`{database}`.categories").join(sizes, "id").select("id", "description", "num_businesses")


def import_businesses(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database, "warehouse")
    load_businesses(spark, source_dir, db)
    return spark.table(f"`{db}`.business")


def import_users(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database, "warehouse")
    load_users(spark, source_dir, db)
    return spark.table(f"`{db}`.`user`")


def import_reviews(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database, "warehouse")
    load_reviews(spark, source_dir, db)
    return spark.table(f"`{db}`.review")


def import_tips(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database, "warehouse")
    load_tips(spark, source_dir, db)
    return spark.table(f"`{db}`.tip")


def run_import_by_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four imports through the single entry point, into one fresh database."""
    from reviewlake.session import new_database as _new_db
    db = _new_db(spark, "imports")
    reports = [run_import(spark, kind, source_dir, db) for kind in (" Business", "USER", "review ", "Tip")]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


IMPORT_BUSINESSES_SQL = """
SELECT business_id, categories, city, full_address, latitude, longitude, name, neighborhoods,
       open, review_count, stars, state FROM jl_business
"""

IMPORT_USERS_SQL = """
SELECT user_id, name, review_count, member_since, votes.useful AS useful, votes.funny AS funny,
       votes.cool AS cool, fans, elite, average_stars,
       compliments.hot AS compliment_hot, compliments.more AS compliment_more,
       compliments.profile AS compliment_profile, compliments.cute AS compliment_cute,
       compliments.list AS compliment_list, compliments.note AS compliment_note,
       compliments.plain AS compliment_plain, compliments.cool AS compliment_cool,
       compliments.funny AS compliment_funny, compliments.writer AS compliment_writer,
       compliments.photos AS compliment_photos
FROM jl_user
"""

IMPORT_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, stars, text, date, votes.cool AS cool, votes.funny AS funny,
       votes.useful AS useful, {_CALENDAR_SQL}
FROM jl_review
"""

IMPORT_TIPS_SQL = f"""
SELECT user_id, business_id, likes, text, date, {_CALENDAR_SQL} FROM jl_tip
"""

RUN_IMPORT_BY_KIND_SQL = """
SELECT * FROM (VALUES
  ('categories', (SELECT count(DISTINCT c) FROM (SELECT unnest(categories) AS c FROM jl_business) WHERE c IS NOT NULL)),
  ('business_category', (SELECT count(c) FROM (SELECT unnest(categories) AS c FROM jl_business))),
  ('business', (SELECT count(*) FROM jl_business)),
  ('business_hour', (SELECT count(*) FROM jl_business)),
  ('user', (SELECT count(*) FROM jl_user)),
  ('user_friends', (SELECT count(f) FROM (SELECT unnest(friends) AS f FROM jl_user))),
  ('review', (SELECT count(*) FROM jl_review)),
  ('tip', (SELECT count(*) FROM jl_tip))
) t(table_name, rows)
"""
