"""Search-document jobs over the relational tables, and the dashboards they feed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import dashboards as dash
from reviewlake.operators import documents as docs
from reviewlake.session import materialize, new_work_dir
from reviewlake.sinks.documents import read_search_bulk, write_search_bulk
from reviewlake.sources.files import read_raw

RELATIONAL_TABLES = ["db_business", "db_category", "db_hours", "db_review", "db_user"]


def _biz_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.business_documents(read_raw(spark, source_dir, "db_business"),
                                   read_raw(spark, source_dir, "db_category"),
                                   read_raw(spark, source_dir, "db_hours"))


def _review_docs(spark: SparkSession, source_dir: str, businesses: DataFrame | None = None) -> DataFrame:
    """Review documents; ``businesses`` are the business documents if they exist already."""
    return docs.review_documents(read_raw(spark, source_dir, "db_review"),
                                 _biz_docs(spark, source_dir) if businesses is None else businesses)


def parse_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.parse_hours(read_raw(spark, source_dir, "db_hours"))


PARSE_HOURS_SQL = """
WITH h AS (SELECT id, business_id, hours, strpos(hours, '|') AS bar,
                  regexp_replace(substr(hours, strpos(hours, '|') + 1), '-$', '') AS rest
           FROM db_hours)
SELECT id, business_id,
       CASE WHEN bar > 0 THEN substr(hours, 1, bar - 1) END AS day,
       CASE WHEN bar > 0 THEN nullif(split_part(rest, '-', 1), '') END AS open,
       CASE WHEN bar > 0 THEN nullif(split_part(rest, '-', 2), '') END AS close
FROM h
"""


def nest_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.nest_categories(read_raw(spark, source_dir, "db_category"))


NEST_CATEGORIES_SQL = """
SELECT business_id, list(category ORDER BY category) AS categories
FROM (SELECT DISTINCT business_id, category FROM db_category WHERE category IS NOT NULL)
GROUP BY business_id
"""


def nest_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.nest_hours(read_raw(spark, source_dir, "db_hours"))


NEST_HOURS_SQL = f"""
SELECT business_id,
       list({{'day': day, 'open': open, 'close': close}}
            ORDER BY day ASC NULLS FIRST, open ASC NULLS FIRST, close ASC NULLS FIRST) AS business_hours
FROM (SELECT DISTINCT business_id, day, open, close FROM ({PARSE_HOURS_SQL}))
GROUP BY business_id
"""


def business_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _biz_docs(spark, source_dir)


BUSINESS_DOCUMENTS_SQL = f"""
SELECT b.id, b.name, b.neighborhood, b.address, b.city, b.state, b.postal_code, b.stars, b.review_count,
       b.is_open, c.categories, h.business_hours,
       CAST(b.latitude AS VARCHAR) || ', ' || CAST(b.longitude AS VARCHAR) AS geo_location
FROM db_business b
LEFT JOIN ({NEST_CATEGORIES_SQL}) c ON b.id = c.business_id
LEFT JOIN ({NEST_HOURS_SQL}) h ON b.id = h.business_id
"""


def review_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _review_docs(spark, source_dir)


REVIEW_DOCUMENTS_SQL = f"""
SELECT r.id, r.user_id, r.stars, CAST(CAST(epoch_ms(r.date) AS DATE) AS VARCHAR) AS review_date, r.text,
       r.useful, r.funny, r.cool, r.business_id, d.name, d.neighborhood, d.address, d.city, d.state,
       d.postal_code, d.geo_location, d.categories, d.stars AS biz_stars
FROM db_review r RIGHT JOIN ({BUSINESS_DOCUMENTS_SQL}) d ON r.business_id = d.id
"""


def user_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.user_documents(read_raw(spark, source_dir, "db_user"))


USER_DOCUMENTS_SQL = """
SELECT id, name, review_count, useful, funny, cool, fans, average_stars, compliment_hot, compliment_more,
       compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain,
       compliment_cool, compliment_funny, compliment_writer, compliment_photos,
       CAST(CAST(epoch_ms(member_since) AS DATE) AS VARCHAR) AS create_date
FROM db_user
"""


def conform_review_documents(spark: SparkSession, source_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The verdict on every review document; whole rejected documents are written to ``rejects_path``."""
    reviews = _review_docs(spark, source_dir)
    _accepted, rejected = docs.split_conformed(reviews)
    rejected.write.mode("errorifexists").parquet(rejects_path or new_work_dir(spark, "rejected_reviews"))
    return docs.review_rejection_reason(reviews).select("id", "name", "accepted", "reason")


CONFORM_REVIEW_DOCUMENTS_SQL = f"""
SELECT id, name, reason IS NULL AS accepted, reason FROM (
  SELECT id, name,
    CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
         WHEN review_date IS NOT NULL AND NOT (regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND TRY_CAST(review_date AS DATE) IS NOT NULL) THEN 'bad_date'
         WHEN geo_location IS NOT NULL AND NOT (
              regexp_full_match(geo_location, '-?[0-9]+(\\.[0-9]+)?, -?[0-9]+(\\.[0-9]+)?')
              AND TRY_CAST(split_part(geo_location, ', ', 1) AS DOUBLE) BETWEEN -90 AND 90
              AND TRY_CAST(split_part(geo_location, ', ', 2) AS DOUBLE) BETWEEN -180 AND 180) THEN 'bad_geo'
    END AS reason
  FROM ({REVIEW_DOCUMENTS_SQL}))
"""

# --- dashboards --------------------------------------------------------------------------


def business_map(spark: SparkSession, source_dir: str, cell_deg: float = 0.5) -> DataFrame:
    return dash.business_map(read_raw(spark, source_dir, "db_business"), cell_deg)


BUSINESS_MAP_SQL = """
SELECT CAST(floor(latitude / 0.5) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.5) AS BIGINT) AS cell_lon,
       count(*) AS businesses, avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM db_business WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""


def top_categories(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return dash.top_categories(_biz_docs(spark, source_dir), k)


TOP_CATEGORIES_SQL = """
WITH bc AS (SELECT DISTINCT c.business_id, c.category FROM db_category c JOIN db_business b ON c.business_id = b.id),
counts AS (SELECT category, count(*) AS businesses FROM bc GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY businesses DESC, category) AS INTEGER) AS rank, category, businesses
FROM counts ORDER BY rank LIMIT 10
"""


def businesses_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return dash.businesses_per_state(_biz_docs(spark, source_dir))


BUSINESSES_PER_STATE_SQL = "SELECT state, count(*) AS businesses FROM db_business GROUP BY state"


def rating_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return dash.rating_over_time(_review_docs(spark, source_dir))


RATING_OVER_TIME_SQL = """
SELECT r.business_id, CAST(date_trunc('month', CAST(epoch_ms(r.date) AS DATE)) AS DATE) AS month,
       count(*) AS reviews, avg(r.stars) AS avg_stars
FROM db_review r JOIN db_business b ON r.business_id = b.id
WHERE r.id IS NOT NULL AND r.stars IS NOT NULL AND r.date IS NOT NULL
GROUP BY 1, 2
"""


def top_rated_businesses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return dash.top_rated_businesses(read_raw(spark, source_dir, "db_business"), k)


TOP_RATED_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, id ASC NULLS LAST)
            AS INTEGER) AS rank, id, name, stars, review_count
FROM db_business ORDER BY rank LIMIT 10
"""


def user_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    return dash.user_signups(docs.user_documents(read_raw(spark, source_dir, "db_user")))


USER_SIGNUPS_SQL = """
SELECT CAST(date_trunc('month', CAST(epoch_ms(member_since) AS DATE)) AS DATE) AS month, count(*) AS signups
FROM db_user WHERE member_since IS NOT NULL GROUP BY 1
"""

# --- staging and indexing ----------------------------------------------------------------


def stage_tables(spark: SparkSession, source_dir: str, staging_root: str,
                 tables: list[str] = RELATIONAL_TABLES) -> dict[str, str]:
    """Copy each relational table, unchanged, into its own Parquet folder, several at a time.

    The copies run as concurrent Spark jobs; reviews are written with Snappy.
    The staging root is itself a dataset folder (``<name>.parquet`` per table).
    """
    def copy(name: str) -> tuple[str, str]:
        out = f"{staging_root.rstrip('/')}/{name}.parquet"
        writer = read_raw(spark, source_dir, name).write.mode("errorifexists")
        if name == "db_review":
            writer = writer.option("compression", "snappy")
        writer.parquet(out)
        return name, out

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(pool.map(copy, tables))


def stage_relational_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the five relational tables and report the row count read back from each folder."""
    staged = stage_tables(spark, source_dir, new_work_dir(spark, "staging"))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGE_RELATIONAL_TABLES_SQL = """
SELECT 'db_business' AS table_name, count(*) AS rows FROM db_business UNION ALL
SELECT 'db_category', count(*) FROM db_category UNION ALL
SELECT 'db_hours', count(*) FROM db_hours UNION ALL
SELECT 'db_review', count(*) FROM db_review UNION ALL
SELECT 'db_user', count(*) FROM db_user
"""


def build_search_index(spark: SparkSession, source_dir: str, target: str,
                       batch: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """Stage the relational tables, build the three document sets and write bulk files.

    Returns (the indexes' content read back from the bulk files, rejected review documents
    read back from ``<target>/rejected_reviews``).
    """
    staged_dir = f"{target.rstrip('/')}/staging"
    stage_tables(spark, source_dir, staged_dir)
    users = docs.user_documents(read_raw(spark, staged_dir, "db_user"))
    # Three document sets hold business documents, so these are built once.
    businesses = materialize(_biz_docs(spark, staged_dir), f"{target.rstrip('/')}/business_documents")
    accepted, rejected = docs.split_conformed(_review_docs(spark, staged_dir, businesses))
    bulk = f"{target.rstrip('/')}/bulk"
    rejects = f"{target.rstrip('/')}/rejected_reviews"
    # The three indexes and the rejects are independent: concurrent jobs write them.
    sets = [(users, "users"), (businesses, "businesses"), (accepted, "reviews")]
    with ThreadPoolExecutor(max_workers=len(sets) + 1) as pool:
        written = [pool.submit(write_search_bulk, docs.cast_to_mapping(found, index), index, bulk, batch=batch)
                   for found, index in sets]
        written.append(pool.submit(rejected.write.mode("errorifexists").parquet, rejects))
        for job in written:
            job.result()
    return read_search_bulk(spark, bulk), spark.read.parquet(rejects)


def index_search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    content, _rejected = build_search_index(spark, source_dir, new_work_dir(spark, "search_index"))
    return content
