"""Review analytics and data-quality jobs over the raw dumps."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import analytics as an
from reviewlake.operators import bursts, ratings, recommendations, triangles
from reviewlake.operators.warehouse import explode_checkins, warehouse_tips
from reviewlake.plans.graph import USER_COMMUNITIES_SQL, communities
from reviewlake.plans.warehouse import EXPLODE_CHECKINS_SQL
from reviewlake.plans.incremental import MERGE_REVIEWS_LATEST_SQL, latest_reviews
from reviewlake.session import new_work_dir
from reviewlake.sources.files import read_raw


def user_review_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.user_review_activity(read_raw(spark, source_dir, "jl_user"), latest_reviews(spark, source_dir))


USER_REVIEW_ACTIVITY_SQL = f"""
WITH r AS ({MERGE_REVIEWS_LATEST_SQL})
SELECT u.user_id, u.review_count AS stated_review_count, count(r.review_id) AS reviews,
       u.average_stars AS stated_average_stars, avg(r.stars) AS avg_stars
FROM jl_user u LEFT JOIN r ON r.user_id = u.user_id
GROUP BY u.user_id, u.review_count, u.average_stars
"""


def elite_users_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.elite_users_per_year(read_raw(spark, source_dir, "jl_user"))


ELITE_USERS_PER_YEAR_SQL = """
SELECT year, count(*) AS users, avg(fans) AS avg_fans
FROM (SELECT DISTINCT user_id, fans, unnest(elite) AS year FROM jl_user) WHERE year IS NOT NULL GROUP BY year
"""


def monthly_review_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.monthly_review_volume(latest_reviews(spark, source_dir))


MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', TRY_CAST(date AS DATE)) AS DATE) AS month, count(*) AS reviews,
       avg(stars) AS avg_stars
FROM ({MERGE_REVIEWS_LATEST_SQL})
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1
"""


def tips_per_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.tips_per_weekday(warehouse_tips(read_raw(spark, source_dir, "jl_tip")))


TIPS_PER_WEEKDAY_SQL = """
SELECT dayname(TRY_CAST(date AS DATE)) AS dayofweek, count(*) AS tips, sum(likes) AS likes FROM jl_tip
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1
"""


def duplicate_review_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.duplicate_review_report(read_raw(spark, source_dir, "jl_review"))


DUPLICATE_REVIEW_REPORT_SQL = """
WITH v AS (SELECT review_id, user_id, business_id, stars, text, date, type, votes.cool AS c, votes.funny AS f,
                  votes.useful AS u, votes IS NULL AS vn, count(*) AS n
           FROM jl_review GROUP BY ALL)
SELECT review_id, sum(n)::BIGINT AS rows, count(*) AS versions FROM v GROUP BY review_id HAVING sum(n) > 1
"""


def weekly_open_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.weekly_open_hours(read_raw(spark, source_dir, "jl_business"))


_DAY_SQL = """
CASE WHEN regexp_full_match(hours."{d}"."open", '([01]?[0-9]|2[0-3]):[0-5][0-9]')
      AND regexp_full_match(hours."{d}"."close", '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 1 ELSE 0 END"""

_MIN_SQL = """
CASE WHEN regexp_full_match(hours."{d}"."open", '([01]?[0-9]|2[0-3]):[0-5][0-9]')
      AND regexp_full_match(hours."{d}"."close", '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN
  (CAST(split_part(hours."{d}"."close", ':', 1) AS INTEGER) * 60 + CAST(split_part(hours."{d}"."close", ':', 2) AS INTEGER))
  - (CAST(split_part(hours."{d}"."open", ':', 1) AS INTEGER) * 60 + CAST(split_part(hours."{d}"."open", ':', 2) AS INTEGER))
  + CASE WHEN (CAST(split_part(hours."{d}"."close", ':', 1) AS INTEGER) * 60 + CAST(split_part(hours."{d}"."close", ':', 2) AS INTEGER))
              > (CAST(split_part(hours."{d}"."open", ':', 1) AS INTEGER) * 60 + CAST(split_part(hours."{d}"."open", ':', 2) AS INTEGER))
         THEN 0 ELSE 1440 END
ELSE 0 END"""

_DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

WEEKLY_OPEN_HOURS_SQL = (
    "SELECT business_id, CAST(" + " + ".join(_DAY_SQL.format(d=d) for d in _DAYS) + " AS INTEGER) AS days_open, "
    "CAST(" + " + ".join(_MIN_SQL.format(d=d) for d in _DAYS) + " AS BIGINT) AS open_minutes "
    "FROM jl_business WHERE hours IS NOT NULL")


def category_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.category_rating_summary(read_raw(spark, source_dir, "jl_business"), latest_reviews(spark, source_dir))


CATEGORY_RATING_SUMMARY_SQL = f"""
WITH r AS ({MERGE_REVIEWS_LATEST_SQL}),
bc AS (SELECT DISTINCT business_id, c AS category FROM (SELECT business_id, unnest(categories) AS c FROM jl_business)
       WHERE c IS NOT NULL)
SELECT bc.category, count(DISTINCT bc.business_id) AS businesses, count(r.review_id) AS reviews,
       avg(r.stars) AS avg_stars
FROM bc LEFT JOIN r ON r.business_id = bc.business_id
GROUP BY bc.category
"""


def review_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.review_reference_check(latest_reviews(spark, source_dir), read_raw(spark, source_dir, "jl_business"),
                                      read_raw(spark, source_dir, "jl_user"))


REVIEW_REFERENCE_CHECK_SQL = f"""
WITH r AS ({MERGE_REVIEWS_LATEST_SQL}),
c AS (SELECT review_id, business_id, user_id,
             business_id IN (SELECT business_id FROM jl_business) AS b_ok,
             user_id IN (SELECT user_id FROM jl_user) AS u_ok FROM r)
SELECT review_id, business_id, user_id,
       CASE WHEN NOT coalesce(b_ok, false) AND NOT coalesce(u_ok, false) THEN 'both'
            WHEN NOT coalesce(b_ok, false) THEN 'business' ELSE 'user' END AS missing
FROM c WHERE NOT coalesce(b_ok, false) OR NOT coalesce(u_ok, false)
"""


def approx_reviewers_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.approx_reviewers_per_business(read_raw(spark, source_dir, "jl_review"))


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.approx_review_length_quantiles(latest_reviews(spark, source_dir),
                                             read_raw(spark, source_dir, "jl_business"))


def community_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    comm = communities(spark, source_dir, new_work_dir(spark, "community_reviews"))
    return an.community_review_summary(comm, latest_reviews(spark, source_dir))


COMMUNITY_REVIEW_SUMMARY_SQL = f"""
WITH c AS ({USER_COMMUNITIES_SQL}), r AS ({MERGE_REVIEWS_LATEST_SQL}),
m AS (SELECT community_id, count(*) AS members FROM c GROUP BY 1),
s AS (SELECT c.community_id, count(*) AS reviews, avg(r.stars) AS avg_stars
      FROM r JOIN c ON r.user_id = c.user_id GROUP BY 1)
SELECT m.community_id, m.members, coalesce(s.reviews, 0) AS reviews, s.avg_stars
FROM m LEFT JOIN s ON m.community_id = s.community_id
"""


def recommend_from_friends(spark: SparkSession, source_dir: str, k: int = 10, min_stars: int = 4) -> DataFrame:
    """The businesses that most of each user's friends liked and the user has not reviewed."""
    return recommendations.recommend_from_friends(
        read_raw(spark, source_dir, "jl_user"), latest_reviews(spark, source_dir),
        read_raw(spark, source_dir, "jl_business"), new_work_dir(spark, "recommend"), k, min_stars)


RECOMMEND_FROM_FRIENDS_SQL = f"""
WITH r AS ({MERGE_REVIEWS_LATEST_SQL}),
f AS (SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM jl_user)
      WHERE user_id <> friend_id AND friend_id IN (SELECT user_id FROM jl_user)),
l AS (SELECT DISTINCT user_id, business_id FROM r
      WHERE stars >= 4 AND business_id IN (SELECT business_id FROM jl_business)),
c AS (SELECT f.user_id, l.business_id, count(*) AS friends FROM f JOIN l ON l.user_id = f.friend_id GROUP BY 1, 2),
n AS (SELECT c.* FROM c ANTI JOIN r ON r.user_id = c.user_id AND r.business_id = c.business_id),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id) AS INTEGER) AS rank FROM n)
SELECT o.user_id, o.rank, o.business_id, b.name, o.friends
FROM o JOIN jl_business b ON b.business_id = o.business_id WHERE o.rank <= 10
"""


def business_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-business activity mart over reviews, tips and check-ins."""
    return an.business_activity_summary(read_raw(spark, source_dir, "jl_business"), latest_reviews(spark, source_dir),
                                        read_raw(spark, source_dir, "jl_tip"),
                                        explode_checkins(read_raw(spark, source_dir, "jl_checkin")))


BUSINESS_ACTIVITY_SUMMARY_SQL = f"""
WITH r AS (SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars
           FROM ({MERGE_REVIEWS_LATEST_SQL}) GROUP BY business_id),
t AS (SELECT business_id, count(*) AS tips, sum(likes) AS tip_likes FROM jl_tip GROUP BY business_id),
c AS (SELECT business_id, sum(checkins) AS checkins FROM ({EXPLODE_CHECKINS_SQL}) GROUP BY business_id)
SELECT b.business_id, b.name, b.city, b.state, coalesce(r.reviews, 0) AS reviews, r.avg_stars,
       coalesce(t.tips, 0) AS tips, CAST(coalesce(t.tip_likes, 0) AS BIGINT) AS tip_likes,
       CAST(coalesce(c.checkins, 0) AS BIGINT) AS checkins
FROM jl_business b LEFT JOIN r ON r.business_id = b.business_id LEFT JOIN t ON t.business_id = b.business_id
LEFT JOIN c ON c.business_id = b.business_id
"""


def friend_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    return triangles.friend_triangles(read_raw(spark, source_dir, "jl_user"), new_work_dir(spark, "triangles"))


FRIEND_TRIANGLES_SQL = """
WITH listed AS (SELECT user_id AS a, unnest(friends) AS b FROM jl_user),
known AS (SELECT a, b FROM listed WHERE a <> b AND b IN (SELECT user_id FROM jl_user)),
pairs AS (SELECT a, b FROM known UNION SELECT b, a FROM known),
friends AS (SELECT a, count(*) AS friends FROM pairs GROUP BY a),
found AS (SELECT x.a, count(*) AS triangles FROM pairs x JOIN pairs y ON x.a = y.a AND x.b < y.b
          JOIN pairs z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT u.user_id, coalesce(f.friends, 0) AS friends, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN f.friends > 1 THEN coalesce(t.triangles, 0) / (f.friends * (f.friends - 1) / 2) END AS clustering
FROM jl_user u LEFT JOIN friends f ON f.a = u.user_id LEFT JOIN found t ON t.a = u.user_id
"""


def review_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    return bursts.review_bursts(read_raw(spark, source_dir, "db_review"), new_work_dir(spark, "bursts"))


REVIEW_BURSTS_SQL = """
WITH ordered AS (SELECT *, date - lag(date) OVER (PARTITION BY business_id ORDER BY date) AS pause
                 FROM db_review WHERE date IS NOT NULL),
runs AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 2592000000)
                   OVER (PARTITION BY business_id ORDER BY date) AS run FROM ordered)
SELECT business_id, min(date) AS first_date, max(date) AS last_date, count(*) AS reviews,
       count(DISTINCT user_id) AS users, avg(stars) AS avg_stars
FROM runs GROUP BY business_id, run HAVING count(*) >= 3
"""


def similar_businesses(spark: SparkSession, source_dir: str, k: int = 10, min_common: int = 2) -> DataFrame:
    """For each business, those that share most of its reviewers."""
    return recommendations.similar_businesses(read_raw(spark, source_dir, "jl_business"), latest_reviews(spark, source_dir),
                                              new_work_dir(spark, "similar"), k, min_common)


SIMILAR_BUSINESSES_SQL = f"""
WITH r AS (SELECT DISTINCT business_id, user_id FROM ({MERGE_REVIEWS_LATEST_SQL})
           WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM jl_business)),
n AS (SELECT business_id, count(*) AS n FROM r GROUP BY 1),
c AS (SELECT x.business_id, y.business_id AS similar_id, count(*) AS common
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.business_id <> y.business_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT c.*, c.common / (a.n + b.n - c.common) AS similarity
      FROM c JOIN n a ON a.business_id = c.business_id JOIN n b ON b.business_id = c.similar_id)
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, common, similarity FROM s
WINDOW w AS (PARTITION BY business_id ORDER BY similarity DESC, similar_id) QUALIFY row_number() OVER w <= 10
"""


def predict_ratings(spark: SparkSession, source_dir: str, split: datetime.date = datetime.date(2016, 1, 1)) -> DataFrame:
    """Stars of reviews from ``split`` on, estimated from those before it."""
    return ratings.predict_ratings(latest_reviews(spark, source_dir), split)
