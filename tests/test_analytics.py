import math
from collections import defaultdict

import pytest

from reviewlake.plans import analytics as AN
from reviewlake.plans import incremental as INC
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (INC.merge_reviews_latest, INC.MERGE_REVIEWS_LATEST_SQL),
    (AN.user_review_activity, AN.USER_REVIEW_ACTIVITY_SQL),
    (AN.elite_users_per_year, AN.ELITE_USERS_PER_YEAR_SQL),
    (AN.monthly_review_volume, AN.MONTHLY_REVIEW_VOLUME_SQL),
    (AN.tips_per_weekday, AN.TIPS_PER_WEEKDAY_SQL),
    (AN.duplicate_review_report, AN.DUPLICATE_REVIEW_REPORT_SQL),
    (AN.weekly_open_hours, AN.WEEKLY_OPEN_HOURS_SQL),
    (AN.category_rating_summary, AN.CATEGORY_RATING_SUMMARY_SQL),
    (AN.review_reference_check, AN.REVIEW_REFERENCE_CHECK_SQL),
    (AN.business_activity_summary, AN.BUSINESS_ACTIVITY_SUMMARY_SQL),
    (AN.recommend_from_friends, AN.RECOMMEND_FROM_FRIENDS_SQL),
    (AN.friend_triangles, AN.FRIEND_TRIANGLES_SQL),
    (AN.review_bursts, AN.REVIEW_BURSTS_SQL),
    (AN.similar_businesses, AN.SIMILAR_BUSINESSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    assert_same(job(spark, dataset), dataset, sql)


def test_merge_is_idempotent(spark, dataset):
    from reviewlake.operators.warehouse import flatten_reviews
    from reviewlake.sources.files import read_raw
    latest = INC.latest_reviews(spark, dataset)
    subset = flatten_reviews(read_raw(spark, dataset, "jl_review")).sample(0.5, seed=3)
    again = INC.inc.latest_reviews(latest.unionByName(subset))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest.collect()))


def test_approx_reviewers_within_bounds(spark, dataset):
    got = {r.business_id: (r.reviews, r.approx_reviewers)
           for r in AN.approx_reviewers_per_business(spark, dataset).collect()}
    names, rows = duckdb_rows(dataset, """SELECT business_id, count(*), count(DISTINCT user_id) FROM jl_review
                                           WHERE business_id IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    ok = 0
    for bid, n, c in rows:
        reviews, approx = got[bid]
        assert reviews == n
        assert 0 <= approx <= 2 * c + 2
        ok += abs(approx - c) <= 0.1 * c + 1
    assert ok >= 0.95 * len(rows)


def test_length_quantiles_within_rank_bounds(spark, dataset):
    got = {r.state: r for r in AN.approx_review_length_quantiles(spark, dataset).collect()}
    names, rows = duckdb_rows(dataset, f"""
        WITH r AS ({INC.MERGE_REVIEWS_LATEST_SQL})
        SELECT b.state, length(r.text) FROM r JOIN jl_business b ON r.business_id = b.business_id
        WHERE r.text IS NOT NULL AND b.state IS NOT NULL""")
    by_state = defaultdict(list)
    for s, n in rows:
        by_state[s].append(n)
    assert set(got) == set(by_state)
    for s, lens in by_state.items():
        lens.sort()
        n = len(lens)
        assert got[s].reviews == n
        for q, v in [(0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lens) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (s, q, v)


def test_sample_users(spark, dataset):
    a = {r.user_id for r in INC.sample_users(spark, dataset, seed=7).collect()}
    from reviewlake.sources.files import read_raw
    from reviewlake.operators.incremental import sample_by_key
    users = read_raw(spark, dataset, "jl_user").select("user_id", "name").repartition(3)
    b = {r.user_id for r in sample_by_key(users, 0.1, 7, ["user_id"]).collect()}
    assert a == b
    n = users.count()
    assert 0.1 * n - 5 * math.sqrt(0.09 * n) - 1 <= len(a) <= 0.1 * n + 5 * math.sqrt(0.09 * n) + 1


def test_community_review_summary(spark, dataset):
    sql = AN.COMMUNITY_REVIEW_SUMMARY_SQL
    assert_same(AN.community_review_summary(spark, dataset), dataset, sql)


def test_bursts_of_a_busy_business_span_tasks(spark, tmp_path):
    import random
    from reviewlake.operators.bursts import review_bursts
    r = random.Random(9)
    rows = [(r.choice("aaaab"), r.choice([None, *range(0, 4000, 3)]), r.choice("uvwxyz"), r.choice([None, 1, 2, 5])) for _ in range(900)]
    want, runs = {}, {}
    for business, date, user, stars in sorted((x for x in rows if x[1] is not None), key=lambda x: x[:2]):
        first, last = runs.get(business, (None, None))
        runs[business] = first, last = (date if last is None or date - last > 12 else first), date
        want.setdefault((business, first), []).append((date, user, stars))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that small ranges are not merged
    try:
        table = spark.createDataFrame(rows, "business_id string, date long, user_id string, stars long").repartition(5)
        got = {(b.business_id, b.first_date): b for b in review_bursts(table, str(tmp_path), 12, 3).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = {k: x for k, x in want.items() if len(x) >= 3}
    assert got.keys() == want.keys() and len(want) > 20
    for key, run in want.items():
        stars = [s for _, _, s in run if s is not None]
        b = got[key]
        assert (b.last_date, b.reviews, b.users) == (run[-1][0], len(run), len({u for _, u, _ in run}))
        assert b.avg_stars is None if not stars else math.isclose(b.avg_stars, sum(stars) / len(stars))


def test_triangles_of_a_small_graph(spark, tmp_path):
    from reviewlake.operators.triangles import friend_triangles
    rows = [("a", ["b", "c", "b", None, "a", "nobody"]), ("b", ["c"]), ("c", None), ("d", ["a"]), ("e", [])]
    got = friend_triangles(spark.createDataFrame(rows, "user_id string, friends array<string>"), str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=lambda x: x[0]) == [
        ("a", 3, 1, 1 / 3), ("b", 2, 1, 1.0), ("c", 2, 1, 1.0), ("d", 1, 0, None), ("e", 0, 0, None)]


def test_similar_businesses_of_active_users_are_paired_in_blocks(spark, dataset, monkeypatch):
    from reviewlake.operators import recommendations
    monkeypatch.setattr(recommendations, "BLOCK", 2)
    assert_same(AN.similar_businesses(spark, dataset), dataset, AN.SIMILAR_BUSINESSES_SQL)


def test_one_active_user_makes_no_pairs_of_similar_businesses(spark, tmp_path, monkeypatch):
    from reviewlake.operators import recommendations
    monkeypatch.setattr(recommendations, "BLOCK", 10)
    rows = [("busy", f"b{i:02}") for i in range(40)] + [(u, b) for u in ("u", "v") for b in ("b00", "b01")] + [
        ("w", "b02"), ("w", "b03"), ("x", "b04"), ("x", "z"), ("y", "z")]
    reviews = spark.createDataFrame([*rows, *((f"only{i}", f"b{i:02}") for i in range(40))], "user_id string, business_id string")
    got = recommendations.similar_businesses(reviews.select("business_id").distinct(), reviews, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("b00", 1, "b01", 3, 3 / 5), ("b01", 1, "b00", 3, 3 / 5),
                                       ("b02", 1, "b03", 2, 2 / 4), ("b03", 1, "b02", 2, 2 / 4)]
    assert spark.read.parquet(f"{tmp_path}/pairs").count() == 3


@pytest.mark.parametrize("many", [0, 1, 3])
def test_friends_who_like_many_businesses_are_counted_with_the_others(spark, dataset, monkeypatch, many):
    from reviewlake.operators import recommendations
    monkeypatch.setattr(recommendations, "MANY", many)
    assert_same(AN.recommend_from_friends(spark, dataset), dataset, AN.RECOMMEND_FROM_FRIENDS_SQL)


def test_ratings_are_learned_from_earlier_reviews_only(spark):
    import datetime
    import random
    from reviewlake.operators.ratings import predict_ratings
    r = random.Random(2)
    kind = {f"u{i}": r.uniform(-1, 1) for i in range(30)} | {f"b{i}": r.uniform(-1.5, 1.5) for i in range(30)}
    rows = []
    for i in range(3000):
        user, business = f"u{r.randrange(30)}", f"b{r.randrange(30)}"
        stars = min(5, max(1, round(3 + kind[user] + kind[business] + r.gauss(0, 0.5))))
        rows.append((f"r{i}", user, business, stars, r.choice(["2015-03-04", "2016-01-01"])))
    rows += [("x", "new", "new", 1, "2017-01-01"), ("y", None, None, 5, "2017-01-01"), ("z", "u1", "b1", None, "2017-01-01"),
             ("bad", "u1", "b1", 3, "2017-02-30")]

    def predicted(rows):
        table = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars long, date string")
        return {p.review_id: p for p in predict_ratings(table, datetime.date(2016, 1, 1)).collect()}

    got = predicted(rows)
    later = {x[0]: x for x in rows if x[4] >= "2016" and x[0] not in ("z", "bad")}
    assert got.keys() == later.keys() and all(tuple(got[k])[:4] == x[:4] for k, x in later.items())
    early = [x[3] for x in rows if x[4] < "2016"]
    mean = sum(early) / len(early)
    assert got["x"].predicted == pytest.approx(mean) and got["y"].predicted == pytest.approx(mean)
    error = sum((p.predicted - p.stars) ** 2 for p in got.values())
    assert error < 0.4 * sum((mean - p.stars) ** 2 for p in got.values())
    assert all(1 <= p.predicted <= 5 for p in got.values())
    changed = predicted([(*x[:3], 5 if x[4] >= "2016" and x[3] else x[3], x[4]) for x in rows])
    assert all(changed[k].predicted == pytest.approx(p.predicted) for k, p in got.items())


def test_ratings_of_the_tables(spark, dataset):
    got = AN.predict_ratings(spark, dataset).collect()
    assert got and all(1 <= p.predicted <= 5 for p in got)
