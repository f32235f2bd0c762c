import pytest

from reviewlake.plans import warehouse as W
from tests.oracle import assert_same

CASES = [
    (W.category_dimension, W.CATEGORY_DIMENSION_SQL),
    (W.category_bridge, W.CATEGORY_BRIDGE_SQL),
    (W.businesses_per_category, W.BUSINESSES_PER_CATEGORY_SQL),
    (W.businesses_per_city, W.BUSINESSES_PER_CITY_SQL),
    (W.hours_by_weekday, W.HOURS_BY_WEEKDAY_SQL),
    (W.hours_flat_view, W.HOURS_FLAT_VIEW_SQL),
    (W.explode_friends, W.EXPLODE_FRIENDS_SQL),
    (W.friend_counts, W.FRIEND_COUNTS_SQL),
    (W.fans_and_friends, W.FANS_AND_FRIENDS_SQL),
    (W.explode_checkins, W.EXPLODE_CHECKINS_SQL),
    (W.checkin_heatmap, W.CHECKIN_HEATMAP_SQL),
    (W.checkin_peak_hours, W.CHECKIN_PEAK_HOURS_SQL),
    (W.review_date_parts_view, W.REVIEW_DATE_PARTS_VIEW_SQL),
    (W.review_calendar_compat, W.REVIEW_CALENDAR_COMPAT_SQL),
    (W.import_businesses, W.IMPORT_BUSINESSES_SQL),
    (W.import_users, W.IMPORT_USERS_SQL),
    (W.import_reviews, W.IMPORT_REVIEWS_SQL),
    (W.import_tips, W.IMPORT_TIPS_SQL),
    (W.run_import_by_kind, W.RUN_IMPORT_BY_KIND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    assert_same(job(spark, dataset), dataset, sql)


def test_repeated_business_load_keeps_category_ids(spark, dataset):
    from reviewlake.session import new_database
    db = new_database(spark, "reload")
    W.load_businesses(spark, dataset, db)
    first = {r.description: r.id for r in spark.table(f"{db}.categories").collect()}
    W.load_businesses(spark, dataset, db)
    second = {r.description: r.id for r in spark.table(f"{db}.categories").collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1, len(first) + 1))


def test_unknown_kind_raises_and_writes_nothing(spark, dataset):
    from reviewlake.session import new_database
    db = new_database(spark, "unknown")
    with pytest.raises(ValueError):
        W.run_import(spark, "checkins", dataset, db)
    assert spark.catalog.listTables(db) == []


def test_user_import_keeps_votes_apart(spark):
    from reviewlake.operators.warehouse import flatten_users
    from reviewlake import schemas
    rows = [("u1", "n", 1, 4.0, "2010-01", 3, "user", [], [2010],
             (1, 2, 3), (10, None, 20, 30, None, None, None, None, None, None, None))]
    raw = spark.createDataFrame(rows, schemas.RAW_USER)
    out = flatten_users(raw).first()
    assert (out.useful, out.funny, out.cool) == (3, 2, 1)
    assert (out.compliment_cool, out.compliment_funny, out.compliment_hot) == (10, 20, 30)
    assert out.compliment_cute is None


def test_compat_calendar_matches_legacy_columns(spark, dataset):
    from reviewlake.operators.warehouse import warehouse_reviews
    from reviewlake.sources.files import read_raw
    raw = read_raw(spark, dataset, "jl_review")
    compat = warehouse_reviews(raw, compat=True).select("review_id", "date", "month_name", "dayofweek", "weekofyear")
    legacy = W.review_calendar_compat(spark, dataset)
    assert sorted(map(tuple, compat.collect()), key=repr) == sorted(map(tuple, legacy.collect()), key=repr)


def test_command_line_import(spark, dataset, capsys):
    from reviewlake.__main__ import main
    from reviewlake.session import new_database
    db = new_database(spark, "cli")
    assert main(["import", "Tip", dataset, db]) == 0
    out = capsys.readouterr().out.strip().split("\n")
    assert out == [f"tip\t{spark.table(f'{db}.tip').count()}"]
