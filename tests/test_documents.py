import json

import pytest

from reviewlake.plans import documents as D
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (D.parse_hours, D.PARSE_HOURS_SQL),
    (D.nest_categories, D.NEST_CATEGORIES_SQL),
    (D.nest_hours, D.NEST_HOURS_SQL),
    (D.business_documents, D.BUSINESS_DOCUMENTS_SQL),
    (D.review_documents, D.REVIEW_DOCUMENTS_SQL),
    (D.user_documents, D.USER_DOCUMENTS_SQL),
    (D.conform_review_documents, D.CONFORM_REVIEW_DOCUMENTS_SQL),
    (D.business_map, D.BUSINESS_MAP_SQL),
    (D.top_categories, D.TOP_CATEGORIES_SQL),
    (D.businesses_per_state, D.BUSINESSES_PER_STATE_SQL),
    (D.rating_over_time, D.RATING_OVER_TIME_SQL),
    (D.top_rated_businesses, D.TOP_RATED_BUSINESSES_SQL),
    (D.user_signups, D.USER_SIGNUPS_SQL),
    (D.stage_relational_tables, D.STAGE_RELATIONAL_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    assert_same(job(spark, dataset), dataset, sql)


def _strip_nulls(v):
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    return v


def test_index_content_equals_documents(spark, dataset):
    got = {(r.index_name, r.doc_id): json.loads(r.doc) for r in D.index_search_documents(spark, dataset).collect()}
    expected = {}
    for index, sql, key in [("users", D.USER_DOCUMENTS_SQL, "id"), ("businesses", D.BUSINESS_DOCUMENTS_SQL, "id"),
                            ("reviews", D.REVIEW_DOCUMENTS_SQL, "id")]:
        names, rows = duckdb_rows(dataset, sql)
        for r in rows:
            doc = dict(zip(names, r))
            if doc[key] is None:
                continue
            expected[(index, doc[key])] = _strip_nulls(json.loads(json.dumps(doc, default=str)))
    assert set(got) == set(expected)
    for k, doc in got.items():
        exp = expected[k]
        assert set(doc) == set(exp), k
        for f, v in doc.items():
            if isinstance(v, float):
                assert v == pytest.approx(exp[f]), (k, f)
            else:
                assert v == exp[f], (k, f)


def test_geo_text_plain_notation(spark):
    from pyspark.sql import functions as F
    from reviewlake.functions.geo import plain_double_text
    vals = [0.0005, -0.00012, 1.0e7, 123456789.5, -115.0, 36.1699412, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_double_text(F.col("x"))).collect()]
    assert got == ["0.0005", "-0.00012", "10000000.0", "123456789.5", "-115.0", "36.1699412", "0.0"]


def test_epoch_dates_ignore_session_time_zone(spark, dataset):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(map(tuple, D.user_documents(spark, dataset).select("id", "create_date").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def _small_tables(spark, folder):
    """Made-up tables: a reviewed business, one without reviews and one with a latitude out of range; reviews of each kind."""
    business = ("id string, name string, neighborhood string, address string, city string, state string, postal_code string, "
                "latitude double, longitude double, stars double, review_count int, is_open boolean")
    tables = {
        "db_business": ([("b1", "A", "", "", "C", "S", None, 1.0, 2.0, 4.5, 2, True),
                         ("b2", "B", "", "", None, "S", "1", None, None, 3.0, 0, False),
                         ("b3", "D", "", "", "C", "S", "1", 95.0, 2.0, 2.0, 1, True)], business),
        "db_category": ([(1, "b1", "Food"), (2, "b1", "Bars")], "id long, business_id string, category string"),
        "db_hours": ([(1, "b1", "Monday|8:00-17:00")], "id long, business_id string, hours string"),
        "db_review": ([("r1", "b1", "u1", 5, 0, "good", 0, 0, 0),
                       ("r2", "b1", "u1", None, None, None, 1, 0, 0), ("r2", "b1", "u1", None, None, None, 1, 0, 0),
                       ("", "b1", "u1", 3, 0, "no id", 0, 0, 0), ("r3", "b3", "u1", 3, 0, "far", 0, 0, 0),
                       ("r4", "none", "u1", 3, 0, "lost", 0, 0, 0)],
                      "id string, business_id string, user_id string, stars long, date long, text string, useful long, "
                      "funny long, cool long"),
        "db_user": ([("u1", "U", 0)], "id string, name string, member_since long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_search_index_builds_business_documents_once(spark, tmp_path, monkeypatch):
    built, build = [], D.docs.business_documents
    monkeypatch.setattr(D.docs, "business_documents", lambda *tables: built.append(1) or build(*tables))
    content, rejected = D.build_search_index(spark, _small_tables(spark, tmp_path / "in"), str(tmp_path / "out"))
    assert len(built) == 1
    assert sorted((r.index_name, r.doc_id) for r in content.collect()) == [
        ("businesses", "b1"), ("businesses", "b2"), ("businesses", "b3"), ("reviews", "r1"), ("reviews", "r2"), ("users", "u1")]
    assert sorted((r.id or "", r.name, r.reason) for r in rejected.collect()) == [
        ("", "A", "missing_id"), ("", "B", "missing_id"), ("r3", "D", "bad_geo")]
