from reviewlake.operators.warehouse import flatten_users, project_businesses
from reviewlake.sinks.jdbc import flatten_for_jdbc
from reviewlake.sources.files import read_raw
from tests.oracle import assert_same


def test_users_for_export(spark, dataset):
    out = flatten_for_jdbc(flatten_users(read_raw(spark, dataset, "jl_user")))
    sql = """SELECT user_id, name, review_count, member_since, votes.useful AS useful, votes.funny AS funny,
       votes.cool AS cool, fans, CASE WHEN elite IS NULL THEN NULL ELSE '[' || array_to_string(elite, ',') || ']' END AS elite,
       average_stars, compliments.hot, compliments.more, compliments.profile, compliments.cute, compliments.list,
       compliments.note, compliments.plain, compliments.cool, compliments.funny, compliments.writer, compliments.photos
       FROM jl_user"""
    assert_same(out, dataset, sql, columns_match=False)


def test_businesses_for_export(spark, dataset):
    import json
    rows = flatten_for_jdbc(project_businesses(read_raw(spark, dataset, "jl_business"))).collect()
    raw = {r.business_id: r for r in read_raw(spark, dataset, "jl_business").collect()}
    for r in rows:
        src = raw[r.business_id]
        for col in ("categories", "neighborhoods"):
            value = getattr(r, col)
            assert (value is None) == (getattr(src, col) is None)
            if value is not None:
                assert json.loads(value) == list(getattr(src, col))
