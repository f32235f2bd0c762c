import pytest

from reviewlake.plans import graph as G
from reviewlake.plans import landing as L
from tests.oracle import assert_same

CASES = [
    (L.land_business_typed, L.LAND_BUSINESS_TYPED_SQL),
    (L.land_raw_reviews, L.LAND_RAW_REVIEWS_SQL),
    (L.land_raw_tips, L.LAND_RAW_TIPS_SQL),
    (L.land_raw_users, L.LAND_RAW_USERS_SQL),
    (G.export_friend_graph, G.EXPORT_FRIEND_GRAPH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    assert_same(job(spark, dataset), dataset, sql)


def test_landing_view_matches_dataframe_transform(spark, dataset):
    from reviewlake.operators.landing import land_reviews, land_users
    from reviewlake.sources.files import read_raw
    for view, op, entity in [(L.land_raw_reviews, land_reviews, "jl_review"), (L.land_raw_users, land_users, "jl_user")]:
        a = sorted(map(repr, view(spark, dataset).collect()))
        b = sorted(map(repr, op(read_raw(spark, dataset, entity)).collect()))
        assert a == b


def test_delimited_round_trip_keeps_nulls_and_empties(spark, tmp_path):
    from reviewlake import schemas
    from reviewlake.operators.landing import split_delimited_safe, to_delimited_lines
    from reviewlake.sources.files import scan_delimited
    # Made-up photo rows for the test, including an empty caption, a NULL one and unsafe text.
    rows = [("p1", "b1", "", "food"), ("p2", "b1", None, "menu"), ("p3", "b2", "a\tb", None),
            ("p4", "b2", "bad\x01sep", "food"), ("p5", "b3", "two\nlines", "inside")]
    df = spark.createDataFrame(rows, schemas.RAW_PHOTO)
    safe, rejects = split_delimited_safe(df, ["photo_id", "business_id", "caption", "label"])
    to_delimited_lines(safe).write.text(str(tmp_path / "t"))
    back = sorted(tuple(r) for r in scan_delimited(spark, str(tmp_path / "t"), schemas.RAW_PHOTO).collect())
    assert back == sorted(rows[:3], key=lambda r: r[0])
    assert sorted(r.photo_id for r in rejects.collect()) == ["p4", "p5"]


def test_typed_fields_from_untyped_json_lines(spark, dataset, tmp_path):
    from pyspark.sql import functions as F
    from reviewlake.operators.landing import extract_typed_fields, land_business
    from reviewlake.sources.files import read_raw, scan_json_dynamic
    raw = read_raw(spark, dataset, "jl_business")
    raw.drop("attributes").write.json(str(tmp_path / "business"))
    trees = scan_json_dynamic(spark, str(tmp_path / "business"))
    got = sorted(map(repr, extract_typed_fields(trees).collect()))
    exp = sorted(map(repr, land_business(raw).collect()))
    assert got == exp


def test_conform_to_mapping_reasons(spark):
    from reviewlake.operators.documents import conform_to_mapping
    # Made-up user documents: a good one, an empty id, an impossible date.
    docs = spark.createDataFrame([("u1", "2015-03-01"), ("", "2015-03-01"), ("u3", "2015-02-30")],
                                 "id string, create_date string")
    got = {r.id: (r.accepted, r.reason) for r in conform_to_mapping(docs, "users").collect()}
    assert got == {"u1": (True, None), "": (False, "missing_id"), "u3": (False, "bad_date")}
