"""Business versions over snapshots, and users erased from the warehouse."""

from datetime import date

from reviewlake.operators.history import first_history, next_history
from reviewlake.plans import incremental
from reviewlake.session import new_database
from reviewlake.sinks.tables import save_managed_table, table_location
from tests.oracle import assert_same

D1, D2, D3 = date(2020, 1, 1), date(2020, 2, 1), date(2020, 3, 1)


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, tags array<string>")


def _rows(history):
    return sorted(map(str, (tuple(r) for r in history.collect())))


def test_versions_over_three_snapshots(spark):
    history = first_history(_snapshot(spark, [("a", "x", None), ("b", "x", ["1", "2"]), ("c", None, [])]), D1)
    second = _snapshot(spark, [("a", "x", None), ("b", "x", ["2", "1"]), ("d", "new", None)])
    history = next_history(history, second, "id", D2)
    want = [("a", "x", None, D1, None), ("b", "x", ["1", "2"], D1, D2), ("b", "x", ["2", "1"], D2, None), ("c", None, [], D1, D2),
            ("d", "new", None, D2, None)]
    assert _rows(history) == sorted(map(str, want))
    assert _rows(next_history(history, second, "id", D2)) == sorted(map(str, want))  # delivered again
    back = next_history(history, _snapshot(spark, [("c", None, [])]), "id", D3)
    assert _rows(back.filter("id = 'c'")) == sorted(map(str, [("c", None, [], D1, D2), ("c", None, [], D3, None)]))
    assert back.filter("valid_to is null").count() == 1


def test_erasure_matches_sql(spark, dataset):
    assert_same(incremental.erase_inactive_users(spark, dataset), dataset, incremental.ERASE_INACTIVE_USERS_SQL)


def test_no_file_holds_an_erased_id(spark):
    database = new_database(spark, "erasure")
    columns = {"user": ["user_id"], "user_friends": ["user_id", "friend_id"], "review": ["user_id"], "tip": ["user_id"]}
    for name, names in columns.items():
        rows = [tuple(x[:len(names)]) for x in (("gone", "b"), ("b", "gone"), ("b", "b"), ("b", "b"), ("Gone", "b"))]
        save_managed_table(spark.createDataFrame(rows, names), f"`{database}`.`{name}`")
    ids = spark.createDataFrame([("gone",), ("gone",), ("nobody",)], "user_id string")
    report = {r.table_name: (r.erased, r.kept) for r in incremental.erase_users(spark, ids, database).collect()}
    assert report == {"user": (1, 4), "user_friends": (2, 3), "review": (1, 4), "tip": (1, 4)}
    for name, names in columns.items():
        files = spark.read.option("recursiveFileLookup", True).parquet(table_location(spark, f"`{database}`.`{name}`"))
        assert all("gone" not in tuple(r) for r in files.select(*names).collect())
    assert all(r.erased == 0 for r in incremental.erase_users(spark, ids, database).collect())
