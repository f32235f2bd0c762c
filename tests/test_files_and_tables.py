"""File-level behaviour of compaction, archives, partition merges and snapshot reloads."""

import os

import pytest
from reviewlake.plans import incremental as inc
from reviewlake.session import new_database


def _landing(tmp_path, n=40):
    root = tmp_path / "landing"
    for i in range(n):
        d = root / f"day{i % 4}"
        d.mkdir(parents=True, exist_ok=True)
        # Made-up vehicle position lines for the test.
        (d / f"v{i}.csv").write_bytes(f"veh{i},2024-01-0{i % 9 + 1} 10:00:00,1,2\r\nveh{i},x\n".encode())
    (root / "day0" / "_partial.csv").write_bytes(b"hidden,1\n")
    (root / "day1" / "blob.bin").write_bytes(b"\xff\xfe\x00bad")
    (root / "day2" / "empty.csv").write_bytes(b"")
    return root


def _review(rid, date, stars):
    return (rid, "u1", "b1", stars, "t", date, 0, 0, 0)


def test_partition_merge_rewrites_only_touched_partitions(spark, tmp_path):
    cols = "review_id string, user_id string, business_id string, stars bigint, text string, date string, " \
           "cool bigint, funny bigint, useful bigint"
    db = new_database(spark, "merge")
    table = f"`{db}`.review"
    base = spark.createDataFrame([_review("r1", "2014-01-05", 3), _review("r2", "2014-02-05", 4),
                                  _review("r3", "2014-03-05", 2)], cols)
    inc.create_partitioned_reviews(base, table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()[1]
    local = location.replace("file:", "")
    untouched = os.path.join(local, "year=2014", "month=1")
    before = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    # r2 gets a later version in a new month, r3 a changed version in its own month.
    delta = spark.createDataFrame([_review("r2", "2015-06-01", 5), _review("r3", "2014-03-05", 5)], cols)
    out = {r.review_id: (r.year, r.month, r.stars) for r in inc.merge_review_partitions(spark, delta, table).collect()}
    assert out == {"r1": (2014, 1, 3), "r2": (2015, 6, 5), "r3": (2014, 3, 5)}
    after = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    assert before == after
    assert not os.path.exists(os.path.join(local, "year=2014", "month=2")) or \
        not [f for f in os.listdir(os.path.join(local, "year=2014", "month=2")) if f.endswith(".parquet")]


def test_snapshot_reload_widens_schema_and_keeps_location(spark):
    db = new_database(spark, "snap")
    table = f"`{db}`.business"
    old = spark.createDataFrame([("b1", 0.0)], "business_id string, stars double")
    old.write.format("parquet").saveAsTable(table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()[1]
    new = spark.createDataFrame([("b1", 4.5, ["n"]), ("b2", 3.0, None)],
                                "business_id string, stars double, neighborhoods array<string>")
    out = inc.reload_business_snapshot(spark, new, table)
    assert out.columns == ["business_id", "stars", "neighborhoods"]
    assert sorted(map(tuple, out.collect())) == [("b1", 4.5, ["n"]), ("b2", 3.0, None)]
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()[1] == location


def test_publish_external_table_and_scan(spark, tmp_path):
    import uuid
    from reviewlake.sinks.tables import publish_external_table, write_parquet
    from reviewlake.sources.files import scan_parquet, scan_table
    df = spark.createDataFrame([(i, f"c{i % 3}") for i in range(30)], "id int, city string")
    db = f"ext_{uuid.uuid4().hex[:8]}"
    publish_external_table(df, db, "business", str(tmp_path / "business"))
    assert sorted(map(tuple, scan_table(spark, "business", db).collect())) == sorted(map(tuple, df.collect()))
    write_parquet(df, str(tmp_path / "two"), files=2)
    assert len([f for f in os.listdir(tmp_path / "two") if f.endswith(".parquet")]) == 2
    assert scan_parquet(spark, str(tmp_path / "two")).count() == 30


def test_delimited_text_tells_null_from_its_sign(spark, tmp_path):
    from reviewlake.operators.landing import to_delimited_lines
    from reviewlake.sources.files import scan_delimited
    rows = [("a", None), ("b", "\\N"), ("c", ""), ("d", "back\\slash\\\\"), (None, "N")]
    df = spark.createDataFrame(rows, "k string, v string")
    to_delimited_lines(df).write.text(str(tmp_path / "t"))
    assert sorted(map(str, scan_delimited(spark, str(tmp_path / "t"), df.schema).collect())) == sorted(map(str, df.collect()))


def test_exported_keys_keep_their_blanks(spark, tmp_path):
    from reviewlake.sinks.graph import export_graph
    from reviewlake.sources.graph import load_graph
    keys = ["a", " a", "a ", 'q"\\,']
    nodes = spark.createDataFrame([("User", k) for k in keys], "label string, key string")
    rels = spark.createDataFrame([("FRIEND", "User", k, "User", "a") for k in keys],
                                 "type string, src_label string, src_key string, dst_label string, dst_key string")
    export_graph(nodes, rels, str(tmp_path / "g"))
    loaded = load_graph(spark, str(tmp_path / "g"), "User", ["FRIEND"], "User")
    assert sorted(r.src_key for r in loaded.collect()) == sorted(keys)
