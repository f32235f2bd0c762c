"""The jobs read JSON-lines dumps as well as Parquet copies of them."""

from pyspark.sql import functions as F

from reviewlake.plans import warehouse as W
from reviewlake.session import new_database
from reviewlake.sources.files import read_raw


def test_business_import_from_json_lines(spark, dataset, tmp_path):
    raw = read_raw(spark, dataset, "jl_business")
    json_dir = tmp_path / "dump"
    raw.write.json(str(json_dir / "jl_business"))
    db = new_database(spark, "jsonload")
    report = {r.table_name: r.rows for r in W.run_import(spark, "business", str(json_dir), db).collect()}
    n = raw.count()
    assert report["business"] == n and report["business_hour"] == n
    assert report["business_category"] == raw.select(F.explode("categories").alias("c")).filter("c is not null").count()
    got = sorted(map(tuple, spark.table(f"{db}.business").collect()))
    exp = sorted(map(tuple, raw.select(*spark.table(f"{db}.business").columns).collect()))
    assert got == exp
