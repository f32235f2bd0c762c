"""Vehicle readings, against a walk over sorted lists. All vehicles and readings are made up."""

import math
import random
from collections import defaultdict
from datetime import datetime

from reviewlake.operators.positions import daily_tracks, latest_position, not_readings, readings

ODD = ["", "a", "a,2024-01-05 10:00:00,1", ",2024-01-05 10:00:00,1,2", "a,2024-01-05 10:00:00,1,2,", "a,2024-01-05 10:00:00,,2",
       "a,2024-02-30 10:00:00,1,2", "a,2024-13-01 10:00:00,1,2", "a,2024-01-05 24:00:00,1,2", "a,2024-01-05 9:00:00,1,2",
       "a,2024-01-05,1,2", "a, 2024-01-05 10:00:00,1,2", "a,2024-01-05 10:00:00,+1,2", "a,2024-01-05 10:00:00,.5,2",
       "a,2024-01-05 10:00:00,1e3,2", "a,2024-01-05 10:00:00,1,2\r", "a,24-01-05 10:00:00,1,2", "a,0000-01-05 10:00:00,1,2"]
GOOD = [" é ,2024-1-5 10:00:00,-1.50,2", "a,2023-2-28 00:00:00,0,0", "a,2024-02-29 23:59:59,007,-0.0"]


def test_which_lines_are_readings(spark):
    lines = spark.createDataFrame([("p", i, v) for i, v in enumerate(ODD + GOOD)], "path string, line_no long, value string")
    assert sorted(tuple(r) for r in readings(lines).collect()) == [
        (" é ", "2024-01-05 10:00:00", -1.5, 2.0), ("a", "2023-02-28 00:00:00", 0.0, 0.0), ("a", "2024-02-29 23:59:59", 7.0, 0.0)]
    assert sorted(r.value for r in not_readings(lines).collect()) == sorted(v for v in ODD if v)


def test_tracks_and_positions(spark, tmp_path):
    r = random.Random(4)
    rows = [(r.choice("aaaaaaab"), f"2024-01-{r.randint(1, 3):02} 10:{r.randint(0, 59):02}:{r.randint(0, 9):02}",
             float(r.randint(0, 5)), float(r.randint(-5, 5))) for _ in range(3000)]
    table = spark.createDataFrame(rows + rows[:50], "vehicle_id string, seen_at string, x double, y double").repartition(7)
    days = defaultdict(list)
    for row in sorted(set(rows)):
        days[row[0], datetime.fromisoformat(row[1]).date()].append(row)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that small ranges are not merged
    try:
        got = {(t.vehicle_id, t.day): t for t in daily_tracks(table, str(tmp_path / "work")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got.keys() == days.keys()
    assert spark.read.parquet(str(tmp_path / "work/ranged")).select("stretch").distinct().count() > 3  # a busy day is split
    for key, points in days.items():
        way = sum(math.dist(a[2:], b[2:]) for a, b in zip(points, points[1:], strict=False))
        assert (got[key].readings, got[key].first_at, got[key].last_at) == (len(points), points[0][1], points[-1][1])
        assert math.isclose(got[key].distance, way, rel_tol=1e-9)
    latest = {p.vehicle_id: tuple(p)[1:] for p in latest_position(table).collect()}
    assert latest == {v: max(x[1:] for x in rows if x[0] == v) for v in "ab"}
