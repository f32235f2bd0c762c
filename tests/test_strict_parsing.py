"""Texts that look like dates, counts or JSON objects but are none."""

import json
from reviewlake.operators import incremental, warehouse
from reviewlake.functions.calendar import date_parts
from reviewlake.functions.hours import clock_minutes
from pyspark.sql import functions as F


def test_date_parts_need_digits(spark):
    texts = ["2014-03-09", "31-12-2013", "2015-13-01", "2014/07/04", "n/a", "", None, "2014- 1-+2", "2016-1"]
    rows = spark.createDataFrame([(t,) for t in texts], "date string").select(*(
        c.alias(n) for n, c in date_parts("date").items())).collect()
    assert [tuple(r) for r in rows] == [(2014, 3, 9), (None, None, 13), (2015, 13, 1), (2014, 7, 4), (None,) * 3,
                                        (None,) * 3, (None,) * 3, (2014, None, None), (2016, 1, None)]


def test_counts_and_clock_times_end_where_they_end(spark):
    raw = spark.createDataFrame([("b", {"7-1": "3", "8-1": "7\n", "9-1\n": "2"})], "business_id string, checkin_info map<string,string>")
    assert [tuple(r) for r in warehouse.explode_checkins(raw).collect()] == [("b", 7, 1, 3)]
    assert spark.range(1).select(clock_minutes(F.lit("9:00\n"))).first()[0] is None


def test_latest_version_carries_its_text_once(spark):
    reviews = spark.createDataFrame([("r", "u", "b", 1, "old", "2014-01-01", 0, 0, 0), ("r", "u", "b", 2, "new", "2014-02-01", 0, 0, 0)],
                                    ", ".join(f"{c} {'string' if c in ('review_id', 'user_id', 'business_id', 'text', 'date') else 'long'}"
                                              for c in incremental.REVIEW_COLUMNS))
    latest = incremental.latest_reviews(reviews)
    assert latest.first().text == "new"
    aggregate = next(x for x in latest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x)
    assert aggregate.count("text#") == 1
