"""Position readings of vehicles in landed text lines: latest positions and daily tracks.

A reading is a line of exactly four fields, ``vehicle_id,time,x,y``. Its time is ``yyyy-MM-dd HH:mm:ss``, where month
and day may lack the leading zero, and must be a real date and time. Coordinates are plain decimal numbers. Nothing is
trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize

_TIME = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_NUMBER = r"-?[0-9]+(\.[0-9]+)?"


def _seen_at() -> Column:
    """The time of a reading with leading zeros; null for any other line."""
    parts = F.split(F.split_part("value", F.lit(","), F.lit(2)), "[- ]")
    day = F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"), F.lpad(F.get(parts, 2), 2, "0"))
    real = F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).isNotNull() & (F.get(parts, 0) != "0000")
    formed = F.col("value").rlike(rf"\A[^,]+,{_TIME},{_NUMBER},{_NUMBER}\z")
    return F.when(formed & real, F.concat_ws(" ", day, F.get(parts, 3)))


def readings(lines: DataFrame) -> DataFrame:
    """``(vehicle_id, seen_at, x, y)`` of the lines that are readings; others are left out."""
    field = F.split("value", ",")
    return lines.select(F.get(field, 0).alias("vehicle_id"), _seen_at().alias("seen_at"),
                        F.get(field, 2).try_cast("double").alias("x"), F.get(field, 3).try_cast("double").alias("y")
                        ).filter("seen_at is not null")


def not_readings(lines: DataFrame) -> DataFrame:
    """``(path, line_no, value)`` of lines that are neither empty nor a reading."""
    return lines.filter((F.col("value") != "") & _seen_at().isNull()).select("path", "line_no", "value")


def latest_position(readings: DataFrame) -> DataFrame:
    """The reading of greatest time of each vehicle; of several at that time the one of greatest x, then y."""
    latest = F.max(F.struct("seen_at", "x", "y")).alias("latest")
    return readings.groupBy("vehicle_id").agg(latest).select("vehicle_id", "latest.seen_at", "latest.x", "latest.y")


def daily_tracks(readings: DataFrame, work_dir: str) -> DataFrame:
    """``(vehicle_id, day, readings, first_at, last_at, distance)``: how far each vehicle went each day.

    Equal readings count once. ``distance`` sums the straight lines between neighbours by time, then x, then y. The
    readings are ordered in ranges over all vehicles, so a busy vehicle's day may span many tasks: each measures its
    own stretch, and the gaps between stretches are added from their ends.
    """
    order, track = ["vehicle_id", "seen_at", "x", "y"], ["vehicle_id", "day"]
    ranged = materialize(readings.distinct().repartitionByRange(*order).select(
        "*", F.left("seen_at", F.lit(10)).alias("day"), F.spark_partition_id().alias("stretch")), f"{work_dir}/ranged")

    def gap(x: Column, y: Column, next_x: Column, next_y: Column) -> Column:
        return F.coalesce(F.hypot(next_x - x, next_y - y), F.lit(0.0))

    here = Window.partitionBy("stretch", *track).orderBy("seen_at", "x", "y")
    point = F.struct("seen_at", "x", "y")
    stretches = ranged.withColumn("gap", gap(F.col("x"), F.col("y"), F.lead("x").over(here), F.lead("y").over(here))).groupBy(
        "stretch", *track).agg(F.count("*").alias("n"), F.sum("gap").alias("inside"), F.min(point).alias("a"), F.max(point).alias("b"))
    following = Window.partitionBy(*track).orderBy("stretch")
    between = gap(F.col("b.x"), F.col("b.y"), F.lead("a.x").over(following), F.lead("a.y").over(following))
    return stretches.withColumn("between", between).groupBy(*track).agg(
        F.sum("n").alias("readings"), F.min("a.seen_at").alias("first_at"), F.max("b.seen_at").alias("last_at"),
        F.sum(F.col("inside") + F.col("between")).alias("distance")).withColumn("day", F.col("day").cast("date"))
