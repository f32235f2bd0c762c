"""Businesses that are listed more than once: found by place and name, and merged into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.graph import connected_components
from reviewlake.session import materialize

EARTH_RADIUS = 6_371_000
#: Listings around one cell that are all compared. In fuller cells only those that share a piece of their names are.
FULL_CELL = 500


def great_circle_metres(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Distance of two points along the earth's surface."""
    north = F.sin(F.radians(F.col(other_lat) - F.col(lat)) / 2)
    east = F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2)
    part = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _edits(length: Column) -> Column:
    """Edits allowed between two names, the longer of which has this length."""
    return F.floor(length / 5).cast("int")


def _piece_start(i: Column, length: Column) -> Column:
    return F.floor(i * length / (_edits(length) + 1)).cast("int")


def _pieces(name: Column) -> Column:
    """Keys of a name cut into one piece more than edits are allowed, so that a near name holds one unchanged."""
    length = F.length(name)
    return F.transform(F.sequence(F.lit(0), _edits(length)), lambda i: F.xxhash64(
        length, i, F.substring(name, _piece_start(i, length) + 1, _piece_start(i + 1, length) - _piece_start(i, length))))


def _pieces_of_longer(name: Column) -> Column:
    """Keys of all pieces that near names of this or a greater length may share with ``name``.

    Some unchanged piece ``i`` has at most ``i`` edits before it and at most the others after it, which bounds how far
    it may have moved.
    """
    own = F.length(name)

    def moved(length: Column, i: Column) -> Column:
        start, size = _piece_start(i, length), _piece_start(i + 1, length) - _piece_start(i, length)
        after = _edits(length) - i
        first = F.greatest(-i, own - length - after, -start)
        last = F.least(i, own - length + after, own - size - start)
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda by: F.xxhash64(
            length, i, F.substring(name, start + by + 1, size)))).otherwise(F.array().cast("array<bigint>"))

    return F.array_distinct(F.flatten(F.transform(
        F.sequence(own, F.floor(own * 5 / 4).cast("int")), lambda length: F.flatten(F.transform(
            F.sequence(F.lit(0), _edits(length)), lambda i: moved(length, i))))))


def duplicate_links(businesses: DataFrame, work_dir: str, max_metres: float = 100.0) -> DataFrame:
    """``(src, dst)`` ids of listings at most ``max_metres`` apart whose names differ in at most a fifth of the longer one.

    Names are compared in lower case by edit distance. Listings without a name or coordinates match nothing. Those of
    one name and point are compared once and linked to the smallest id among them. Points lie in a grid of cubes
    through the globe, which has no seams at poles or the date line; each listing meets those of all cubes in reach.
    """
    listed = businesses.select("business_id", F.lower("name").alias("name"), "latitude", "longitude").dropna()
    same = ["name", "latitude", "longitude"]
    points = materialize(listed.groupBy(*same).agg(F.min("business_id").alias("id")), f"{work_dir}/points")
    copies = listed.join(points, same).filter("business_id <> id").select(F.col("business_id").alias("src"), F.col("id").alias("dst"))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [EARTH_RADIUS * x for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    edge = 4 * max_metres
    reach = max_metres * 1.001  # room for rounding
    home = points.withColumn("cell", F.array(*(F.floor(x / edge) for x in axes)))
    near = points
    for i, x in enumerate(axes):
        near = near.withColumn(f"at_{i}", F.explode(F.sequence(F.floor((x - reach) / edge), F.floor((x + reach) / edge))))
    near = near.select(F.array("at_0", "at_1", "at_2").alias("cell"), F.col("id").alias("other"), F.col("name").alias("other_name"),
                       F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"))
    full = near.groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > FULL_CELL).select("cell", F.lit(True).alias("full"))
    full = materialize(full, f"{work_dir}/full")

    def keyed(rows: DataFrame, keys: Column) -> DataFrame:
        return rows.join(full, "cell", "left").withColumn(
            "key", F.explode(F.when(F.col("full"), keys).otherwise(F.array(F.lit(0).cast("bigint"))))).drop("full")

    met = keyed(home, _pieces_of_longer(F.col("name"))).join(keyed(near, _pieces(F.col("other_name"))), ["cell", "key"])
    longer = F.length("other_name")
    alike = met.filter((F.struct(F.length("name"), "id") < F.struct(longer, "other"))
                       & (great_circle_metres("latitude", "longitude", "other_latitude", "other_longitude") <= max_metres)
                       & (5 * F.levenshtein("name", "other_name") <= longer))
    return copies.union(alike.select("id", "other")).distinct()


def merge_duplicate_businesses(businesses: DataFrame, reviews: DataFrame, work_dir: str, max_metres: float = 100.0) -> DataFrame:
    """``(business_id, merged_ids, reviews, avg_stars)``: one row for each business, with the reviews of all its listings.

    Listings linked by a chain of ``duplicate_links`` are one business, named by its smallest id. Reviews are summed
    up by listing before they are given to the remaining one, so a business with very many costs no more than others.
    """
    ids = businesses.select(F.col("business_id").alias("id")).dropna().distinct()
    links = duplicate_links(businesses, work_dir, max_metres)
    groups = connected_components(ids, links, f"{work_dir}/groups")
    rated = reviews.groupBy(F.col("business_id").alias("id")).agg(
        F.count("*").alias("reviews"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    return groups.join(rated, "id", "left").groupBy(F.col("component").alias("business_id")).agg(
        F.array_sort(F.collect_list(F.when(F.col("id") != F.col("component"), F.col("id")))).alias("merged_ids"),
        F.coalesce(F.sum("reviews"), F.lit(0).cast("bigint")).alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"))
