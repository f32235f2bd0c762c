"""Landing tables: raw records exposed with the narrow types of the landing database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas


def counters_as_text_map(struct_col: str, fields: list[str]) -> Column:
    """A struct of counters as ``map<string,string>``: one entry per non-null field, NULL for a NULL struct."""
    s = F.col(struct_col)
    entries = F.array(*[F.struct(F.lit(f).alias("key"), s.getField(f).cast("string").alias("value")) for f in fields])
    kept = F.filter(entries, lambda e: e.getField("value").isNotNull())
    return F.when(s.isNotNull(), F.map_from_entries(kept))


def land_business(raw: DataFrame) -> DataFrame:
    """Twelve business fields cast to the landing types (32-bit int and float), no row filtered."""
    return raw.select(
        "business_id", "full_address", "open", "categories", "city",
        F.col("review_count").try_cast("int").alias("review_count"), "name", "neighborhoods",
        F.col("longitude").cast("float").alias("longitude"), "state",
        F.col("stars").cast("float").alias("stars"), F.col("latitude").cast("float").alias("latitude"))


# Business fields picked from an untyped JSON record, with their landing types, in landing order.
LANDING_BUSINESS_FIELDS = [("business_id", "string"), ("full_address", "string"), ("open", "boolean"),
                           ("categories", "array<string>"), ("city", "string"), ("review_count", "int"),
                           ("name", "string"), ("neighborhoods", "array<string>"), ("longitude", "float"),
                           ("state", "string"), ("stars", "float"), ("latitude", "float")]


def extract_typed_fields(trees: DataFrame, fields: list[tuple[str, str]] = LANDING_BUSINESS_FIELDS,
                         doc_col: str = "doc") -> DataFrame:
    """Pick top-level fields out of untyped JSON trees (variants), cast to the given types.

    A field that is absent or cannot be cast is NULL; the record is kept.
    A float is the one nearest to the number read as a double.
    """
    return trees.select(*[
        F.try_variant_get(F.col(doc_col), f"$.{name}", "double" if dtype == "float" else dtype).cast(dtype).alias(name)
        for name, dtype in fields])


def land_reviews(raw: DataFrame) -> DataFrame:
    return raw.select("review_id", "user_id", "business_id", F.col("stars").try_cast("tinyint").alias("stars"),
                      "text", "date", "type", counters_as_text_map("votes", ["cool", "funny", "useful"]).alias("votes"))


def land_tips(raw: DataFrame) -> DataFrame:
    return raw.select("user_id", "business_id", F.col("likes").try_cast("tinyint").alias("likes"), "text", "date",
                      "type")


def land_users(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id", "name", F.col("review_count").try_cast("int").alias("review_count"),
        F.col("average_stars").cast("float").alias("average_stars"), "member_since",
        F.col("fans").try_cast("int").alias("fans"), "type", "friends",
        F.transform("elite", lambda y: y.cast("string")).alias("elite"),
        counters_as_text_map("votes", ["cool", "funny", "useful"]).alias("votes"),
        counters_as_text_map("compliments", schemas.COMPLIMENT_KINDS).alias("compliments"))


# Characters a Hive text row cannot carry inside a field: the field separator and line breaks.
DELIMITED_BREAKERS = r"[\x01\n\r]"


def split_delimited_safe(df: DataFrame, text_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows every text field of which fits a delimited row, rows that must be quarantined)."""
    bad = F.lit(False)
    for c in text_cols:
        bad = bad | F.coalesce(F.col(c).rlike(DELIMITED_BREAKERS), F.lit(False))
    return df.filter(~bad), df.filter(bad)


def to_delimited_lines(df: DataFrame, sep: str = "\x01", null_text: str = "\\N") -> DataFrame:
    r"""Each row as one delimited text line, NULL written as ``null_text`` and a backslash as two."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.replace(F.col(c).cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit(null_text))
                                        for c in df.columns]).alias("value"))
