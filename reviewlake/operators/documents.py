"""Search documents built from the relational tables.

Child tables (categories, opening hours) are aggregated per business *before*
they are joined to the business: joining both raw child tables first would
multiply every category by every opening-hours row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.calendar import epoch_millis_to_date_text, strict_date
from reviewlake.functions.geo import geo_point_text, valid_geo_point
from reviewlake.functions.hours import parse_hours_text

# Field kinds of the three search indexes (text, keyword, date, geo_point or a number kind).
INDEX_MAPPINGS: dict[str, dict[str, str]] = {
    "businesses": {
        "id": "text", "name": "text", "neighborhood": "keyword", "address": "text", "city": "keyword",
        "state": "keyword", "postal_code": "keyword", "stars": "float", "review_count": "integer",
        "is_open": "boolean", "categories": "keyword", "business_hours": "object",
        "geo_location": "geo_point",
    },
    "reviews": {
        "id": "text", "user_id": "text", "stars": "long", "review_date": "date:yyyy-MM-dd", "text": "text",
        "useful": "long", "funny": "long", "cool": "long", "business_id": "text", "name": "text",
        "neighborhood": "text", "address": "text", "city": "keyword", "state": "keyword",
        "postal_code": "keyword", "geo_location": "geo_point", "categories": "keyword", "biz_stars": "float",
    },
    "users": {
        "id": "text", "name": "text", "review_count": "integer", "useful": "integer", "funny": "integer",
        "cool": "integer", "fans": "integer", "average_stars": "float",
        **{f"compliment_{k}": "integer" for k in ["hot", "more", "profile", "cute", "list", "note", "plain",
                                                   "cool", "funny", "writer", "photos"]},
        "create_date": "date:yyyy-MM-dd",
    },
}


def parse_hours(hours: DataFrame) -> DataFrame:
    """``(id, business_id, day, open, close)`` from ``Day|open-close`` text."""
    parts = parse_hours_text("hours")
    return hours.select("id", "business_id", parts["day"].alias("day"), parts["open"].alias("open"),
                        parts["close"].alias("close"))


def nest_categories(category: DataFrame) -> DataFrame:
    """Distinct non-null categories of each business as one array sorted by code point."""
    return (category.filter(F.col("category").isNotNull())
            .groupBy("business_id")
            .agg(F.sort_array(F.collect_set("category")).alias("categories")))


def nest_hours(hours: DataFrame) -> DataFrame:
    """Distinct parsed ``(day, open, close)`` structs per business, sorted, NULL fields first."""
    parsed = parse_hours(hours)
    return (parsed.groupBy("business_id")
            .agg(F.sort_array(F.collect_set(F.struct("day", "open", "close"))).alias("business_hours")))


def business_documents(business: DataFrame, category: DataFrame, hours: DataFrame) -> DataFrame:
    """One document per business with nested categories and hours and a geo-point text.

    A business without child rows gets NULL (not an empty array). Latitude and
    longitude are folded into ``geo_location``.
    """
    cats = nest_categories(category).withColumnRenamed("business_id", "_cat_bid")
    hrs = nest_hours(hours).withColumnRenamed("business_id", "_hrs_bid")
    docs = (business
            .join(cats, business["id"] == cats["_cat_bid"], "left")
            .join(hrs, business["id"] == hrs["_hrs_bid"], "left"))
    return docs.select("id", "name", "neighborhood", "address", "city", "state", "postal_code", "stars",
                       "review_count", "is_open", "categories", "business_hours",
                       geo_point_text("latitude", "longitude").alias("geo_location"))


# Review-side fields of a review document with their types, then the business-side fields.
REVIEW_FIELDS = [("id", "string"), ("user_id", "string"), ("stars", "bigint"), ("review_date", "string"),
                 ("text", "string"), ("useful", "bigint"), ("funny", "bigint"), ("cool", "bigint"),
                 ("business_id", "string")]
BUSINESS_FIELDS = ["name", "neighborhood", "address", "city", "state", "postal_code", "geo_location",
                   "categories", "biz_stars"]
REVIEW_DOC_COLUMNS = [name for name, _ in REVIEW_FIELDS] + BUSINESS_FIELDS


def review_documents(review: DataFrame, business_docs: DataFrame) -> DataFrame:
    """Reviews joined to their business document; a business without reviews appears once.

    This is ``review RIGHT JOIN business_docs``, written as an inner join plus
    the businesses no review names. The review table is skewed (one business
    holds a large share of reviews); an inner join lets adaptive execution
    split the hot partition, which it cannot do on the NULL-producing side of
    an outer join. The unreviewed businesses come from an anti join against
    the *distinct* reviewed ids, which collapses the hot key to one row.
    """
    biz = business_docs.select(
        F.col("id").alias("_bid"), "name", "neighborhood", "address", "city", "state", "postal_code",
        "geo_location", "categories", F.col("stars").alias("biz_stars"))
    rev = review.select("id", "user_id", "stars", epoch_millis_to_date_text("date").alias("review_date"),
                        "text", "useful", "funny", "cool", "business_id")
    matched = rev.join(biz, rev["business_id"] == biz["_bid"], "inner").drop("_bid")
    reviewed = review.select(F.col("business_id").alias("_bid")).distinct()
    unreviewed = biz.join(reviewed, "_bid", "left_anti").drop("_bid")
    lonely = unreviewed.select(*[F.lit(None).cast(t).alias(c) for c, t in REVIEW_FIELDS], *BUSINESS_FIELDS)
    return matched.select(*REVIEW_DOC_COLUMNS).unionByName(lonely)


def user_documents(user: DataFrame) -> DataFrame:
    """All user columns, with epoch ``member_since`` replaced by the UTC ``create_date`` text."""
    cols = [c for c in user.columns if c != "member_since"]
    return user.select(*cols, epoch_millis_to_date_text("member_since").alias("create_date"))


# Column types of the mapping's number and boolean kinds.
INDEX_TYPES = {"float": "float", "integer": "int", "long": "bigint", "boolean": "boolean"}


def cast_to_mapping(docs: DataFrame, index: str) -> DataFrame:
    """Number and boolean fields in the types that ``index`` holds them in; NULL where a value does not fit."""
    kinds = INDEX_MAPPINGS[index]
    return docs.select(*[F.col(c).try_cast(INDEX_TYPES[kinds[c]]).alias(c) if kinds.get(c) in INDEX_TYPES else F.col(c)
                         for c in docs.columns])


def conform_to_mapping(docs: DataFrame, index: str, id_col: str = "id") -> DataFrame:
    """Add ``reason`` (first failed check, else NULL) and ``accepted`` for documents of ``index``.

    Checks follow the index mapping: the document key must be present and
    non-empty (``missing_id``), ``date`` fields must be real ``yyyy-MM-dd``
    dates (``bad_date``) and ``geo_point`` fields ``<lat>, <lon>`` within range
    (``bad_geo``).
    """
    mapping = INDEX_MAPPINGS[index]
    reason = F.when(F.col(id_col).isNull() | (F.col(id_col) == ""), F.lit("missing_id"))
    for field, kind in mapping.items():
        if kind.startswith("date") and field in docs.columns:
            reason = reason.when(F.col(field).isNotNull() & strict_date(F.col(field)).isNull(), F.lit("bad_date"))
    for field, kind in mapping.items():
        if kind == "geo_point" and field in docs.columns:
            reason = reason.when(F.col(field).isNotNull() & ~valid_geo_point(F.col(field)), F.lit("bad_geo"))
    return docs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def review_rejection_reason(docs: DataFrame) -> DataFrame:
    """Review documents checked against the review index mapping (see ``conform_to_mapping``)."""
    return conform_to_mapping(docs, "reviews")


def split_conformed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted documents, rejected documents with their reason)."""
    checked = review_rejection_reason(docs)
    return (checked.filter("accepted").drop("reason", "accepted"),
            checked.filter(~F.col("accepted")))
