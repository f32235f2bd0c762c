"""Declared schemas of the raw inputs (schema-on-read).

Raw records are read with these schemas instead of inferring one: inference
needs an extra pass over all data and drifts when a field is absent from a
sample. ``attributes`` is declared as text: the JSON reader keeps an object's
raw JSON text in a string column, so open-ended attributes survive unchanged
and are parsed later into variants.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OPEN_CLOSE = _struct(("close", S), ("open", S))

# Weekday names as they appear as keys of the raw hours object.
WEEKDAYS_SUNDAY_FIRST = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

RAW_HOURS = _struct(*[(d, OPEN_CLOSE) for d in sorted(WEEKDAYS_SUNDAY_FIRST)])

VOTES = _struct(("cool", L), ("funny", L), ("useful", L))

# Compliment kinds carried by raw users, in the raw struct's order.
COMPLIMENT_KINDS = ["cool", "cute", "funny", "hot", "list", "more", "note", "photos", "plain", "profile", "writer"]

COMPLIMENTS = _struct(*[(k, L) for k in COMPLIMENT_KINDS])

RAW_BUSINESS = _struct(
    ("business_id", S), ("name", S), ("full_address", S), ("city", S), ("state", S),
    ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L), ("open", B),
    ("type", S), ("categories", T.ArrayType(S)), ("neighborhoods", T.ArrayType(S)),
    ("attributes", S), ("hours", RAW_HOURS),
)

RAW_REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", L), ("text", S),
    ("date", S), ("type", S), ("votes", VOTES),
)

RAW_USER = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("average_stars", D),
    ("member_since", S), ("fans", L), ("type", S), ("friends", T.ArrayType(S)),
    ("elite", T.ArrayType(L)), ("votes", VOTES), ("compliments", COMPLIMENTS),
)

RAW_TIP = _struct(
    ("user_id", S), ("business_id", S), ("likes", L), ("text", S), ("date", S), ("type", S),
)

RAW_CHECKIN = _struct(("business_id", S), ("type", S), ("checkin_info", T.MapType(S, S)))

RAW_PHOTO = _struct(("photo_id", S), ("business_id", S), ("caption", S), ("label", S))

DB_BUSINESS = _struct(
    ("id", S), ("name", S), ("neighborhood", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D), ("review_count", I),
    ("is_open", B),
)

DB_CATEGORY = _struct(("id", L), ("business_id", S), ("category", S))

DB_HOURS = _struct(("id", L), ("business_id", S), ("hours", S))

DB_REVIEW = _struct(
    ("id", S), ("business_id", S), ("user_id", S), ("stars", L), ("date", L), ("text", S),
    ("useful", L), ("funny", L), ("cool", L),
)

# Compliment columns of the relational user table, in table order.
DB_USER_COMPLIMENTS = ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]

DB_USER = _struct(
    ("id", S), ("name", S), ("review_count", I), ("member_since", L), ("useful", I),
    ("funny", I), ("cool", I), ("fans", I), ("average_stars", D),
    *[(f"compliment_{k}", I) for k in DB_USER_COMPLIMENTS],
)

SPOOL_FILE = _struct(("path", S), ("arrived_at", T.TimestampType()), ("content", T.BinaryType()))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "jl_business": RAW_BUSINESS,
    "jl_review": RAW_REVIEW,
    "jl_user": RAW_USER,
    "jl_tip": RAW_TIP,
    "jl_checkin": RAW_CHECKIN,
    "jl_photo": RAW_PHOTO,
    "db_business": DB_BUSINESS,
    "db_category": DB_CATEGORY,
    "db_hours": DB_HOURS,
    "db_review": DB_REVIEW,
    "db_user": DB_USER,
}
