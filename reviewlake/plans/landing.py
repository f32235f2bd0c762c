"""Landing database jobs: typed landing tables over raw records, photos, schema inference."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.functions.json import parse_object
from reviewlake.operators import landing as ld
from reviewlake.session import materialize, new_database
from reviewlake.sinks.tables import append_table, expose_external_table
from reviewlake.sources.files import (dataset_path, read_raw, scan_delimited, scan_json_array, scan_json_dynamic,
                                      scan_json_inferred)


def land_business_typed(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Append the typed landing rows to ``business`` in the landing database."""
    db = database or new_database(spark, "landing")
    append_table(ld.land_business(read_raw(spark, source_dir, "jl_business")), f"`{db}`.business")
    return spark.table(f"`{db}`.business")


def land_untyped_businesses(spark: SparkSession, json_dir: str, rejects_dir: str,
                            database: str | None = None) -> DataFrame:
    """Append businesses picked from untyped JSON lines to ``business`` in the landing database.

    A field that is absent or does not fit its type is NULL. Lines that are not
    exactly one JSON object are written to ``rejects_dir`` as given.
    """
    db = database or new_database(spark, "landing")
    records = scan_json_dynamic(spark, json_dir).withColumn("doc", parse_object(F.col("value")))
    append_table(ld.extract_typed_fields(records.filter(F.col("doc").isNotNull())), f"`{db}`.business")
    records.filter(F.col("doc").isNull()).select("value").write.mode("errorifexists").text(rejects_dir)
    return spark.table(f"`{db}`.business")


def _expose(spark: SparkSession, source_dir: str, entity: str, name: str, database: str | None) -> DataFrame:
    """External table over the raw location (nothing copied) plus the landing view with the narrow types.

    The view's expressions are those of ``operators.landing`` written as SQL,
    so the catalog holds a self-contained definition.
    """
    db = database or new_database(spark, "landing")
    path, fmt = dataset_path(spark, source_dir, entity)
    expose_external_table(spark, db, f"{name}_raw", path, schemas.RAW_SCHEMAS[entity], fmt)
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {_narrow_sql(name, db)}")
    return spark.table(f"`{db}`.`{name}`")


def _narrow_sql(name: str, db: str) -> str:
    votes = ("CASE WHEN votes IS NULL THEN NULL ELSE map_from_entries(filter(array("
             "named_struct('key', 'cool', 'value', CAST(votes.cool AS STRING)), "
             "named_struct('key', 'funny', 'value', CAST(votes.funny AS STRING)), "
             "named_struct('key', 'useful', 'value', CAST(votes.useful AS STRING))), e -> e.value IS NOT NULL)) END")
    if name == "review":
        return (f"SELECT review_id, user_id, business_id, try_cast(stars AS TINYINT) AS stars, text, date, type, "
                f"{votes} AS votes FROM `{db}`.review_raw")
    if name == "tip":
        return (f"SELECT user_id, business_id, try_cast(likes AS TINYINT) AS likes, text, date, type "
                f"FROM `{db}`.tip_raw")
    comp = ", ".join(f"named_struct('key', '{k}', 'value', CAST(compliments.{k} AS STRING))"
                     for k in schemas.COMPLIMENT_KINDS)
    return (f"SELECT user_id, name, try_cast(review_count AS INT) AS review_count, "
            f"CAST(average_stars AS FLOAT) AS average_stars, member_since, try_cast(fans AS INT) AS fans, type, "
            f"friends, transform(elite, y -> CAST(y AS STRING)) AS elite, {votes} AS votes, "
            f"CASE WHEN compliments IS NULL THEN NULL ELSE map_from_entries(filter(array({comp}), "
            f"e -> e.value IS NOT NULL)) END AS compliments FROM `{db}`.user_raw")


def land_raw_reviews(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return _expose(spark, source_dir, "jl_review", "review", database)


def land_raw_tips(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return _expose(spark, source_dir, "jl_tip", "tip", database)


def land_raw_users(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    return _expose(spark, source_dir, "jl_user", "user", database)


LAND_BUSINESS_TYPED_SQL = """
SELECT business_id, full_address, open, categories, city, TRY_CAST(review_count AS INTEGER) AS review_count, name,
       neighborhoods, CAST(longitude AS FLOAT) AS longitude, state, CAST(stars AS FLOAT) AS stars,
       CAST(latitude AS FLOAT) AS latitude
FROM jl_business
"""

_VOTES_MAP_SQL = """CASE WHEN votes IS NULL THEN NULL ELSE map_from_entries(list_filter([
  {'k': 'cool', 'v': CAST(votes.cool AS VARCHAR)}, {'k': 'funny', 'v': CAST(votes.funny AS VARCHAR)},
  {'k': 'useful', 'v': CAST(votes.useful AS VARCHAR)}], lambda x: x.v IS NOT NULL)) END"""

LAND_RAW_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, TRY_CAST(stars AS TINYINT) AS stars, text, date, type,
       {_VOTES_MAP_SQL} AS votes
FROM jl_review
"""

LAND_RAW_TIPS_SQL = """
SELECT user_id, business_id, TRY_CAST(likes AS TINYINT) AS likes, text, date, type FROM jl_tip
"""

LAND_RAW_USERS_SQL = f"""
SELECT user_id, name, TRY_CAST(review_count AS INTEGER) AS review_count, CAST(average_stars AS FLOAT) AS average_stars,
       member_since, TRY_CAST(fans AS INTEGER) AS fans, type, friends,
       list_transform(elite, lambda y: CAST(y AS VARCHAR)) AS elite, {_VOTES_MAP_SQL} AS votes,
       CASE WHEN compliments IS NULL THEN NULL ELSE map_from_entries(list_filter([
""" + ",\n".join(f"         {{'k': '{k}', 'v': CAST(compliments.{k} AS VARCHAR)}}" for k in schemas.COMPLIMENT_KINDS) + """
       ], lambda x: x.v IS NOT NULL)) END AS compliments
FROM jl_user
"""

# --- photos: JSON arrays to a Hive-style delimited table ------------------------------------


def land_photos(spark: SparkSession, array_dir: str, table_dir: str, rejects_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read photo files holding one JSON array each and land them as a ``\\x01``-delimited table.

    Rows whose caption or label holds a separator or line break are written to
    ``rejects_dir`` instead. Returns (photo rows read back through the declared
    photo schema, rejected rows read back).
    """
    photos = scan_json_array(spark, array_dir, schemas.RAW_PHOTO)
    safe, rejects = ld.split_delimited_safe(photos, ["photo_id", "business_id", "caption", "label"])
    ld.to_delimited_lines(safe.select("photo_id", "business_id", "caption", "label")) \
        .write.mode("errorifexists").text(table_dir)
    return scan_delimited(spark, table_dir, schemas.RAW_PHOTO), materialize(rejects, rejects_dir)


# --- schema inference -------------------------------------------------------------------------


def infer_raw_schema(spark: SparkSession, json_dir: str, schema_path: str) -> DataFrame:
    """Infer one nested schema over all JSON records in ``json_dir`` and save it as JSON at ``schema_path``.

    Returns one row per field path with its type, so the inferred schema can
    be reviewed as a table. ``read_with_saved_schema`` reads later deliveries
    with the saved schema, without another inference pass.
    """
    schema = scan_json_inferred(spark, json_dir).schema
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("errorifexists").text(schema_path)
    rows = list(_field_rows(schema, ""))
    return spark.createDataFrame(rows, "path string, data_type string, nullable boolean")


def _field_rows(dtype: T.DataType, prefix: str):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            yield path, f.dataType.simpleString(), f.nullable
            yield from _field_rows(f.dataType, path)
    elif isinstance(dtype, T.ArrayType):
        yield from _field_rows(dtype.elementType, prefix + "[]")


def read_with_saved_schema(spark: SparkSession, json_dir: str, schema_path: str) -> DataFrame:
    text = spark.read.text(schema_path).first()[0]
    return spark.read.schema(T.StructType.fromJson(json.loads(text))).json(json_dir)
