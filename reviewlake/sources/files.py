"""File sources: raw JSON lines (declared, inferred or untyped), JSON arrays,
Hive-style delimited text and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.session import path_exists


def dataset_path(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Locate table ``name`` in a dataset folder: ``name.parquet`` or a JSON-lines folder ``name``."""
    parquet = f"{source_dir.rstrip('/')}/{name}.parquet"
    if path_exists(spark, parquet):
        return parquet, "parquet"
    return f"{source_dir.rstrip('/')}/{name}", "json"


def scan_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Schema-on-read: fields outside ``schema`` are dropped, absent ones are NULL.

    Works for JSON lines and Parquet alike; Parquet prunes columns and pushes
    filters into the scan, JSON parses only the declared fields.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Read raw entity ``entity`` (e.g. ``jl_review``) of a dataset folder with its declared schema."""
    path, fmt = dataset_path(spark, source_dir, entity)
    return scan_declared(spark, path, schemas.RAW_SCHEMAS[entity], fmt)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read any table of a dataset folder as stored (no declared schema)."""
    path, fmt = dataset_path(spark, source_dir, name)
    return spark.read.format(fmt).load(path)


def scan_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines and infer one nested schema over the records (one extra pass)."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def scan_json_dynamic(spark: SparkSession, path: str) -> DataFrame:
    """Each JSON line as an untyped tree: ``(value string, doc variant)``; bad lines give a NULL doc."""
    return spark.read.text(path).select("value", F.expr("try_parse_json(value)").alias("doc"))


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per element of the top-level JSON array held by each file.

    A file holding one array cannot be split, so each file is read by one task;
    many files are read in parallel.
    """
    return (spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
            .json(path))


# Hive's default text-table conventions: fields end at \x01, NULL is written \N.
HIVE_FIELD_SEPARATOR = "\x01"
HIVE_NULL = "\\N"


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = HIVE_FIELD_SEPARATOR, null_value: str = HIVE_NULL) -> DataFrame:
    """Read a delimited text table through a declared schema.

    Fields are split at ``sep`` with no quoting, ``null_value`` reads as NULL and
    two backslashes as one, like a Hive text table. Lines are split on executors; files split by size.
    """
    parts = F.split(F.col("value"), f"\\Q{sep}\\E", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        value = F.when(raw == F.lit(null_value), F.lit(None)).otherwise(F.replace(raw, F.lit("\\\\"), F.lit("\\")))
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return spark.read.text(path).select(*cols)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table, optionally qualified by database."""
    return spark.table(f"`{database}`.`{name}`" if database else name)
