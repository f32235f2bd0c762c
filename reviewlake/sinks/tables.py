"""Parquet and catalog-table writers.

Appends and overwrites align columns to the target table **by name**, and
rebuild struct values in the target's field order: ``insertInto`` on its own
matches columns and struct fields by position, which silently swaps fields
such as ``open`` and ``close`` or two ``cool`` counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.session import list_folders, path_exists, remove_own_path


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists",
                  compression: str | None = None) -> None:
    """Write Parquet; by default fail when ``path`` exists.

    ``files`` asks for about that many output files through a rebalance, which
    evens out partition sizes without serialising the upstream plan the way a
    ``coalesce`` to few partitions would.
    """
    if files:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def conform_column(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` to ``target``, matching nested struct fields by name."""
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return col.cast(target)
        names = {f.name: f.dataType for f in source.fields}
        fields = [
            (conform_column(col.getField(f.name), names[f.name], f.dataType) if f.name in names
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        if source.elementType == target.elementType:
            return col
        return F.transform(col, lambda x: conform_column(x, source.elementType, target.elementType))
    if source == target:
        return col
    return col.cast(target)


def align_to_schema(df: DataFrame, target: T.StructType, strict: bool = True) -> DataFrame:
    """Select ``df``'s columns in ``target``'s order, by name, cast to the target types."""
    have = {f.name.lower(): f for f in df.schema.fields}
    extra = set(have) - {f.name.lower() for f in target.fields}
    if strict and extra:
        raise ValueError(f"columns not in the target table: {sorted(extra)}")
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(conform_column(F.col(f"`{src.name}`"), src.dataType, f.dataType).alias(f.name))
    return df.select(*cols)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def save_managed_table(df: DataFrame, name: str, mode: str = "errorifexists",
                       partition_by: list[str] | None = None) -> None:
    """Create a managed Parquet table from ``df`` (the table lives in its database's folder)."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to ``name``, creating it on first use; columns are matched by name."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        save_managed_table(df, name)
        return
    aligned = align_to_schema(df, spark.table(name).schema)
    aligned.write.insertInto(name, overwrite=False)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace all rows of ``name`` (created when absent); columns are matched by name.

    ``df`` must not read from ``name`` itself: stage such results first.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        save_managed_table(df, name)
        return
    aligned = align_to_schema(df, spark.table(name).schema)
    aligned.write.insertInto(name, overwrite=True)


def publish_external_table(df: DataFrame, database: str, name: str, path: str,
                           mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet files at ``path`` and expose them as ``database.name``."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{database}`.`{name}`")


def expose_external_table(spark: SparkSession, database: str, name: str, path: str,
                          schema: T.StructType, fmt: str = "parquet") -> None:
    """Declare ``database.name`` over files that already exist at ``path`` (nothing is copied)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING {fmt} LOCATION '{path}'")


def reload_snapshot(df: DataFrame, name: str) -> None:
    """Replace table ``name`` by a complete snapshot, adopting the snapshot's (wider) schema.

    The table keeps its location. The new snapshot is written beside the
    table first, because it may be derived from the table being replaced. A
    managed table is then swapped by renaming, so a complete table exists at
    every moment: under ``name``, or after a crash between the two renames as
    ``<name>_previous`` and ``<name>_next``. An external table's snapshot
    stays in its staging folder until it is in place.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        save_managed_table(df, name)
        return
    if _table_provider(spark, name) == "managed":
        following, previous = (_with_suffix(name, suffix) for suffix in ("_next", "_previous"))
        save_managed_table(df, following)
        spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
        spark.sql(f"ALTER TABLE {following} RENAME TO {name}")
        spark.sql(f"DROP TABLE {previous}")
        return
    location = table_location(spark, name)
    staging = location.rstrip("/") + "__staging"
    if path_exists(spark, staging):
        raise RuntimeError(f"staging folder {staging} already exists")
    df.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    spark.sql(f"DROP TABLE {name}")
    staged.write.format("parquet").option("path", location).mode("overwrite").saveAsTable(name)
    remove_own_path(spark, staging)


def _with_suffix(name: str, suffix: str) -> str:
    """``name``, which may be quoted, with a suffix on its last part."""
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def open_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the warehouse folder, or find it there again.

    Without a metastore a new process starts with an empty catalog, although
    the tables of earlier ones still lie in the database's folder. Every
    folder there whose writing was completed is registered as a Parquet table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = spark.sql(f"DESCRIBE DATABASE `{database}`").filter("info_name = 'Location'").first()["info_value"]
    for folder in list_folders(spark, location):
        name = f"`{database}`.`{folder}`"
        if path_exists(spark, f"{location}/{folder}/_SUCCESS") and not table_exists(spark, name):
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}/{folder}'")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise RuntimeError(f"no location for {name}")


def _table_provider(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Type":
            return "managed" if r[1].strip().upper() == "MANAGED" else "external"
    return "managed"
