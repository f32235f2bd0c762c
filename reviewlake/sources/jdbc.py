"""Relational database sources: a table, a query run inside the database, or a parallel copy.

These need a reachable database and its JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table``, or the result of ``query`` executed by the database, as a DataFrame."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    return reader.load()


def scan_jdbc_parallel(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries over a numeric ``column``."""
    props = dict(properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def scan_jdbc_by_predicates(spark: SparkSession, url: str, table: str, predicates: list[str],
                            properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with one task per WHERE predicate (for string keys, e.g. hash buckets)."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def import_jdbc(spark: SparkSession, url: str, table: str, out: str, splits: int = 1,
                split_column: str | None = None, bounds: tuple[int, int] | None = None,
                codec: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Copy a database table to Parquet at ``out`` with ``splits`` parallel readers."""
    if splits > 1 and split_column and bounds:
        df = scan_jdbc_parallel(spark, url, table, split_column, bounds[0], bounds[1], splits, properties)
    else:
        df = scan_jdbc(spark, url, table=table, properties=properties)
    writer = df.write.mode("errorifexists")
    if codec:
        writer = writer.option("compression", codec)
    writer.parquet(out)
