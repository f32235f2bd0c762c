"""Export warehouse tables to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_for_jdbc(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text (NULL stays NULL); scalar columns unchanged.

    Relational tables have no nested types; JSON text keeps order and repeats
    of arrays (``[]`` for an empty one).
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def export_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to database ``table``; nested values become JSON text first."""
    writer = (flatten_for_jdbc(df).write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
