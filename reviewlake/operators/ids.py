"""Dense, gap-free numbering of rows in sort order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. For
a dimension of millions of ids (every user of the platform) that task is the
bottleneck and may not fit in memory. Instead rows are range-partitioned and
sorted, written once (so the partitioning is computed exactly once), counted
per partition, and numbered as ``partition offset + position in partition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize


def dense_ids(df: DataFrame, order_by: list[str], id_col: str, work_dir: str,
              start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ascending ``order_by`` order.

    ``df`` should be unique on ``order_by``; ties get distinct ids in an
    arbitrary order. Strings compare by UTF-8 bytes, i.e. by code point.
    """
    # Without an explicit count, adaptive execution may merge adjacent range partitions; order is kept.
    by_range = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ranged = (by_range
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    staged = materialize(ranged, f"{work_dir}/ranged")
    # One row per range partition: a bounded table, safe to broadcast.
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = staged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns],
        (F.lit(start).cast("long") + F.col("_offset") + F.col("_pos")).alias(id_col),
    )
