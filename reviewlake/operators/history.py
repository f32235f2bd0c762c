"""Versions of rows over complete snapshots, each with its period of validity."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = ("valid_from", "valid_to")


def first_history(snapshot: DataFrame, date: datetime.date) -> DataFrame:
    return snapshot.withColumns({"valid_from": F.lit(date), "valid_to": F.lit(None).cast("date")})


def next_history(history: DataFrame, snapshot: DataFrame, key: str, date: datetime.date) -> DataFrame:
    """The history after a complete snapshot of ``date``, no earlier than any before it.

    A row whose columns are all equal to those of its current version keeps it
    (NULL equals NULL). A changed row closes it and starts a new one, a missing
    row closes it. A version that began on the same date is replaced, so a
    snapshot may be delivered again, corrected or not. Only current versions
    are joined; those already closed pass through.
    """
    columns = snapshot.columns
    current = history.filter("valid_to is null").select(F.col(key).alias("key"), F.struct(*history.columns).alias("old"))
    both = current.join(snapshot.select(F.col(key).alias("key"), F.struct(*columns).alias("new")), "key", "full")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = same & has_old & has_new

    def version(side: str, valid_from, valid_to):
        return F.struct(*(F.col(f"{side}.{c}").alias(c) for c in columns), valid_from.alias("valid_from"),
                        valid_to.cast("date").alias("valid_to"))

    began = F.col("old.valid_from")
    kept = F.when(same, version("old", began, F.lit(None))).when(has_old & (began < F.lit(date)), version("old", began, F.lit(date)))
    started = F.when(has_new & ~same, version("new", F.lit(date), F.lit(None)))
    versions = both.select(F.inline(F.array_compact(F.array(kept, started))))
    return history.filter("valid_to is not null").select(*columns, *PERIOD).unionByName(versions)
