"""Scan a wide-column cell store back by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.attributes import cells_by_row
from reviewlake.sinks.cells import read_cells


def scan_cells(spark: SparkSession, store: str, family: str) -> DataFrame:
    """One row per row key with the ``qualifier -> value`` map of family ``family``."""
    return cells_by_row(read_cells(spark, store), family)
