"""Load a labelled subgraph from graph exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_graph(spark: SparkSession, source: str, src_label: str, rel_types: list[str], dst_label: str) -> DataFrame:
    """``(src_key, dst_key)`` of relationships of the given types between nodes of the given labels.

    Both ends must exist as nodes with the label; the node checks are semi
    joins, which adaptive execution can split when one node is very popular.
    """
    nodes = spark.read.option("header", True).csv(f"{source}/nodes")
    rels = spark.read.option("header", True).csv(f"{source}/relationships")
    chosen = rels.filter(F.col("type").isin(rel_types) & (F.col("src_label") == src_label)
                         & (F.col("dst_label") == dst_label))
    src_nodes = nodes.filter(F.col("label") == src_label).select(F.col("key").alias("src_key")).distinct()
    dst_nodes = nodes.filter(F.col("label") == dst_label).select(F.col("key").alias("dst_key")).distinct()
    return (chosen.join(src_nodes, "src_key", "left_semi").join(dst_nodes, "dst_key", "left_semi")
            .select("src_key", "dst_key"))
