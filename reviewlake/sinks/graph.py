"""Graph exchange files: a node table and a relationship table, as CSV with headers.

nodes:         label, key            (key is the node's identifying property)
relationships: type, src_label, src_key, dst_label, dst_key
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Spark trims what it writes as CSV unless told otherwise, and keys may begin or end with blanks.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_graph(nodes: DataFrame, relationships: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write node and relationship tables below ``target``."""
    nodes.select("label", "key").write.mode(mode).options(**CSV_OPTIONS).csv(f"{target}/nodes")
    (relationships.select("type", "src_label", "src_key", "dst_label", "dst_key")
     .write.mode(mode).options(**CSV_OPTIONS).csv(f"{target}/relationships"))


def friend_graph_tables(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User nodes (key user_id) and FRIEND relationships from the friend graph."""
    nodes = vertices.select(F.lit("User").alias("label"), F.col("user_id").alias("key"))
    src = vertices.select(F.col("id").alias("src"), F.col("user_id").alias("src_key"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("user_id").alias("dst_key"))
    rels = (edges.join(src, "src").join(dst, "dst")
            .select(F.lit("FRIEND").alias("type"), F.lit("User").alias("src_label"), "src_key",
                    F.lit("User").alias("dst_label"), "dst_key"))
    return nodes, rels
