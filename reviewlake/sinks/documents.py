"""Document files: JSON-lines document collections and search bulk files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every action line of a bulk file starts like this.
ACTION_START = '{"index":{"_index":'


def write_documents(docs: DataFrame, path: str, id_col: str = "_id", doc_col: str = "doc") -> None:
    """Save ``(id, doc json)`` rows as JSON lines, one document per line, keyed by ``_id``.

    The line is the document itself; ``_id`` must already be its key field.
    """
    docs.select(F.col(doc_col).alias("value")).write.mode("errorifexists").text(path)


def read_documents(spark: SparkSession, path: str, id_field: str = "_id") -> DataFrame:
    """Read a JSON-lines document collection back as ``(_id, doc)``."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{id_field}").alias("_id"), F.col("value").alias("doc"))


def bulk_lines(docs: DataFrame, index: str, id_col: str = "id") -> DataFrame:
    """One row per document holding its bulk action line and document line.

    The document is the JSON object of every column, NULL ones omitted and
    arrays and structs nested.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id"))
                                .alias("index")))
    doc = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    return docs.select(F.concat(action, F.lit("\n"), doc).alias("value"))


def write_search_bulk(docs: DataFrame, index: str, target: str, id_col: str = "id", batch: int = 50_000) -> str:
    """Write bulk-index files for ``index`` below ``target``: at most ``batch`` documents per file."""
    path = f"{target.rstrip('/')}/{index}"
    (bulk_lines(docs, index, id_col).write.mode("errorifexists")
     .option("maxRecordsPerFile", batch).text(path))
    return path


def read_search_bulk(spark: SparkSession, path: str) -> DataFrame:
    """Apply bulk files as an index would: ``(index_name, doc_id, doc)``, a later action per id wins.

    The start of an action line separates the records, so each record holds one
    action with its document and a large file can be read in several tasks.
    Quotes inside text values are escaped and cannot look like that start.
    """
    records = (spark.read.option("recursiveFileLookup", "true").text(path, lineSep=ACTION_START)
               .select("value", F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                                         F.monotonically_increasing_id()).alias("place"))
               .filter(F.col("value") != ""))
    action = F.concat(F.lit(ACTION_START), F.substring_index("value", "\n", 1))
    return (records.select(F.get_json_object(action, "$.index._index").alias("index_name"),
                           F.get_json_object(action, "$.index._id").alias("doc_id"),
                           F.split("value", "\n")[1].alias("doc"), "place")
            .groupBy("index_name", "doc_id").agg(F.max_by("doc", "place").alias("doc")))
