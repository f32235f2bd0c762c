"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the next one reads it: a lost
executor costs at most one stage. All but the last return the columns of ``documents``. Rows of one stage are found
again by id and a hash of their text, so repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import credentials, languages, near_duplicates, packing, quality
from reviewlake.llm.texts import read_documents
from reviewlake.llm.vocabulary import vocabulary_path
from reviewlake.session import materialize, new_work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _same_text(docs: DataFrame, other: DataFrame):
    return docs["doc_id"].eqNullSafe(other["id"]) & (F.xxhash64(docs["text"]) == other["hash"])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; those without any letter, or without a main language, go."""
    scores = languages.learn(docs.filter(~languages.held_out()))
    found = languages.identify(docs, scores, keep=COLUMNS)
    return found.filter((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= 0.5)).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = quality.judge(docs).filter(~F.col("kept")).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    return docs.join(rejected, _same_text(docs, rejected), "left_anti").select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest id. Documents without an id stay."""
    kept = near_duplicates.near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id").distinct()
    first = docs.select(*COLUMNS).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.select(*COLUMNS).union(docs.filter("doc_id is null").select(*COLUMNS))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    found = credentials.find_secrets(docs).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans").dropDuplicates(["id", "hash"])
    text = F.when(F.col("spans").isNotNull(), credentials.masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return (docs.select(*COLUMNS).join(found, _same_text(docs, found), "left").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("spans").isNotNull(), F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(*COLUMNS))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 ids, as pieces of documents."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    work = new_work_dir(spark, "pipeline")
    docs = read_documents(spark, folder)
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{i}")
    return docs
