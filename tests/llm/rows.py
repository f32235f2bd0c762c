"""Small tables that the tests build. All texts, people, keys and numbers in them are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts that trip careless code: nothing, blanks only, odd signs, special tokens, very long words.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "'s", "It's Ana's, they'll say we've done.", "ΟΔΟΣ ΣΑΣ", "é é  ﬁ ½ ٣",
             "x <|endoftext|> y <|startoftext|>", "<|endoftext", "中文 字 😀😀 !?", "\x1c a \x85 b ᠎ c", "a" * 5000,
             "word " * 4000, "no-blank/" * 3000, "Tab\tand\r\nline  ends   here ", "\U000e0001  ͸"]


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """A documents table; ids count from 0 unless given."""
    n = len(texts)
    ids = columns.get("doc_id", range(n))
    langs = columns.get("lang", ["en"] * n)
    sources = columns.get("source", ["src0"] * n)
    rows = [(i, t, lang, s, None if t is None else len(t))
            for i, t, lang, s in zip(ids, texts, langs, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def saved(spark: SparkSession, df: DataFrame, folder, name: str = "documents") -> str:
    """Write a table where the jobs look for it, and return the folder."""
    df.write.mode("error").parquet(f"{folder}/{name}.parquet")
    return str(folder)
