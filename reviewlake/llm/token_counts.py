"""Token counts of documents without encoding them: most words are one token, which is proven beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.texts import per_text, read_documents
from reviewlake.llm.vocabulary import Words, once_per_worker, share_vocabulary, vocabulary_path


def whole_tokens(words: Words) -> list[str]:
    """The vocabulary strings that are a pre-token of their own and merge to one token."""
    entries = words.tokenizer.get_vocab(with_added_tokens=False).values()
    texts = (words.tokenizer.decode([i], skip_special_tokens=False) for i in entries)
    return [t for t in texts if "�" not in t and words.settled(t)
            and [p for _, p in words.pieces(t)] == [[t]] and len(words[t]) == 4]


class Counts(dict):
    """Pre-token -> number of its tokens: 1 for the proven whole tokens, merged on demand for the rest."""

    def __init__(self, spec: str, limit: int = 1_000_000):
        super().__init__()
        self.words, self.limit = Words(spec, limit=60_000), limit
        self.whole = dict.fromkeys(whole_tokens(self.words), 1)
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.whole)
        n = len(self.words.merge(word)) // 4
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not self.words.settled(text):
            return len(self.words.tokenizer.encode(text, add_special_tokens=False))
        return sum(1 if special else sum(map(self.__getitem__, words)) for special, words in self.words.pieces(text))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens) of every whole text under a byte-level vocabulary file that keeps blanks.

    Tokens are counted as the tokenizers library gives them without added begin or end tokens; a special token's
    string inside a text is that one token. Null and empty texts have 0 tokens; repeated rows stay repeated.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def make():
        counts = once_per_worker(shared, Counts)
        return lambda text: (len(text.encode()), counts.count(text))

    return per_text(docs, make, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_documents(spark, folder), vocabulary_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
