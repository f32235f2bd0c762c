"""Encoding and decoding of documents, where passages that documents share are encoded once.

A text is cut where a rolling hash of its last 32 characters has a given form, so a passage is cut alike wherever
it stands. Each Python worker encodes a chunk once and keeps the ids, within a bound; later documents with that
passage only look it up. A cut may fall inside a word. Each join is therefore encoded anew, together with whole
words on both sides, and widened until those words get the same ids as in the chunks.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm.texts import per_text, read_documents
from reviewlake.llm.vocabulary import Words, once_per_worker, share_vocabulary, vocabulary_path

_BLANK = re.compile(r"[ \n\t]")


def cut_points(text: str, bits: int = 10, least: int = 128, most: int = 1 << 16) -> list[int]:
    """Where to cut: on average every ``2 ** bits`` characters, and at least ``most`` characters after the last cut."""
    if len(text) <= least:
        return [len(text)]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled = (codes ^ (codes >> 7)) * np.uint32(0x9E3779B1)
    for k in (1, 2, 4, 8, 16):  # after these steps each value depends on the last 32 characters
        rolled[k:] = rolled[k:] + (rolled[:-k] << np.uint32(k))
    cuts, last = [], 0
    for at in np.flatnonzero((rolled >> np.uint32(32 - bits)) == 0).tolist():
        while at + 1 - last > most:
            cuts.append(last := last + most)
        if at + 1 - last >= least:
            cuts.append(last := at + 1)
    while len(text) - last > most:
        cuts.append(last := last + most)
    return cuts if last == len(text) else [*cuts, len(text)]


class ChunkEncoder:
    """Encodes texts by chunks; ``limit`` bounds the characters of remembered chunks."""

    def __init__(self, spec: str, limit: int = 1 << 25):
        self.words = Words(spec, limit=700_000)
        self.limit, self.held, self.chunks = limit, 0, {}
        self.names = np.arange(self.words.tokenizer.get_vocab_size()).astype(str).tolist()

    def chunk(self, text: str) -> bytes:
        ids = self.chunks.get(text)
        if ids is None:
            if self.held + len(text) > self.limit:
                self.chunks.clear()
                self.held = 0
            ids = self.chunks[text] = self.words.encode(text)
            self.held += len(text)
        return ids

    def join(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> tuple[bytes, str, bytes]:
        """(ids that are final, the text after them, that text's ids)."""
        encode, guard = self.words.encode, 1
        while True:
            blanks = [m.start() for m in _last_blanks(left, guard + 1)]
            begin, inner = (blanks[0], blanks[-1]) if len(blanks) > guard else (0, 0)
            ends = [m.start() for _, m in zip(range(guard + 1), _BLANK.finditer(right), strict=False)]
            end, outer = (ends[-1], ends[0]) if len(ends) > guard else (len(right), len(right))
            old_left, old_right = encode(left[begin:]), encode(right[:end])
            seam = encode(left[begin:] + right[:end])
            if (left_ids.endswith(old_left) and right_ids.startswith(old_right)
                    and seam.startswith(encode(left[begin:inner])) and seam.endswith(encode(right[outer:end]))):
                return left_ids[: len(left_ids) - len(old_left)], left[begin:] + right, seam + right_ids[len(old_right):]
            if not begin and end == len(right):  # nothing is left to widen: all of it was encoded together
                return b"", left + right, seam
            guard *= 4

    def encode(self, text: str) -> bytes:
        """The same ids as those of the whole text, as little-endian 32-bit integers."""
        done, last, (tail, tail_ids) = [], 0, ("", b"")
        for at in cut_points(text):
            chunk = text[last:at]
            ids = self.chunk(chunk)
            final, tail, tail_ids = self.join(tail, tail_ids, chunk, ids) if last else (b"", chunk, ids)
            done.append(final)
            last = at
        return b"".join(done) + tail_ids

    def decode(self, ids: list[int]) -> str:
        return self.words.tokenizer.decode(ids, skip_special_tokens=False)


def _last_blanks(text: str, n: int) -> list[re.Match]:
    """The last n blanks, looked for in ever longer ends of the text."""
    reach = 32 * n
    while True:
        found = list(_BLANK.finditer(text, max(0, len(text) - reach)))
        if len(found) >= n or reach >= len(text):
            return found[-n:]
        reach *= 4


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids array, decoded text) of every whole text under a byte-level vocabulary file.

    The ids are those of the tokenizers library without added begin or end tokens. Null and empty texts have no
    ids and decode to an empty text; repeated rows stay repeated.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def make():
        encoder = once_per_worker(shared, ChunkEncoder)

        def apply(text: str) -> tuple:
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            return ids, encoder.decode(ids)

        return apply

    return per_text(docs, make, "doc_id long, ids array<int>, decoded string")


def document_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    The digests are taken where the ids are made, so that ids and texts need not travel.
    """
    docs = read_documents(spark, folder)
    shared = share_vocabulary(spark, vocabulary_path("word_bpe_49k.json"))

    def make():
        encoder = once_per_worker(shared, ChunkEncoder)

        def apply(text: str) -> tuple:
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            written = " ".join(map(encoder.names.__getitem__, ids))
            return (len(ids), hashlib.sha256(written.encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest())

        return apply

    return per_text(docs, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
