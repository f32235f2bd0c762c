"""Byte-level BPE vocabularies applied word by word, with a bounded cache of words.

Byte-level tokenizers cut a text into pre-tokens (words, numbers, punctuation, blanks) and merge bytes only
inside one of them. A corpus repeats its pre-tokens all the time, so each task merges a pre-token once and
afterwards looks it up. The results are those of the tokenizers library, which does the merging.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: How byte-level vocabularies write the 256 bytes: printable ones as themselves, the others from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TEXT = {b: b for b in _PLAIN} | {
    b: 0x100 + i for i, b in enumerate(x for x in range(256) if x not in set(_PLAIN))}

#: The split pattern of byte-level tokenizers that keep blanks.
BLANK_KEEPING = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Separators that some libraries take as blanks and others do not.
_DOUBTFUL_BLANKS = b"\x1c\x1d\x1e\x1f\x85"


def _western(text: str) -> bool:
    """Whether the text has only Latin-1 signs that every library reads alike."""
    try:
        raw = text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return len(raw.translate(None, _DOUBTFUL_BLANKS)) == len(raw)


def _western_pattern(pattern: str) -> re.Pattern:
    """The split pattern with its letter and number classes written out for Latin-1, which ``re`` runs faster."""
    letters, numbers = ("".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == k) for k in "LN")
    pattern = pattern.replace(r"[\p{L}]", r"\p{L}").replace(r"[\p{N}]", r"\p{N}")
    pattern = pattern.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{numbers}]")
    return re.compile(pattern.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]"))


@functools.cache
def _unsettled() -> re.Pattern:
    """Characters that some Unicode version lacks or libraries take differently as blanks."""
    known = "".join(c if unicodedata.category(c) not in ("Cn", "Co", "Cs") else "\0" for c in map(chr, range(0x110000)))
    spans = [f"\\U{m.start():08x}-\\U{m.end() - 1:08x}" for m in re.finditer(r"\0+", known) if m.start()]
    return re.compile("[" + "".join(spans) + "\\x1c-\\x1f\\x85\\u180e]")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file as a broadcast text, so that executors need no copy of it. A few MB for any corpus."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Words(dict):
    """Pre-token -> its token ids as little-endian 32-bit integers; merged when first asked for."""

    def __init__(self, spec: str, limit: int = 1_000_000):
        super().__init__()
        parts = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.limit = limit
        self._model = self.tokenizer.model
        self._lower = parts["normalizer"] is not None
        first = (parts["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        pattern = first["pattern"]["Regex"] if first else BLANK_KEEPING
        self._split, self._split_western = regex.compile(pattern).findall, _western_pattern(pattern).findall
        added = parts["added_tokens"]
        self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self._marks = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in added) + ")")
        self._mark = min((t["content"][:2] for t in added), default="\0")

    def merge(self, word: str) -> bytes:
        written = word.encode("utf-8").decode("latin-1").translate(_BYTE_TEXT)
        return array("I", [t.id for t in self._model.tokenize(written)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.merge(word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def settled(self, text: str) -> bool:
        """Whether the pre-tokens of the text are the same in every Unicode version."""
        return _western(text) or not _unsettled().search(text)

    def pieces(self, text: str) -> Iterator[tuple[bytes | None, list[str]]]:
        """(ids of a special token or None, pre-tokens of ordinary text), in order."""
        for part in self._marks.split(text) if self._mark in text else (text,):
            if part in self._added:
                yield self._added[part], []
            elif part:
                if self._lower:  # the library lower-cases letter by letter, so a final sigma stays one
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield None, (self._split_western if _western(part) else self._split)(part)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian 32-bit integers."""
        if not self.settled(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(special or b"".join(map(self.__getitem__, words)) for special, words in self.pieces(text))


_kept: dict[int, object] = {}


def once_per_worker(shared, make: Callable[[str], object]):
    """``make(text of the broadcast)``, kept by the Python worker for its later tasks."""
    key = hash((make, shared.value))
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(shared.value)
    return _kept[key]
