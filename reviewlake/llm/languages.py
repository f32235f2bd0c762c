"""Languages of texts, word by word, so that passages in another language are found and do not mislead.

Each word is scored by its letters for every known language; its script narrows the candidates beforehand. The best
sequence of languages over all words of a text (Viterbi) pays a penalty for each switch, so a single foreign-looking
word does not count as one. The document's language is that of most of its letters.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.texts import read_documents

#: First code points of scripts, with their names; a letter belongs to the last one that starts before it.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "han"), (0xFB00, "other")]
_NAMES = sorted({name for _, name in SCRIPTS})

#: Letter triples are counted in so many cells.
CELL_BITS = 15
#: Documents of each language that the scores are learned from, in expectation.
LEARN_FROM = 2000
#: What a switch costs, as a logarithm of likelihood.
SWITCH = 12.0
UNKNOWN = "und"
_TEXTS = 2000


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lower case, or 0 for what is no letter; place of the script in _NAMES; whether it marks a letter) by code point."""
    lower, script, marks = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8), np.zeros(0x110000, bool)
    for (first, name), (end, _) in zip(SCRIPTS, [*SCRIPTS[1:], (0x110000, "")], strict=True):
        script[first:end] = _NAMES.index(name)
    for i, c in enumerate(map(chr, range(0x110000))):
        if unicodedata.category(c)[0] in "LM":
            lower[i] = ord(small) if len(small := c.lower()) == 1 else i
            marks[i] = unicodedata.category(c)[0] == "M"
    return lower, script, marks


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts of words, ends of words, their scripts, cell of each letter's triple)."""
    lower, script, marks = _letters()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    signs = np.zeros(len(codes) + 2, np.uint32)
    signs[1:-1] = lower[codes]
    marked = marks[codes]
    if marked.any():  # emoji carry marks too, and those belong to no word
        bases = np.maximum.accumulate(np.where(marked, 0, np.arange(len(codes))))
        signs[1:-1][marked & ((signs[1:-1][bases] == 0) | marked[bases])] = 0
    edges = np.flatnonzero((signs[1:] > 0) != (signs[:-1] > 0))
    starts, ends = edges[::2], edges[1::2]
    mixed = signs[:-2] * np.uint32(0x9E3779B1) + signs[1:-1] * np.uint32(0x85EBCA6B) + signs[2:] * np.uint32(0xC2B2AE35)
    cells = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - CELL_BITS)
    return starts, ends, script[codes[starts]], cells[signs[1:-1] > 0]


class Scores:
    """What each language says about a triple of letters, and which scripts it is written in."""

    def __init__(self, languages: list[str], cells: np.ndarray, scripts: np.ndarray):
        """``cells`` and ``scripts`` count letters by language (rows)."""
        self.languages = languages
        likely = np.log(cells + 0.5) - np.log((cells + 0.5).sum(1, keepdims=True))
        self.cells = np.ascontiguousarray(likely.T, np.float32)
        used = scripts >= 0.02 * scripts.sum(1, keepdims=True)
        used[:, ~used.any(0)] = True  # a script that no language uses tells nothing
        self.barred = np.where(used.T, 0, -1e4).astype(np.float32)

    def of_words(self, lengths: np.ndarray, scripts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        return np.add.reduceat(self.cells[cells], begins, axis=0) + self.barred[scripts]


def best_paths(scores: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, the language of each word on the best path. All texts advance together, word by word."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    every = np.concatenate([scores[i] for i in order])
    best = np.zeros(len(every), np.int64)
    stays = np.ones(every.shape, bool)
    state = every[begins]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for t in range(1, lengths[0]):
        at = begins[:active[t]] + t
        state = state[:active[t]]
        best[at - 1] = state.argmax(1)
        switched = state.max(1, keepdims=True) - SWITCH
        stays[at] = state >= switched
        state = np.maximum(state, switched) + every[at]
        done = at[lengths[:active[t]] == t + 1]
        if len(done):
            best[done] = state[-len(done):].argmax(1)
    single = lengths == 1
    best[begins[single]] = every[begins[single]].argmax(1)
    path = best.copy()
    for t in range(lengths[0] - 1, 0, -1):
        at = begins[:active[t]] + t
        path[at - 1] = np.where(stays[at, path[at]], path[at], best[at - 1])
    found: list = [None] * len(scores)
    for i, begin, n in zip(order, begins, lengths, strict=True):
        found[i] = path[begin:begin + n]
    return found


def learn(labelled: DataFrame, each: int = LEARN_FROM) -> Scores | None:
    """Scores from (doc_id, text, lang) rows with a language; about ``each`` of them for each language.

    Rows are chosen by a hash of their id, so the choice is the same in every run. None without any such row.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    names = sorted(counts)
    part = F.element_at(F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, each / counts[n])))), F.col("lang"))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    width = 1 << CELL_BITS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                starts, ends, scripts, cells = _words(text.as_py())
                total = seen.setdefault(lang.as_py(), np.zeros(width + len(_NAMES), np.int64))
                total[:width] += np.bincount(cells, minlength=width)
                total[width:] += np.bincount(scripts, ends - starts, len(_NAMES)).astype(np.int64)
        for lang, total in seen.items():
            full = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(full), pa.string()), pa.array(full, pa.int32()),
                                              pa.array(total[full], pa.int64())], names=["lang", "cell", "n"])

    rows = chosen.select("text", "lang").mapInArrow(run, "lang string, cell int, n long")
    table = np.zeros((len(names), width + len(_NAMES)))
    # At most one row for each language and cell.
    for row in rows.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        table[names.index(row["lang"]), row["cell"]] = row["n"]
    known = table.sum(1) > 0
    if not known.any():
        return None
    return Scores([n for n, k in zip(names, known, strict=True) if k], table[known, :width], table[known, width:])


def identify(docs: DataFrame, scores: Scores | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(lang_pred, score, spans) of every whole text, after the columns to keep.

    ``spans`` lists start, end and language of the passages, in characters. ``lang_pred`` is the language of most
    letters and ``score`` its share of them. A text without a letter, or a null one, is ``und`` with score 0, as is
    every text if nothing was learned. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    given = docs.select(*keep, F.col("text").alias("text_to_read"))
    names = [*keep, "lang_pred", "score", "spans"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                found: list[tuple] = [(UNKNOWN, 0.0, [])] * part.num_rows
                rows, edges, scored = [], [], []
                for i, text in enumerate(part.column(len(keep))):
                    starts, ends, scripts, cells = _words(text.as_py() or "")
                    if len(starts) and model:
                        rows.append(i)
                        edges.append((starts, ends))
                        scored.append(model.of_words(ends - starts, scripts, cells))
                for i, (starts, ends), path in zip(rows, edges, best_paths(scored) if rows else [], strict=True):
                    letters = np.bincount(path, ends - starts, len(model.languages))
                    new = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
                    last = np.concatenate((new[1:] - 1, [len(path) - 1]))
                    spans = [{"start": s, "end": e, "lang": model.languages[k]} for s, e, k in
                             zip(starts[new].tolist(), ends[last].tolist(), path[new].tolist(), strict=True)]
                    found[i] = (model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans)
                lang, score, spans = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                     pa.array(spans, pa.list_(span))], names=names)

    kept = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in given.schema.fields[:-1])
    return given.mapInArrow(
        run, kept + "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")


def held_out() -> Column:
    """A quarter of all ids, which nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, folder)
    found = identify(docs, learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
