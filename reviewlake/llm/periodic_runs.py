"""Stretches of a text in which the same words come round again and again, such as looped generator output.

The text is named by a dictionary of basic factors: for each power of two, equal stretches of that many words get the
same number. A stretch that repeats with period q has, by a theorem of Morse and Hedlund, at least one factor of
half the period or more that occurs once in each round. So the next occurrence of some factor, looked for within
twice its length, lies exactly q words on, and three such occurrences in a row form an arithmetic progression with
difference q. Each progression proposes a period, which the same dictionary then extends to both sides in as many
steps as there are lengths.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reviewlake.llm.texts import per_text

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


class Run(NamedTuple):
    """``length`` words from ``start`` on, in which words ``period`` apart are the same."""

    start: int
    length: int
    period: int


def _progressions(gap: np.ndarray, least: int, most: int) -> np.ndarray:
    """Where a factor starts a progression: its next two occurrences follow at the same distance, least < it <= most."""
    at = np.flatnonzero((gap > least) & (gap <= most))
    at = at[gap[at + gap[at]] == gap[at]]
    chained = np.zeros(len(gap), bool)
    chained[at] = True
    before = at - gap[at]
    return at[~((before >= 0) & chained[before] & (gap[before] == gap[at]))]


def _reach(factors: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from (or before) each ``left`` on equal those at ``right``; the longest factors come first."""
    found = np.zeros(len(left), np.int64)
    for power in reversed(range(len(factors))):
        names, width = factors[power], 1 << power
        a, b = (left + found, right + found) if forward else (left - found - width, right - found - width)
        inside = (a >= 0) & (b < len(names))
        found += width * (inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)]))
    return found


def find_runs(words: list[str], rounds: int = 4, least: int = 6) -> list[Run]:
    """All maximal runs of at least ``rounds`` periods (four or more) and ``least`` words, by start, then period."""
    if len(words) < least:
        return []
    numbers: dict[str, int] = {}
    key = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    factors, starts, periods, width = [], [], [], 1
    while True:
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        new = np.append(True, in_order[1:] != in_order[:-1])
        if new.all():  # no stretch of this length occurs twice, so no longer one does
            break
        names = np.empty(len(key), np.int32)
        names[order] = np.cumsum(new)
        factors.append(names)
        gap = np.zeros(len(key), np.int64)
        gap[order[:-1]] = np.where(new[1:], 0, order[1:] - order[:-1])
        heads = _progressions(gap, width if width > 1 else 0, 2 * width)
        starts.append(heads)
        periods.append(gap[heads])
        if 2 * width > len(words):
            break
        key = names[:-width].astype(np.int64) * (len(key) + 1) + names[width:]
        width *= 2
    if not starts:
        return []
    at, period = np.concatenate(starts), np.concatenate(periods)
    start = at - _reach(factors, at, at + period, forward=False)
    end = at + period + _reach(factors, at, at + period, forward=True)
    long = end - start >= np.maximum(least, rounds * period)
    smallest: dict[tuple[int, int], int] = {}
    for s, e, p in zip(start[long].tolist(), end[long].tolist(), period[long].tolist(), strict=True):
        smallest[s, e] = min(p, smallest.get((s, e), p))  # multiples of a period are found as well
    return sorted((Run(s, e - s, p) for (s, e), p in smallest.items()), key=lambda r: (r.start, r.period))


def without_repeats(words: list[str], runs: list[Run]) -> list[str]:
    """The words that stand in no run, or in the first round of every run that they stand in."""
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run.start + run.period:run.start + run.length] = False
    return [w for w, k in zip(words, keep.tolist(), strict=True) if k]


def repetition(docs: DataFrame) -> DataFrame:
    """Number of runs of every whole text, its longest run, and digests of all runs and of the text without repeats.

    Columns: doc_id, n_runs, start, length, period and exponent_milli (thousandths of a round) of the longest run, of
    equal ones the first; runs_sha256 over a line ``start,length,period`` for each run; collapsed_sha256 over the kept
    words joined by blanks. Null, empty and blank texts have no run, null figures and digests of nothing. Repeated rows
    stay repeated. A text is handled in one task, in memory that grows with its number of words.
    """
    def make():
        def apply(text: str) -> tuple:
            words = WORDS.findall(text)
            runs = find_runs(words)
            lines = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
            top = min(runs, key=lambda r: (-r.length, r.start, r.period), default=None)
            figures = (*top, 1000 * top.length // top.period) if top else (None,) * 4
            kept = " ".join(without_repeats(words, runs) if runs else words)
            return (len(runs), *figures, hashlib.sha256(lines.encode()).hexdigest(),
                    hashlib.sha256(kept.encode("utf-8", "surrogatepass")).hexdigest())

        return apply

    return per_text(docs, make, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                                "runs_sha256 string, collapsed_sha256 string")
