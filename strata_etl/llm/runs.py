"""Stretches of text that repeat themselves, found while words are appended.

A *run* is a longest stretch of words that keeps a smallest period ``q`` (words
``q`` apart are equal). Squares, a stretch twice in a row, lead to the runs:

* When ``size`` words from a multiple of ``size / 2`` are complete, with ``size`` a
  power of two, a *catcher* is placed on this block.
* While the next ``size`` words are appended, it compares the last ``size`` words
  with its block by their fingerprints. The first match lies one period behind
  the block: a square is caught.
* Each size is responsible for periods above half of it. Squares of one period
  from neighbouring catchers merge, and comparing words at both ends gives the run.

A run of four periods or more holds a whole block and its repetition, so none is
missed. At any time two catchers of a size are alive, so the work per word is
one comparison for each and a size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata_etl.llm.words import mix

# A run has this many periods and words at least.
PERIODS = 4
WORDS = 6
# Words that are appended at once; documents of like length share an append.
APPENDED = 1 << 16

REPETITION = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Catchers:
    """The catchers of one block size, with fingerprints of the last ``size`` blocks begun."""

    def __init__(self, size: int):
        self.size, self.step = size, max(1, size // 2)
        self.known = np.zeros(0, dtype=np.uint64)
        self.at = 0
        self.caught: list[tuple[np.ndarray, np.ndarray]] = []

    def advance(self, prints: np.ndarray) -> np.ndarray:
        """Take the fingerprints of the blocks just completed; returns those of blocks twice as long."""
        base = self.at - len(self.known)
        known = np.concatenate([self.known, prints])
        begun = np.arange(self.at, self.at + len(prints))
        latest = (begun - 1) // self.step * self.step
        for block in (latest, latest - self.step) if self.size > 1 else (latest,):
            alive = np.flatnonzero(block >= 0)
            same = alive[known[block[alive] - base] == prints[alive]]
            self.caught.append((block[same], begun[same] - block[same]))
        self.at += len(prints)
        self.known = known[-self.size :]
        return mix(known[: -self.size] * _FACTOR + known[self.size :])

    def stretches(self) -> Iterator[tuple[int, int, int]]:
        """Start, end and period of merged squares that may belong to a run, in order."""
        block, period = (np.concatenate(part) for part in zip(*self.caught))
        order = np.lexsort((period, block))
        block, period = block[order], period[order]
        # A catcher's first match is its period; shorter ones belong to smaller blocks.
        first = np.diff(block, prepend=-1) > 0
        own = first & (2 * period > self.size)
        block, period = block[own], period[own]
        cuts = np.flatnonzero((np.diff(block) != self.step) | (np.diff(period) != 0))
        if not len(block):
            return
        start, period = block[np.concatenate([[0], cuts + 1])], period[np.concatenate([[0], cuts + 1])]
        end = block[np.concatenate([cuts, [len(block) - 1]])] + period + self.size
        # Each end can grow by less than a step, or the next catcher would have seen the square.
        enough = end - start + 2 * (self.step - 1) >= np.maximum(WORDS, PERIODS * period)
        yield from zip(start[enough].tolist(), end[enough].tolist(), period[enough].tolist())


class RunDetector:
    """Finds the runs of a sequence of word numbers with periods up to ``longest``."""

    def __init__(self, longest: int):
        self.words: list[np.ndarray] = []
        self.catchers = [Catchers(1)]
        while self.catchers[-1].size < longest:
            self.catchers.append(Catchers(2 * self.catchers[-1].size))

    def append(self, words: np.ndarray) -> None:
        self.words.append(words)
        prints = mix(words.astype(np.uint64))
        for catchers in self.catchers:
            prints = catchers.advance(prints)

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of every run so far."""
        words = np.concatenate(self.words)
        found = []
        for catchers in self.catchers:
            for start, end, period in catchers.stretches():
                reach = min(catchers.step, start)
                before = words[start - reach : start] != words[start - reach + period : start + period]
                start -= int(np.argmax(before[::-1])) if before.any() else reach
                after = words[end : end + catchers.step]
                after = after != words[end - period : end - period + len(after)]
                end += int(np.argmax(after)) if after.any() else len(after)
                if end - start >= max(WORDS, PERIODS * period):
                    found.append((start, end - start, period))
        return found


def _together(lengths: list[int]) -> Iterator[list[int]]:
    """Texts of like length in groups of about ``APPENDED`` words; those too short for a run are left out."""
    group, size = [], 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if lengths[i] < WORDS:
            continue
        if group and (size + lengths[i] > APPENDED or lengths[i] >= 2 * lengths[group[0]]):
            yield group
            group, size = [], 0
        group.append(i)
        size += lengths[i]
    if group:
        yield group


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, the start, length and period of its runs by start and period."""
    found: list[list] = [[] for _ in texts]
    for group in _together([len(words) for words in texts]):
        detector = RunDetector(len(texts[group[-1]]) // PERIODS)
        numbers: dict[bytes, int] = {}
        starts = []
        at = 0
        for place, i in enumerate(group):
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in texts[i]), np.int64, len(texts[i]))
            # A number that occurs once keeps texts apart.
            ids = np.append(ids, -1 - place)
            for cut in range(0, len(ids), APPENDED):
                detector.append(ids[cut : cut + APPENDED])
            starts.append(at)
            at += len(ids)
        for start, length, period in detector.runs():
            place = int(np.searchsorted(starts, start, side="right")) - 1
            found[group[place]].append((start - starts[place], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, of every run only the first period."""
    if runs:
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def _repetition(texts: pd.Series) -> pd.DataFrame:
    words = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    found = find_runs(words)
    return pd.DataFrame(
        {
            "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found],
            "collapsed": [collapse(*both).decode("utf-8", "surrogatepass") for both in zip(words, found)],
        }
    )


def repetition(text: Column) -> Column:
    """``runs`` of a text's words, by start and period, and ``collapsed``, the text without their repetitions.

    Words are separated by spaces, tabs and line ends and numbered from 0. A null
    text has no words; its collapsed text is empty.
    """
    return F.pandas_udf(_repetition, REPETITION)(text)
