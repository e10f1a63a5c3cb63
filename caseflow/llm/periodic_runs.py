"""Finds stretches of a text that repeat the same words over and over, and leaves one round of each.

Words are appended to a search that keeps, for every power of two, the completed blocks of that
many words. A block lies in wait for its own words to come again at two to four times its length.
Where they do, the words around both places are compared; if the equal stretch is as long as the
distance, two equal halves follow each other (a square), and squares with one period that overlap
form a run. Every square holds such a block in its first half, so none is missed."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed

#: Multiplier for the hash of two halves of a block.
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Words appended at once. More take more memory, fewer more steps.
WORDS_AT_ONCE = 1 << 17


class SquareSearch:
    """Runs in a sequence of whole numbers that is appended piece by piece."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.int64)
        #: Per power of two: the first place whose hash is still kept, and the hashes of the stretches from there on.
        self.hashes: list[tuple[int, np.ndarray]] = []
        #: By distance: the latest stretch [distance, start, end) in which each word equals the one that far behind it.
        self.latest: dict[int, list[int]] = {}
        self.squares: list[list[int]] = []

    def append(self, words: np.ndarray) -> None:
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        for stretch in self.latest.values():
            distance, start, end = stretch
            if end + distance == before:
                self._note(stretch, self._last_equal(end, distance))
        level = 0
        while 2 << level <= len(self.words):
            self._advance(level)
            level += 1
        # Later words need the blocks of the last four sizes, and halves for the next power of two.
        for level, (first, kept) in enumerate(self.hashes):
            cut = max(first, (len(self.words) - (6 << level)) & -(1 << level))
            self.hashes[level] = cut, kept[cut - first:]

    def _advance(self, level: int) -> None:
        """Looks for the words of all completed blocks of one size among the stretches that end in new words."""
        size = 1 << level
        if level == len(self.hashes):
            self.hashes.append((0, np.zeros(0, np.uint64)))
        first, kept = self.hashes[level]
        new = first + len(kept)
        if level:
            low, halves = self.hashes[level - 1]
            stop = len(self.words) - size + 1
            added = halves[new - low:stop - low] * MIX + halves[new - low + size // 2:stop - low + size // 2]
            added ^= added >> np.uint64(29)
        else:
            added = (self.words[new:].astype(np.uint64) + np.uint64(1)) * MIX
        kept = np.concatenate([kept, added])
        self.hashes[level] = first, kept
        for back in (2, 3) if level else (1, 2, 3):
            start = max(new, back * size + first)
            places = np.arange(start, first + len(kept))
            blocks = (places & -size) - back * size
            again = np.flatnonzero(kept[start - first:] == kept[blocks - first])
            if len(again):
                self._compare(blocks[again], places[again], size)

    def _compare(self, blocks: np.ndarray, places: np.ndarray, size: int) -> None:
        """Compares the words around blocks and their later copies, unless a known run explains both."""
        if self.squares:
            runs = np.array(self.squares)
            runs = runs[np.argsort(runs[:, 1], kind="stable")]
            ends = runs[:, 2] + runs[:, 0]
            furthest = np.maximum.accumulate(ends)
            # Position of the run that ends last among those up to here.
            last = np.maximum.accumulate(np.where(ends == furthest, np.arange(len(ends)), 0))
            at = np.searchsorted(runs[:, 1], blocks, "right") - 1
            run = last[np.maximum(at, 0)]
            explained = (at >= 0) & (ends[run] >= places + size) & ((places - blocks) % runs[run, 0] == 0)
            blocks, places = blocks[~explained], places[~explained]
        for block, distance in zip(blocks.tolist(), (places - blocks).tolist()):
            known = self.latest.get(distance)
            if known and block < known[2]:
                continue
            stretch = self.latest[distance] = [distance, self._first_equal(block, distance), 0]
            self._note(stretch, self._last_equal(block, distance))

    def _note(self, stretch: list[int], end: int) -> None:
        distance, start, known = stretch
        stretch[2] = end
        if end - start >= distance > known - start:
            self.squares.append(stretch)

    def _first_equal(self, at: int, distance: int) -> int:
        """Start of the stretch before `at` in which every word equals the one `distance` after it."""
        words, step = self.words, 8
        while at and words[at - 1] == words[at - 1 + distance]:
            low = max(0, at - step)
            other = np.flatnonzero(words[low:at] != words[low + distance:at + distance])
            if len(other):
                return low + int(other[-1]) + 1
            at, step = low, step * 2
        return at

    def _last_equal(self, at: int, distance: int) -> int:
        """End of the stretch from `at` on in which every word equals the one `distance` after it."""
        words, step = self.words, 8
        limit = len(words) - distance
        while at < limit and words[at] == words[at + distance]:
            high = min(limit, at + step)
            other = np.flatnonzero(words[at:high] != words[at + distance:high + distance])
            if len(other):
                return at + int(other[0])
            at, step = high, step * 2
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of each run with at least two rounds, in this order."""
        found: dict[tuple[int, int], int] = {}
        for distance, start, end in self.squares:
            place = start, end + distance - start
            found[place] = min(distance, found.get(place, distance))
        return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(words: list, repeats: int = 2, min_length: int = 2) -> list[tuple[int, int, int]]:
    """Runs of a list with at least `repeats` rounds and `min_length` words."""
    search, seen = SquareSearch(), {}
    codes = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    if len(seen) == len(words):
        return []
    for start in range(0, len(codes), WORDS_AT_ONCE):
        search.append(codes[start:start + WORDS_AT_ONCE])
    return [run for run in search.runs() if run[1] >= max(min_length, repeats * run[2])]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat the first round of a run."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def periodic_runs(docs: DataFrame, repeats: int = 4, min_length: int = 6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, runs and collapsed_text for each document.

    A run is a longest stretch of words in which each equals the one a period later, with at least
    `repeats` rounds and `min_length` words; `runs` has start (from 0), length and smallest period of
    each, by start and period. `collapsed_text` joins by single spaces the words that don't just repeat
    the first round of a run. Words are separated by ASCII white space. NULL and empty texts have no
    runs and an empty collapsed text. Repeated rows each get a row; an empty table gives an empty
    result; other columns are ignored."""
    if repeats < 2:
        raise ValueError("a run has at least two rounds")

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            words = (body or "").encode().split()
            runs = runs_of(words, repeats, min_length)
            named = [{"start": start, "length": length, "period": period} for start, length, period in runs]
            rows.append((len(words), named, b" ".join(collapse(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed_text"])

    row = F.col("row")
    return packed(docs, key, text).select(row[key].alias("doc_id"), search(row[text]).alias("found")).select("doc_id", "found.*")
