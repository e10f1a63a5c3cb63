"""License scans: finds licence notices in texts by patience alignment.

Words that occur once in the text and once in the notice anchor the alignment. The longest
run of anchors in the same order is kept, and the gaps between them are aligned the same
way. The share of the notice's words that end up aligned is its coverage. The words that name
the licence and its version must be among them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed
from caseflow.llm.license_notices import NAMING_WORDS, NOTICES

MIN_COVERAGE = 0.8
WORD = re.compile(r"\w+")


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of pairs in order of their first number, the longest run in which the second grows too."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        if pile:
            before[i] = piles[pile - 1]
        tops[pile:pile + 1], piles[pile:pile + 1] = [b], [i]
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def patience(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Aligned positions (text, notice) of equal words, both in order."""
    aligned = []
    stack = [(0, len(text), 0, len(notice))]
    while stack:
        a, a_end, b, b_end = stack.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_notice = Counter(text[a:a_end]), Counter(notice[b:b_end])
        at = {text[i]: i for i in range(a, a_end) if in_text[text[i]] == 1}
        anchors = longest_increasing([(j, at[notice[j]]) for j in range(b, b_end)
                                      if in_notice[notice[j]] == 1 and notice[j] in at])
        if anchors:
            aligned += [(i, j) for j, i in anchors]
            edges = [(b - 1, a - 1), *anchors, (b_end, a_end)]
            stack += [(i + 1, i_end, j + 1, j_end) for (j, i), (j_end, i_end) in zip(edges, edges[1:])]
    return sorted(aligned)


@dataclass(frozen=True)
class Notice:
    """A notice's words, and the positions of those of which any match must have one.

    A match may miss a fixed number of words, so it has at least one of any larger set. The
    longest words are taken, being the rarest in other texts."""

    license: str
    words: list[str]
    may_miss: int
    telling: dict[str, list[int]]
    naming: frozenset[str]

    @classmethod
    def of(cls, license: str, wording: str, min_coverage: float) -> Notice:
        words = WORD.findall(wording.lower())
        may_miss = int((1 - min_coverage) * len(words) + 1e-9)
        telling: dict[str, list[int]] = {}
        for i in sorted(range(len(words)), key=lambda i: (-len(words[i]), i))[:may_miss + 1]:
            telling.setdefault(words[i], []).append(i)
        # The licence's own name gives the version; its zeros are often left out.
        names = NAMING_WORDS | set(WORD.findall(license.lower().replace("-", " "))) - {"0"}
        return cls(license, words, may_miss, telling, frozenset(names & set(words)))


@dataclass(frozen=True)
class Scanner:
    notices: list[Notice]

    def scan(self, text: str | None) -> list[dict]:
        """Notices in a text: licence, coverage and the characters from start to end."""
        lowered = (text or "").lower()
        likely = [notice for notice in self.notices if all(word in lowered for word in notice.naming)
                  and any(word in lowered for word in notice.telling)]
        if not likely:
            return []
        spans = [match.span() for match in WORD.finditer(lowered)]
        words = [lowered[a:b] for a, b in spans]
        places: dict[str, list[int]] = {}
        telling = {word for notice in likely for word in notice.telling}
        for i, word in enumerate(words):
            if word in telling:
                places.setdefault(word, []).append(i)
        found = []
        for notice in likely:
            size, slack = len(notice.words), notice.may_miss
            begins = sorted({i - at for word, ats in notice.telling.items() for i in places.get(word, ()) for at in ats})
            done = -1
            for begin in begins:
                if begin + size // 2 <= done:
                    continue
                first = max(0, begin - slack)
                aligned = patience(words[first:max(0, begin + size + slack)], notice.words)
                named = notice.naming <= {notice.words[at] for _, at in aligned}
                if len(aligned) >= size - slack and aligned and named:
                    start, done = first + aligned[0][0], first + aligned[-1][0]
                    found.append((len(aligned), len(aligned) / size, notice.license, start, done))
        kept: list[tuple] = []
        # Of notices that overlap, the one with most aligned words counts; it quotes the others.
        for one in sorted(found, key=lambda one: (-one[0], -one[1], one[2], one[3])):
            if all(one[4] < other[3] or one[3] > other[4] for other in kept):
                kept.append(one)
        # Lower-casing may lengthen a text; the places are clipped to it.
        return [{"license": name, "coverage": coverage, "start": min(spans[a][0], len(text)), "end": min(spans[b][1], len(text))}
                for _, coverage, name, a, b in sorted(kept, key=lambda one: one[3])]


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, min_coverage: float = MIN_COVERAGE,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice in a document: doc_id, license, coverage, start, end.

    `notices` gives one or more wordings for each licence. Case, punctuation and line breaks
    don't matter. NULL and empty texts have no notice; a notice that comes twice gives two
    rows; repeated documents each give theirs; an empty table gives an empty result; other
    columns are ignored."""
    scanner = Scanner([Notice.of(name, wording, min_coverage)
                       for name, wordings in (notices or NOTICES).items() for wording in wordings])

    @F.pandas_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([scanner.scan(t) for t in texts], dtype=object)

    row = F.col("row")
    return packed(docs, key, text).select(row[key].alias("doc_id"), F.inline(scan(row[text])))
