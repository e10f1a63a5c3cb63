"""Benchmark decontamination: finds documents that hold a benchmark item, edited or not.

Random walks turn edits into plain differences (the CGK embedding): a walk reads a word, and a
coin that belongs to the word and the step says whether it goes on by one word or two. Two walks
that an inserted or missing word has shifted soon meet again, and then read the same words.
Reading is sampled: only a walk's first few words are looked up. Walks start at every word of an
item and of a document, and are repeated with other coins until nearly all edited copies are met.
Each candidate is verified by its exact edit distance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed
from caseflow.llm.edits import fewest_edits, positions, words_of
from caseflow.session import cut_lineage

MIN_SIMILARITY = 0.8
#: Walks with coins of their own, and the words that one reads at most.
WALKS, MOST_READ = 3, 3
#: Shorter items are looked up by two words of a walk, as three would seldom miss an edit.
LONG_ITEM = 9
#: One or two words are no passage: they come in ordinary text without being copied.
MIN_ITEM_WORDS = 3
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 50_000
#: Words that a task searches at once.
WORDS_AT_ONCE = 1 << 19

MIX = np.uint64(0x9E3779B97F4A7C15)


def extended(mixed: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of stretches of words after one more word each."""
    return (mixed ^ mixed >> np.uint64(29)) * MIX + words.astype(np.uint64)


def likely_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """A bit table that holds all `hashes` and few others, and the shift that finds a hash's place."""
    bits = max(10, (16 * len(hashes)).bit_length())
    shift = np.uint64(64 - bits)
    likely = np.zeros(1 << bits, bool)
    likely[hashes * MIX >> shift] = True
    return likely, shift


@dataclass
class WalkTable:
    """Hashes of the words that walks through items read, in order, and where each walk starts."""

    hashes: np.ndarray
    items: np.ndarray
    begins: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.items, self.begins = self.hashes[order], self.items[order], self.begins[order]


def walk(words: np.ndarray, coins: np.ndarray, number: int, keep: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, place, hash) of the walks from every word, after each word read.

    A walk ends at word 0. `keep` has the tables of likely hashes after each word; other walks end too."""
    start = place = np.nonzero(words)[0]
    mixed = np.zeros(len(start), np.uint64)
    for step in range(MOST_READ):
        word = words[place]
        known = word > 0
        start, place, word = start[known], place[known], word[known]
        mixed = extended(mixed[known], word)
        if step < len(keep):
            likely, shift = keep[step]
            known = likely[mixed * MIX >> shift]
            start, place, word, mixed = start[known], place[known], word[known], mixed[known]
        yield start, place, mixed
        place = place + 1 + (coins[word] >> np.uint32(number * MOST_READ + step) & np.uint32(1))


@dataclass
class ItemIndex:
    """Benchmark items as word codes, and the words that walks through them read."""

    ids: list[int]
    items: list[np.ndarray]
    codes: dict[bytes, int]
    min_similarity: float = MIN_SIMILARITY

    def __post_init__(self) -> None:
        self.masks = [positions(item.tolist()) for item in self.items]
        self.coins = np.random.default_rng(0).integers(0, 2**32, len(self.codes) + 1, np.uint32)
        sizes = np.array([len(item) for item in self.items], np.int64)
        gap = np.zeros(2 * MOST_READ, np.int64)  # walks end between items
        words = np.concatenate([part for item in self.items for part in (item, gap)] or [gap])
        firsts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
        self.tables: list[list[WalkTable]] = []
        self.likely: list[list[tuple[np.ndarray, np.uint64]]] = []
        for number in range(WALKS):
            read = []
            for start, _, mixed in walk(words, self.coins, number, []):
                item = np.searchsorted(firsts, start, "right") - 1
                read.append((mixed, item, start - firsts[item], sizes[item] >= LONG_ITEM))
            (two, item2, begin2, long2), (three, item3, begin3, long3) = read[1:]
            self.tables.append([WalkTable(two[~long2], item2[~long2], begin2[~long2]),
                                WalkTable(three[long3], item3[long3], begin3[long3])])
            self.likely.append([likely_hashes(mixed) for mixed, *_ in read])

    def allowed(self, size: int) -> int:
        """Edits that a copy of an item of `size` words may have."""
        return int((1 - self.min_similarity) * size + 1e-9)

    def search(self, texts: list[list[int]]) -> list[list[tuple[int, int]]]:
        """(item id, edits) of the items found in each text, given as word codes."""
        sizes = np.array([len(text) for text in texts])
        ends = np.cumsum(sizes)
        words = np.array([code for text in texts for code in text] + [0] * 2 * MOST_READ, np.int64)
        places = [np.zeros((0, 3), np.int64)]
        for number, tables in enumerate(self.tables):
            reads = list(walk(words, self.coins, number, self.likely[number]))
            for table, (start, _, mixed) in zip(tables, reads[1:]):
                low, high = (np.searchsorted(table.hashes, mixed, side) for side in ("left", "right"))
                times = high - low
                hit = np.repeat(start, times)
                row = np.arange(len(hit)) - np.repeat(np.cumsum(times) - times - low, times)
                text = np.searchsorted(ends, hit, "right")
                places.append(np.column_stack([text, table.items[row], hit - (ends - sizes)[text] - table.begins[row]]))
        found: list[dict[int, int]] = [{} for _ in texts]
        for text, item, begin in np.unique(np.concatenate(places), axis=0).tolist():
            size = len(self.items[item])
            allowed = self.allowed(size)
            if found[text].get(self.ids[item], allowed + 1) == 0:
                continue
            near = texts[text][max(0, begin - allowed):max(0, begin + size + allowed)]
            edits = fewest_edits(self.masks[item], size, near)
            if edits <= allowed:
                known = found[text].get(self.ids[item], edits)
                found[text][self.ids[item]] = min(known, edits)
        return [sorted(one.items()) for one in found]


def leaks_in(shared: Broadcast[ItemIndex]) -> Callable[[Column], Column]:
    """A function of a text column that gives the items it holds, as array<struct<item_id, edits>>."""

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        own = shared.value
        out, waiting, size = [], [], 0
        code = own.codes.get
        for text in texts:
            waiting.append([code(word, 0) for word in words_of(text or "")])
            size += len(waiting[-1])
            if size >= WORDS_AT_ONCE:
                out += own.search(waiting)
                waiting, size = [], 0
        out += own.search(waiting) if waiting else []
        return pd.Series([[{"item_id": i, "edits": edits} for i, edits in one] for one in out], dtype=object)

    return leaks


def item_indexes(benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, item_key: str = "item_id",
                 text: str = "text") -> Iterator[tuple[Broadcast[ItemIndex], bool]]:
    """The items to search for in each pass, and whether it is the last. Only one pass's items are held at a time."""
    items = benchmark.select(F.col(item_key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == part).toPandas()
        codes: dict[bytes, int] = {}
        coded = [(i, np.array([codes.setdefault(word, len(codes) + 1) for word in words_of(t)], np.int64))
                 for i, t in zip(rows["id"].tolist(), rows["text"])]
        coded = [(i, item) for i, item in coded if len(item) >= MIN_ITEM_WORDS]
        index = ItemIndex([i for i, _ in coded], [item for _, item in coded], codes, min_similarity)
        shared, last = benchmark.sparkSession.sparkContext.broadcast(index), part == passes - 1
        yield shared, last
        if not last:
            shared.destroy()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """(doc_id, item_id, edits): the benchmark items that each document holds.

    An item counts as held if at most a fifth of its words need an edit to match a stretch of
    the text. Unchanged copies of items of three words or more are always found, edited ones
    nearly always; an item of fewer than five words only counts unchanged. In scripts without
    spaces each character is a word. NULL and empty texts hold none; so do all if the benchmark
    is empty; an empty table gives an empty result. Repeated rows each give their finds;
    repeated item ids give their best; other columns are ignored."""
    row = F.col("row")
    found = docs.sparkSession.createDataFrame([], f"doc_id {docs.schema[key].dataType.simpleString()}, item_id long, edits int")
    for shared, last in item_indexes(benchmark, min_similarity):
        leaks = packed(docs, key, text).select(row[key].alias("doc_id"), F.inline(leaks_in(shared)(row[text])))
        found = found.union(leaks if last else cut_lineage(leaks, "leaks"))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                text: str = "text") -> DataFrame:
    """`docs` without the documents that hold a benchmark item, as `find_leaks` finds them.

    Documents with a NULL or empty text stay, and so do repeated rows and all columns. An empty
    table stays empty; an empty benchmark drops nothing."""
    rows = packed(docs, text)
    for shared, last in item_indexes(benchmark, min_similarity):
        rows = rows.where(F.size(leaks_in(shared)(F.col("row")[text])) == 0)
        rows = rows if last else cut_lineage(rows, "unleaked")
    return rows.select("row.*")
