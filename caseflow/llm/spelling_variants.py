"""Groups words with the more common spelling that is one edit away.

Every word's possible edits are looked up in Bloom filters of the vocabulary, so only the few
edits that may be words themselves are shuffled to an exact join with it. The filters hold one
word length each, so that an edit is looked for only among words of its own length. They are
broadcast in passes of bounded size, however large the vocabulary is."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.session import cut_lineage

#: A letter of the Latin alphabet, plain or with a mark (and the two signs between those).
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"

#: Bits of filter for each word, blocks of a filter that one task builds, and bytes of filters that are broadcast at once.
BITS_PER_WORD, SLICE_BLOCKS, PASS_BYTES = 20, 1 << 10, 128 << 20
#: Edits that a task holds in memory at a time.
EDITS_AT_ONCE = 1 << 21

#: Odd factors of a position in a word and of the final mixing.
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Factors of a block's eight lanes: those of Parquet's split-block Bloom filters.
LANES = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)


def lower_ascii(word: Column) -> Column:
    """`word` with A-Z in lower case and all other letters as they are."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) for each unbroken run of letters in the whole texts, A-Z in lower case; none for a NULL text."""
    runs = docs.select(docs[key].alias("doc_id"), F.explode(F.regexp_extract_all(docs[text], F.lit(LETTERS), 0)).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


# --- hashes of words and of their edits ---------------------------------------------

def powers(size: int) -> np.ndarray:
    """BASE to the power 0, 1, ... size, modulo 2^64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)], dtype=np.uint64)


def letters_of(words: pd.Series) -> np.ndarray:
    """One row of code points per word; the words are of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def mixed(sums: np.ndarray) -> np.ndarray:
    """Spreads sums of letters over all 64 bits."""
    sums = (sums ^ sums >> np.uint64(32)) * np.uint64(MIX)
    sums = (sums ^ sums >> np.uint64(32)) * np.uint64(MIX)
    return sums ^ sums >> np.uint64(32)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    return mixed((letters * powers(letters.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


@F.pandas_udf(T.LongType())
def word_hash(words: pd.Series) -> pd.Series:
    found = np.zeros(len(words), np.int64)
    for _, at in words.groupby(words.str.len().to_numpy()).indices.items():
        found[at] = word_hashes(letters_of(words.iloc[at])).view(np.int64)
    return pd.Series(found)


# --- blocked filters ------------------------------------------------------------------
#
# A filter consists of blocks with eight lanes of 32 bits. A word sets one bit in each lane of one block.

def blocks_for(words: int) -> int:
    return max(1, -(-words * BITS_PER_WORD // 256))


def _places(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)


def build_slice(hashes: np.ndarray, blocks: int, first: int = 0) -> np.ndarray:
    """The blocks from `first` on of a filter with so many, for words that all fall into this slice."""
    lanes = np.zeros((min(SLICE_BLOCKS, blocks - first), 8), np.uint32)
    places, low = _places(hashes, blocks) - np.uint64(first), hashes.astype(np.uint32)
    for lane, factor in enumerate(LANES):
        np.bitwise_or.at(lanes[:, lane], places, np.uint32(1) << (low * factor >> np.uint32(27)))
    return lanes


@dataclass(frozen=True)
class Filter:
    """Some blocks of a filter: those from `first` on."""

    blocks: int
    first: int
    lanes: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be in these blocks: all that are, and about one in 5,000 others."""
        places = _places(hashes, self.blocks).astype(np.int64) - self.first
        at = np.flatnonzero((places >= 0) & (places < len(self.lanes)))
        places, low = places[at], hashes[at].astype(np.uint32)
        for lane, factor in enumerate(LANES):
            found = self.lanes[places, lane] >> (low * factor >> np.uint32(27)) & np.uint32(1) == 1
            at, places, low = at[found], places[found], low[found]
        return at


def _slice_of(group: pd.DataFrame) -> pd.DataFrame:
    size, blocks, number = (int(group[name].iat[0]) for name in ("size", "blocks", "slice"))
    lanes = build_slice(group["hash"].to_numpy().view(np.uint64), blocks, number * SLICE_BLOCKS)
    return pd.DataFrame({"size": [size], "slice": [number], "lanes": [lanes.tobytes()]})


# --- edits ----------------------------------------------------------------------------

def deletions(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word and position of each way to leave out a letter; of a run of equal letters only the last."""
    size = letters.shape[1]
    weights = powers(size)[:-1]
    before = np.zeros((len(letters), size), np.uint64)
    np.cumsum((letters * weights)[:, :-1], axis=1, out=before[:, 1:])
    after = np.zeros_like(before)
    after[:, :-1] = np.cumsum((letters[:, 1:] * weights[:-1])[:, ::-1], axis=1)[:, ::-1]
    apart = np.ones(letters.shape, bool)
    apart[:, :-1] = letters[:, 1:] != letters[:, :-1]
    word, place = np.nonzero(apart)
    return mixed((before + after)[word, place]), word, place


def replacements(letters: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word, position and new letter of each way to put in a letter that is later in the alphabet."""
    weights = powers(letters.shape[1])[:-1]
    word, place, letter = np.nonzero(alphabet > letters[:, :, None])
    change = (alphabet[letter] - letters[word, place]) * weights[place]
    return mixed((letters * weights).sum(axis=1, dtype=np.uint64)[word] + change), word, place, letter


def possible_neighbours(words: pd.Series, alphabet: np.ndarray, filters: dict[int, Filter]) -> Iterator[pd.DataFrame]:
    """(at, edit) for each edit that a filter may hold, where `at` is the word's position in `words`.

    `filters` has one for each word length. Insertions aren't tried: the longer word of such a pair
    finds the shorter by a deletion."""
    def held(size: int, hashes: np.ndarray) -> np.ndarray:
        return filters[size].may_hold(hashes) if size in filters else np.zeros(0, np.int64)

    for size, at in words.groupby(words.str.len().to_numpy()).indices.items():
        step = max(1, EDITS_AT_ONCE // (size * len(alphabet)))
        for start in range(0, len(at), step):
            own = at[start:start + step]
            letters = letters_of(words.iloc[own])
            edits = []
            hashes, word, place = deletions(letters)
            for i in held(size - 1, hashes):
                text = words.iat[own[word[i]]]
                edits.append((own[word[i]], text[:place[i]] + text[place[i] + 1:]))
            hashes, word, place, letter = replacements(letters, alphabet)
            for i in held(size, hashes):
                text = words.iat[own[word[i]]]
                edits.append((own[word[i]], text[:place[i]] + chr(alphabet[letter[i]]) + text[place[i] + 1:]))
            yield pd.DataFrame(edits, columns=["at", "edit"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): the pairs of a vocabulary (word, n) that are one edit apart, each once.

    An edit is one inserted, deleted or replaced code point. Words must be distinct and not NULL."""
    spark = vocabulary.sparkSession
    hashed = vocabulary.select("word", "n", F.length("word").alias("size"), word_hash("word").alias("hash"))
    hashed = cut_lineage(hashed, "vocabulary")
    blocks = {row["size"]: blocks_for(row["count"]) for row in hashed.groupBy("size").count().collect()}
    letters = hashed.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''")
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters.collect()), np.uint64)
    if not blocks:
        return hashed.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))
    blocks_of = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in blocks.items() for x in pair]), F.col("size").cast("long"))
    place = F.shiftright(F.shiftrightunsigned("hash", 32) * F.col("blocks"), 32)
    sliced = hashed.select("size", "hash", blocks_of.alias("blocks")).withColumn("slice", F.floor(place / SLICE_BLOCKS))

    # Each pass takes neighbouring slices that fit its room, so a filter can be spread over several passes.
    slices = [(size, number) for size in sorted(blocks) for number in range(-(-blocks[size] // SLICE_BLOCKS))]
    at_once = max(1, PASS_BYTES // (SLICE_BLOCKS * 32))
    found = None
    for start in range(0, len(slices), at_once):
        chosen = slices[start:start + at_once]
        ranges = {size: [number for own, number in chosen if own == size] for size, _ in chosen}
        wanted = reduce(or_, [(F.col("size") == size) & F.col("slice").between(own[0], own[-1]) for size, own in ranges.items()])
        built = sliced.where(wanted).groupBy("size", "slice").applyInPandas(_slice_of, "size int, slice long, lanes binary").collect()
        parts = {(row["size"], row["slice"]): row["lanes"] for row in built}
        empty = bytes(SLICE_BLOCKS * 32)
        filters = spark.sparkContext.broadcast({
            size: Filter(blocks[size], own[0] * SLICE_BLOCKS, np.frombuffer(
                b"".join(parts.get((size, number), empty) for number in own), np.uint32).reshape(-1, 8))
            for size, own in ranges.items()})

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for edits in possible_neighbours(batch["word"], alphabet, filters.value):
                    own = batch.iloc[edits["at"]]
                    yield pd.DataFrame({"word": own["word"].to_numpy(), "n": own["n"].to_numpy(), "edit": edits["edit"].to_numpy()})

        reached = {size + more for size in ranges for more in (0, 1)}
        probed = hashed.where(F.col("size").isin(reached)).select("word", "n").mapInPandas(probe, "word string, n long, edit string")
        probed = cut_lineage(probed, "edits")
        filters.unpersist()
        found = probed if found is None else found.union(probed)
    words = hashed.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.join(words, found["edit"] == words["other"]).select("word", "n", "other", "other_n")


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word that is long and frequent enough.

    `n` counts the rows with the word, `n_near` the words one edit away. `form` is the most frequent of
    these (the first in code-point order among equals) if it is at least `ratio` times as frequent, else
    NULL; `root` follows forms to the last one. NULL words and other columns are ignored, and an empty
    table gives an empty result. The number of rows of a word doesn't matter: they are counted before the shuffle."""
    if ratio < 2 or min_length < 2 or min_count < 1:
        raise ValueError("ratio and min_length must be at least 2, min_count at least 1")
    counted = words.select(words[word].alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    vocabulary = cut_lineage(counted, "words")
    pairs = cut_lineage(near_words(vocabulary), "pairs")

    rows = vocabulary.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    rows = rows.union(pairs).union(pairs.select("other", "other_n", "word", "n"))
    nearest = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("rank"), "other")))
    grouped = rows.groupBy("word", "n").agg(F.count("other").alias("n_near"), nearest.alias("nearest"))
    has_form = -F.col("nearest.rank") >= ratio * F.col("n")
    grouped = cut_lineage(grouped.select(
        "word", F.when(has_form, F.col("nearest.other")).alias("form"), "n", "n_near",
        F.when(has_form, -F.col("nearest.rank")).alias("form_n")), "forms")

    # Each form is `ratio` times as frequent as its word, which bounds the steps to a root; every join doubles them.
    roots = grouped.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
