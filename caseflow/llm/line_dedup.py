"""Fuzzy line deduplication: keeps one occurrence of each group of nearly equal lines.

Lines are normalised and get a SimHash fingerprint of their words. Fingerprints that differ
in few bits agree in one of a few blocks, so lines are grouped by block to find candidates.
Candidates are verified by edit similarity, and connected ones form a group, of which the
first occurrence in document order stays. Texts travel only for candidates."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed
from caseflow.llm.components import Forest, connected_components
from caseflow.llm.edits import WORD_BYTES, similarity
from caseflow.session import cut_lineage

MIN_SIMILARITY = 0.8
#: Differing bits that are surely found: one less than there are blocks.
MAX_BITS = 3
BLOCKS = MAX_BITS + 1
BLOCK_BITS = 64 // BLOCKS
#: Lines that one task compares by fingerprint, and that one compares by text.
GROUP_LINES, PART_LINES = 65_536, 4_096

#: Lines whose fingerprints are counted together, as each word takes 64 bytes there.
LINES_AT_ONCE = 1_024

#: Two ways to deal a mark's bits to BLOCKS blocks: side by side, and in turn. Near marks agree in a block of each.
SIDE_BY_SIDE = [(2**BLOCK_BITS - 1) << i * BLOCK_BITS for i in range(BLOCKS)]
IN_TURN = [sum(1 << bit for bit in range(i, 64, BLOCKS)) for i in range(BLOCKS)]

DIGITS = bytes.maketrans(b"123456789", b"000000000")


def normalised(line: str) -> list[bytes]:
    """Lower-case words without punctuation, every digit the same."""
    return line.lower().encode().translate(WORD_BYTES).translate(DIGITS).split()


def fingerprints(digests: bytes, sizes: np.ndarray) -> list[int]:
    """SimHash of each line from its words' 64-bit digests: the bits set in over half of them.

    A word's bits take a byte each, eight to a number, so one addition counts eight bits.
    Lines are cut into pieces of 255 words, whose counts surely fit a byte."""
    lanes = np.unpackbits(np.frombuffer(digests, np.uint8)).view(np.uint64).reshape(-1, 8)
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(np.cumsum(sizes) - sizes - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    counts = np.column_stack([np.add.reduceat(lane, cuts) for lane in lanes.T])
    sums = np.add.reduceat(counts.view(np.uint8), first, axis=0, dtype=np.int32)
    return np.packbits(2 * sums > sizes[:, None], axis=1).view(">i8")[:, 0].tolist()


def line_marks(texts: pd.Series) -> list[list[dict]]:
    """For each text, its lines with a word: number, hash and fingerprint."""
    digests, sizes, owner, number, hashes = [], [], [], [], []
    for i, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            own = normalised(line)
            if own:
                digests.append(b"".join(map(xxhash.xxh64_digest, own)))
                sizes.append(len(own))
                owner.append(i)
                number.append(at)
                hashes.append(xxhash.xxh64_intdigest(b" ".join(own)))
    out: list[list[dict]] = [[] for _ in texts]
    marks: list[int] = []
    for low in range(0, len(sizes), LINES_AT_ONCE):
        part = slice(low, low + LINES_AT_ONCE)
        marks += fingerprints(b"".join(digests[part]), np.array(sizes[part]))
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    for i, at, line_hash, mark in zip(owner, number, signed, marks):
        out[i].append({"line_no": at, "line_hash": line_hash, "mark": mark})
    return out


def near_marks(marks: np.ndarray, block: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Root position of each line after linking those with an equal block and near marks."""
    forest = Forest(len(marks))
    order = np.lexsort((marks, block))
    equal = marks[order][1:] == marks[order][:-1]
    forest.link(order[1:][equal], order[:-1][equal])
    order = order[np.append(True, ~equal)]  # equal marks are linked; one of each is left to compare
    marks, block = marks[order], block[order]
    ends = np.searchsorted(block, block, side="right")
    at, apart = np.arange(len(order)), 1
    while len(at := at[at + apart < ends[at]]):  # those whose block reaches that far
        near = at[np.bitwise_count(marks[at] ^ marks[at + apart]) <= max_bits]
        forest.link(order[near], order[near + apart])
        apart += 1
    return forest.roots()


def candidate_links(lines: DataFrame) -> DataFrame:
    """(a, b): hashes of lines whose marks are near, as a spanning forest of each block group."""
    count = lines.count()
    coarse = max(0, min(BLOCK_BITS, int(np.ceil(np.log2(max(1, count / GROUP_LINES)))) + 3))
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("mark", i * BLOCK_BITS).bitwiseAND(
        2**BLOCK_BITS - 1).alias("value")) for i in range(BLOCKS)))
    rows = lines.select("line_hash", "mark", F.inline(blocks))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["line_hash"].to_numpy(np.int64)
        roots = near_marks(rows["mark"].to_numpy(np.int64).view(np.uint64), rows["value"].to_numpy(np.int64))
        linked = roots != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[roots[linked]]})

    group = F.shiftright("value", BLOCK_BITS - coarse).alias("group")
    return rows.groupBy("block", group).applyInPandas(link, "a long, b long")


def similar_lines(rows: pd.DataFrame, min_similarity: float) -> pd.DataFrame:
    """(a, b): hashes of lines of one component whose marks are near and whose words are similar.

    If the rows are of two parts, only lines of different parts are compared; those of the same
    part meet in that part's own task."""
    rows = rows.sort_values(["component", "line_hash"])
    hashes, marks = rows["line_hash"].to_numpy(np.int64), rows["mark"].to_numpy(np.int64).view(np.uint64)
    words = [normalised(line) for line in rows["line"]]
    sizes, part = np.array(list(map(len, words))), rows["own"].to_numpy(int)
    # One bit for each word's hash: bits that only one of two lines has cost at least an edit each.
    bits = np.array([reduce(or_, (1 << (hash(word) & 63) for word in own), 0) for own in words], np.uint64)
    component = rows["component"].to_numpy(np.int64)
    begins = np.searchsorted(component, component).tolist()
    between = part.min() != part.max()
    forest = Forest(len(rows))
    for i, begin in enumerate(begins):
        if begin == i:
            continue
        before = slice(begin, i)
        longer = np.maximum(sizes[before], sizes[i])
        edits = np.maximum(np.bitwise_count(bits[before] & ~bits[i]), np.bitwise_count(bits[i] & ~bits[before]))
        likely = np.maximum(edits, longer - np.minimum(sizes[before], sizes[i])) <= (1 - min_similarity) * longer + 1e-9
        if between:
            likely &= part[before] != part[i]
        near = begin + np.nonzero(likely & (np.bitwise_count(marks[before] ^ marks[i]) <= MAX_BITS))[0]
        while len(near := near[forest.root(near) != forest.root(np.array([i]))]):
            if similarity(words[i], words[near[0]]) >= min_similarity:
                forest.link(near[:1], np.array([i]))
            near = near[1:]
    roots = forest.roots()
    linked = roots != np.arange(len(rows))
    return pd.DataFrame({"a": hashes[linked], "b": hashes[roots[linked]]})


def meeting_places(lines: DataFrame, blocks: list[int]) -> DataFrame:
    """`lines` with a component of at most PART_LINES lines as they are, others once for each block of their mark.

    There `component` stands for the lines of the component that agree in that block. Near marks agree
    in one, so near lines still meet, and a line has BLOCKS copies however large its component is."""
    large = lines.groupBy("component").count().where(F.col("count") > PART_LINES)
    masks = np.array(blocks, np.uint64).view(np.int64).tolist()
    dealt = F.array(*(F.xxhash64("component", F.lit(i), F.col("mark").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)))
    places = F.when(F.col("count").isNull(), F.array("component")).otherwise(dealt)
    return lines.join(F.broadcast(large), "component", "left").select(
        F.explode(places).alias("component"), *[name for name in lines.columns if name != "component"])


def verified_links(lines: DataFrame, small_groups: int, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(a, b) for `lines` (component, line_hash, mark, line) whose words are similar enough.

    A component may be of any size: of a large one, only lines that agree in a block of their marks are
    compared, and if those are many, only such that also agree in a block of the other kind. What is still
    large is cut into parts, and each task compares two parts. Small ones are compared many to a task."""
    lines = meeting_places(meeting_places(lines, SIDE_BY_SIDE), IN_TURN)
    parts = lines.groupBy("component").agg(F.ceil(F.count("*") / PART_LINES).cast("int").alias("parts")).where("parts > 1")
    rows = lines.join(F.broadcast(parts), "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("line_hash"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    large = F.col("parts") > 1
    group = F.when(large, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(small_groups)))
    return rows.groupBy(large.alias("large"), group.alias("group"), F.least("own", "other").alias("low"),
                        F.greatest("own", "other").alias("high")).applyInPandas(
        lambda rows: similar_lines(rows, min_similarity), "a long, b long")


def dedupe_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text without repeated lines, n_lines and n_removed for every document.

    The occurrence with the smallest doc_id, then the lowest line number, stays. Lines
    without a word always stay. Documents without an id come last in that
    order. Equal rows are treated alike. A NULL text stays NULL with no lines; an empty
    table gives an empty result; other columns are ignored."""

    @F.pandas_udf("array<struct<line_no: int, line_hash: long, mark: long>>")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series(line_marks(texts), dtype=object)

    row = F.col("row")
    keyed = packed(docs, key, text).select(row[key].alias("doc_id"), row[text].alias("text"),
                                           F.xxhash64(row[text]).alias("text_hash"))
    lines = cut_lineage(keyed.select("doc_id", "text_hash", F.inline(marks("text"))), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line_no")
    distinct = cut_lineage(lines.groupBy("line_hash").agg(
        F.min(place).alias("first"), F.min("mark").alias("mark"), F.count("*").alias("times")), "distinct-lines")
    near = connected_components(candidate_links(distinct))
    near = cut_lineage(distinct.join(near, distinct["line_hash"] == near["node"]).select(
        "component", "line_hash", "mark", "first"), "candidate-lines")
    asked = near.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list(F.struct(
        "component", "line_hash", "mark", "first.line_no")).alias("asked"))
    found = keyed.join(asked, keyed["doc_id"].eqNullSafe(asked["doc_id"]) & (keyed["text_hash"] == asked["text_hash"])).select(
        F.split("text", "\n").alias("lines"), F.explode("asked").alias("line")).select(
        "line.component", "line.line_hash", "line.mark", F.get("lines", F.col("line.line_no")).alias("line"))
    found = cut_lineage(found, "candidate-texts")  # read several times, to count lines and to compare them
    groups = connected_components(verified_links(found, 1 + near.count() // PART_LINES, min_similarity))
    # Only lines that come again, as they are or nearly, have anything to lose.
    again = distinct.join(groups, distinct["line_hash"] == groups["node"], "left").where("times > 1 or node is not null")
    again = again.select("line_hash", "first", F.coalesce("component", "line_hash").alias("component"))
    kept = again.groupBy("component").agg(F.min("first").alias("kept"))
    again = cut_lineage(again.join(kept, "component").select("line_hash", "kept"), "repeated-lines")
    removed = lines.join(again, "line_hash").where(place != F.col("kept")).groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("removed")).withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    removed = cut_lineage(removed, "removed-lines")
    joined = keyed.join(removed, keyed["doc_id"].eqNullSafe(removed["id"]) & (keyed["text_hash"] == removed["hash"]), "left")
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("removed", at))
    return joined.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
