"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints link when few bits differ. A vantage-point tree splits them by their Hamming
distance to chosen points. Its top levels deal them to shards; by the triangle inequality
a fingerprint can only link into the shards whose distance ranges its own search ball
touches, so it is sent to just those, and every linked pair meets in one shard. Inside a
shard a deeper tree prunes the search the same way. The result is exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed
from caseflow.llm.components import Forest, connected_components
from caseflow.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: The tree's top is fitted to at most this many fingerprints; its shape decides speed, never results.
TREE_SAMPLE = 20_000
#: Fingerprints that a shard should hold, the fewest worth a shard, and the deepest top.
SHARD_SIZE, SMALLEST_SHARD, MAX_DEPTH = 65_536, 2_048, 12
#: Points below which a branch compares all, and comparisons made at once.
LEAF_SIZE, BLOCK = 32, 1 << 21


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text: each bit is the majority among its shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, text_hash, fingerprint) per document; the fingerprint is a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    row = F.col("row")
    return packed(docs, key, text).select(
        row[key].alias("doc_id"), F.xxhash64(row[text]).alias("text_hash"), fingerprint(row[text]).alias("fingerprint"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def grow_tree(points: np.ndarray, depth: int) -> list[tuple[np.uint64, int]]:
    """The tree's top as a heap: node i splits by distance to its vantage point at its limit.

    Nearer points go to child 2i+1, others to 2i+2. Of a few candidates, the vantage point
    whose distances spread most is taken."""
    nodes: list[tuple[np.uint64, int]] = [(np.uint64(0), 32)] * (2**depth - 1)
    parts = {0: points}
    for node in range(len(nodes)):
        part = parts.pop(node, points[:0])
        if len(part):
            spread = [(float(distance(part, p).astype(float).std()), int(p)) for p in part[:: max(1, len(part) // 8)]]
            vantage = np.uint64(max(spread)[1])
            limit = int(np.median(distance(part, vantage)))
            nodes[node] = vantage, limit
            near = distance(part, vantage) <= limit
            parts[2 * node + 1], parts[2 * node + 2] = part[near], part[~near]
    return nodes


def route(points: np.ndarray, nodes: list[tuple[np.uint64, int]], depth: int, radius: int) -> pd.DataFrame:
    """Rows (shard, fingerprint, home): each point's own shard and the later ones within its reach."""
    first = len(nodes)
    out = []
    stack = [(0, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, at, home = stack.pop()
        if not len(at):
            continue
        if node >= first:
            out.append((np.full(len(at), node - first), at, home))
            continue
        vantage, limit = nodes[node]
        d = distance(points[at], vantage).astype(int)
        near, far = d <= limit + radius, d > limit - radius
        stack.append((2 * node + 1, at[near], home[near] & (d[near] <= limit)))
        stack.append((2 * node + 2, at[far], home[far] & (d[far] > limit)))
    shard, at, home = (np.concatenate([part[i] for part in out]) for i in range(3))
    own = np.empty(len(points), int)
    own[at[home]] = shard[home]
    kept = home | (shard > own[at])
    return pd.DataFrame({"shard": shard[kept], "fingerprint": points[at[kept]].view(np.int64), "home": home[kept]})


def link_near(points: np.ndarray, n_home: int, radius: int) -> np.ndarray:
    """Root position of every point after linking all pairs of a home point (the first n_home) and any point."""
    forest = Forest(len(points))
    stack = [(np.arange(n_home), np.arange(len(points)))]
    while stack:
        home, asking = stack.pop()
        if not len(home) or not len(asking):
            continue
        d = distance(points[home], points[home[0]])
        limit = int(np.median(d))
        if len(home) <= LEAF_SIZE or d.max() == limit:
            step = max(1, BLOCK // len(home))
            for start in range(0, len(asking), step):
                some = asking[start:start + step]
                i, j = np.nonzero(distance(points[home][:, None], points[some][None]) <= radius)
                forest.link(home[i], some[j])
            continue
        e = distance(points[asking], points[home[0]]).astype(int)
        stack.append((home[d <= limit], asking[e <= limit + radius]))
        stack.append((home[d > limit], asking[e > limit - radius]))
    return forest.roots()


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at `max_bits` or fewer differing bits.

    `distinct` has each fingerprint once. Links within a shard come as a spanning forest, so
    a dense group gives as many links as it has members, not as many as it has pairs."""
    spark = distinct.sparkSession
    count = distinct.count()
    cores = spark.sparkContext.defaultParallelism
    shards = max(count // SHARD_SIZE, min(count // SMALLEST_SHARD, 8 * cores), 1)
    depth = min(MAX_DEPTH, int(np.ceil(np.log2(shards))))
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).toPandas()["fingerprint"]
    nodes = grow_tree(sample.to_numpy(np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield route(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), nodes, depth, max_bits)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["home", "fingerprint"], ascending=[False, True])
        own = shard["fingerprint"].to_numpy(np.int64)
        roots = link_near(own.view(np.uint64), int(shard["home"].sum()), max_bits)
        linked = roots != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[roots[linked]]})

    dealt = distinct.select("fingerprint").mapInPandas(deal, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, text_hash, component.

    A component is a set of documents that chains of linked fingerprints connect; its id is
    the smallest doc_id in it. `component` tells components apart also where rows of several
    share an id. NULL and empty texts have fingerprint zero and link like any
    other. NULL ids are ignored for component ids, unless a component has no other. Repeated
    rows each get a row; an empty table gives an empty result; other columns are ignored."""
    marked = cut_lineage(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_bits))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id", "component")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash", "component")


def keep_one_per_group(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest id.

    Repeated rows count as copies. Between documents without an id, or with the same one, the
    hash of the text decides. An empty table stays empty."""
    found = near_duplicates(docs, max_bits, shingle_words, key, text)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    first = found.groupBy("component").agg(F.min(order).alias("first")).select("first.id", "first.hash")
    rows = packed(docs, key, text).withColumn("text_hash", F.xxhash64(F.col("row")[text]))
    rows = rows.withColumn("doc_id", F.col("row")[key])
    kept = rows.join(first, rows["doc_id"].eqNullSafe(first["id"]) & (rows["text_hash"] == first["hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
