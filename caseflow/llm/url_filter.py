"""URL filters: path rules first, then a cascade of Bloom filters over hosts.

A Bloom filter never misses a listed key but also passes some others. The cascade's second
filter holds just those others, the third the listed keys that the second passes, and so on
until no key of the corpus is left in doubt. Because it is built over every host that the
corpus has, its answers are exact there, and pages need no join with a list of hosts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed
from caseflow.session import cut_lineage

BITS_PER_KEY, HASHES = 10, 5
#: A cascade beyond this size is not sent to the tasks; hosts are then matched by a join.
MAX_CASCADE_BYTES = 256 << 20
HALF = 2**31

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A host with a path prefix, like `example.com/en/`, and what to do with the URLs it fits."""

    text: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        rule_host, slash, rest = self.text.partition("/")
        own = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        return own & F.startswith(path, F.lit(slash + rest))


RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)

#: Parts of host names that mark a host as unwanted wherever it is registered.
UNWANTED_LABELS = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def level_hash(key: Column, level: int) -> Column:
    return F.xxhash64(key, F.lit(level))


def passes(filters: list[np.ndarray], hashes: list[pd.Series]) -> np.ndarray:
    """Which keys are listed: those whose first filter that lets them through no more is an even one."""
    listed = np.zeros(len(hashes[0]), bool)
    going = np.ones(len(listed), bool)
    for words, series in zip(filters, hashes):
        h = series.to_numpy(np.int64)
        first, step = h & (HALF - 1), (h >> 32) & (HALF - 1) | 1
        for i in range(HASHES):
            bit = (first + i * step) % (64 * len(words))
            going = going & (words[bit >> 6] >> (bit & 63) & 1).astype(bool)
        listed ^= going
    return listed


def passes_udf(filters: list[np.ndarray]) -> Callable[..., Column]:
    @F.pandas_udf("boolean")
    def test(*hashes: pd.Series) -> pd.Series:
        return pd.Series(passes(filters, list(hashes)))

    return test


@dataclass(frozen=True)
class Cascade:
    """The filters' bits as arrays of 64-bit words; level 0 encodes the listed keys."""

    filters: list[np.ndarray]

    def is_listed(self, key: Column) -> Column:
        if not self.filters:
            return F.lit(False)
        return passes_udf(self.filters)(*(level_hash(key, level) for level in range(len(self.filters))))


def build_cascade(keys: DataFrame, max_bytes: int = MAX_CASCADE_BYTES) -> Cascade | None:
    """A cascade for `keys` (key, listed), each key once; None if it would exceed `max_bytes`.

    Only filter bits come to the driver. The keys in doubt shrink about a hundredfold a level."""
    filters: list[np.ndarray] = []
    inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
    count = inside.count()
    while count:
        level = len(filters)
        n_words = count * BITS_PER_KEY // 64 + 1
        if 8 * (n_words + sum(map(len, filters))) > max_bytes:
            return None
        h = level_hash(F.col("key"), level)
        first, step = h.bitwiseAND(HALF - 1), F.shiftright(h, 32).bitwiseAND(HALF - 1).bitwiseOR(F.lit(1))
        bits = inside.select(F.explode(F.array(*((first + i * step) % (64 * n_words) for i in range(HASHES)))).alias("bit"))
        set_words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
        words = np.zeros(n_words, np.int64)
        words[set_words["word"].to_numpy(np.int64)] = set_words["bits"].to_numpy(np.int64)
        filters.append(words)
        # The keys that this filter lets through by mistake are what the next one encodes.
        doubtful = cut_lineage(outside.where(passes_udf([words])(h)), "cascade-keys")
        inside, outside = doubtful, inside
        count = inside.count()
    return Cascade(filters)


def filter_urls(pages: DataFrame, listed_hosts: DataFrame | None = None, rules: tuple[UrlRule, ...] = RULES,
                key: str = "page_id", url: str = "url", max_bytes: int = MAX_CASCADE_BYTES) -> DataFrame:
    """page_id, host, path, rule, verdict and `listed` for every page.

    The longest fitting rule decides; where none fits, a listed host is blocked and any other
    allowed. `listed_hosts` (host) may name hosts that the pages lack; by default every host
    with an unwanted label is listed. A NULL URL, or one without `://`, has an empty host and
    path and is allowed. Repeated rows each get a row; an empty table gives an empty result;
    other columns are ignored."""
    row = F.col("row")
    host, path = host_and_path(row[url])
    parsed = packed(pages, key, url).select(row[key].alias("page_id"), host.alias("host"), path.alias("path"))
    hosts = parsed.select(F.col("host").alias("key")).distinct()
    if listed_hosts is None:
        keys = hosts.withColumn("listed", F.arrays_overlap(F.split("key", "\\."), F.lit(list(UNWANTED_LABELS))))
    else:
        known = listed_hosts.select(F.col("host").alias("key"), F.lit(True).alias("listed")).distinct()
        keys = hosts.join(known, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    keys = cut_lineage(keys, "hosts")
    cascade = build_cascade(keys, max_bytes)
    if cascade is None:
        judged = parsed.join(keys.withColumnRenamed("key", "host"), "host")
    else:
        judged = parsed.withColumn("listed", cascade.is_listed(F.col("host")))
    longest_first = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    for one in reversed(longest_first):
        fits = one.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, one.text).otherwise(rule), F.when(fits, one.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "listed")
