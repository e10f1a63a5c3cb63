"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean is its source's
target repetition rate, so a source reaches its weight without any per-source
sort, count or sample, and every task decides for its own rows alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed, unpacked, utf8_size
from caseflow.session import cut_lineage

#: A larger mean is drawn as the sum of equal parts of at most this mean, which exp() can hold.
LARGEST_MEAN = 32.0


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                     source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its size, target share and repetition rate.

    The size is the UTF-8 bytes of the texts and one separator per document. `weights` gives
    relative target weights; a source that it lacks gets weight 0. Without `weights`, a source
    weighs its size to the power `smoothing`, which lifts small sources. The rates keep the
    total size as it is. NULL is a source of its own, named by None in `weights`."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(utf8_size(F.col(text)) + 1).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.coalesce(F.try_divide(F.col("weight"), F.col("all_weight")), F.lit(0.0))
    return (sizes.join(F.broadcast(totals)).withColumn("share", share)
            .select("source", "size", "share", (F.col("share") * F.col("all_size") / F.col("size")).alias("rate")))


def poisson_steps(mean: Column) -> Column:
    """Distribution function of a Poisson variable at 0, 1, 2, ... up to a negligible tail."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"),
                        F.concat(state["steps"], F.array(state["sum"] + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that a hash of `parts` decides."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, seed: int = 17,
                key: str = "doc_id", source: str = "source", text: str = "text", numbered: bool = True) -> DataFrame:
    """`docs` repeated to the target weights and put in one global random order.

    With `numbered`, the column `copy` counts each document's copies from 1.
    The draw depends on the seed, the key and the text only, so a rerun or a retried task
    repeats it. Equal rows get equal counts; a NULL key or text is hashed like a value; a
    source of weight 0 disappears; an empty table gives an empty result; an input column
    named `copy` is replaced."""
    rates = repetition_rates(docs, weights, smoothing, source, text)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    # Written first: Spark then knows how small the rates are and sends them to the documents.
    rates = cut_lineage(rates.withColumn("parts", parts).select(
        "source", "parts", poisson_steps(F.col("rate") / F.col("parts")).alias("steps")), "mixing-rates")
    row = F.col("row")
    rows = packed(docs, key, source, text).withColumn("hash", F.xxhash64(F.lit(seed), row[key], row[text]))
    rows = rows.join(rates, row[source].eqNullSafe(F.col("source")))
    rows = rows.withColumn("draws", F.transform(F.sequence(F.lit(1), F.col("parts")), lambda i: uniform(F.col("hash"), i)))
    count = F.aggregate("draws", F.lit(0), lambda total, draw: total + F.size(
        F.filter("steps", lambda step: step <= draw)))
    copies = (rows.select("row", "hash", count.alias("count")).where("count > 0")
              .select("row", "hash", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "hash", "copy")))
    return unpacked(copies.repartition("place").sortWithinPartitions("place"), docs, *["copy"] * numbered)
