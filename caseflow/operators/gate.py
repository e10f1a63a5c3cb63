"""Junk-text gate for help requests: a request is junk when it has no words,
when fewer than half of its words (counting distinct unknown words) are in the
dictionary, or when none of its words is a support keyword.

The dictionary is a table, joined by broadcast (its size is checked). Each
request's words are exploded and re-aggregated on the request id; when the
requests arrive hash-partitioned by id (after de-duplication) that aggregate
needs no further shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.strings import strip_ws

WORD_PATTERN = r"[a-z']+"
DICTIONARY_BROADCAST_LIMIT = 5_000_000


def words(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def junk_scores(requests: DataFrame, lexicon: DataFrame, id_col: str = "request_id",
                text_col: str = "text") -> DataFrame:
    """(id, n_words, unknown_distinct, known_ratio, junk, is_blank) per input row."""
    lex = lexicon.select(F.lower("word").alias("_w"), F.col("is_keyword").alias("_kw")).groupBy("_w").agg(
        F.max("_kw").alias("_kw"))
    if lex.count() <= DICTIONARY_BROADCAST_LIMIT:
        lex = F.broadcast(lex)
    w = requests.select(F.col(id_col), words(text_col).alias("_words"), blank(text_col).alias("_blank"))
    exploded = w.select(F.col(id_col), F.size("_words").alias("n_words"), "_blank",
                        F.explode_outer(F.array_distinct("_words")).alias("_w"))
    joined = exploded.join(lex, on="_w", how="left")
    per = joined.groupBy(id_col).agg(
        F.first("n_words").cast("int").alias("n_words"),
        F.first("_blank").alias("is_blank"),
        F.count_if(F.col("_w").isNotNull() & F.col("_kw").isNull()).cast("int").alias("unknown_distinct"),
        F.coalesce(F.max(F.col("_kw")), F.lit(False)).alias("_has_kw"),
    )
    ratio = F.when(F.col("n_words") > 0, F.lit(1.0) - F.col("unknown_distinct") / F.col("n_words"))
    return per.select(
        id_col, "n_words", "unknown_distinct", ratio.alias("known_ratio"),
        ((F.col("n_words") == 0) | (ratio < 0.5) | ~F.col("_has_kw")).alias("junk"),
        "is_blank",
    )


def blank(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | (strip_ws(t) == "")


def verdicts(requests: DataFrame, lexicon: DataFrame, id_col: str = "request_id",
             text_col: str = "text") -> DataFrame:
    """(id, verdict): empty for null or blank text, junk when the gate says so,
    else accepted."""
    scores = junk_scores(requests, lexicon, id_col, text_col)
    v = F.when(F.col("is_blank"), F.lit("empty")).when(F.col("junk"), F.lit("junk")).otherwise(F.lit("accepted"))
    return scores.select(id_col, v.alias("verdict"))
