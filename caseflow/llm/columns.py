"""Small helpers shared by the text operators: words, free column names, batches of strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns for the six ASCII white-space characters that separate words, and for any other character.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"


def words_of(text: Column) -> Column:
    """Words of a text, split at ASCII white space; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def utf8_size(text: Column) -> Column:
    """UTF-8 bytes of a text as a long; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """`docs` as one struct column `row`, so that no name in it can clash with an operator's own."""
    missing = [name for name in needed if name not in docs.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return docs.select(F.struct("*").alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of `docs` followed by `added`; an input column with an added name is replaced."""
    taken = {name.lower() for name in added}
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() not in taken]
    return rows.select(*kept, *added)
