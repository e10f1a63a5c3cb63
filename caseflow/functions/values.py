"""Typed parsing of raw text values: decimal numbers, positive ids, timestamps,
right-closed bins and the seeded hash used for reproducible splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.strings import col_, strip_ws

# A finite decimal number: optional sign, digits with an optional fraction (at
# least one digit overall), optional exponent. `inf`, `nan` and `1e` do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
PLAIN_FRACTION_PATTERN = r"^([+-]?[0-9]*)\.[0-9]*$"

LONG_MAX = 9223372036854775807


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text to double when it is a finite decimal number, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_positive_id(c: Column | str) -> Column:
    """Trimmed text to a bigint id: a finite decimal number truncated toward zero
    that lies in [1, 2^63 - 1]; anything else is NULL.

    Integers and plain fractions are truncated on their digits and exponent forms
    through a decimal, so no precision is lost for large ids."""
    s = strip_ws(c)
    whole = F.regexp_extract(s, PLAIN_FRACTION_PATTERN, 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    value = (
        F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))
        .when(s.rlike(PLAIN_FRACTION_PATTERN), whole.try_cast("long"))
        .when(s.rlike(DECIMAL_PATTERN), F.floor(s.try_cast("decimal(38,18)")).try_cast("long"))
    )
    return F.when(s.rlike(DECIMAL_PATTERN) & (value >= 1), value)


DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed `yyyy-MM-dd` (midnight) or `yyyy-MM-dd HH:mm:ss` naming a real
    calendar date and time, as timestamp_ntz; anything else is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DATE_ONLY) | s.rlike(DATE_TIME), s.try_cast("timestamp_ntz"))


def cut(c: Column | str, edges: Sequence[float], labels: Sequence[str],
        include_lowest: bool = False) -> Column:
    """Right-closed bins (a, b]; values outside every bin, and NULL, give NULL.
    With include_lowest the first bin also takes its left edge."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = col_(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = ((c >= lo) if (include_lowest and i == 0) else (c > lo)) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def split_hash(key: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5('<seed>:<key>').
    It depends only on the key and seed, never on partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_cutoff(fraction: float) -> float:
    """Hash values below this fall into the test side."""
    return fraction * float(1 << 32)
