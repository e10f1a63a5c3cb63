"""String column expressions. All are built-in Spark expressions, so they stay in
whole-stage code generation; no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in a raw text field, matched exactly (case and
# surrounding spaces count). These are the usual CSV-reader missing markers.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL when the whole value equals a missing-value token, else unchanged."""
    c = col_(c)
    return F.when(~c.isin(*tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a set trim, no regex)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def strip_to_null(c: Column | str) -> Column:
    """Strip white space; a value left empty becomes NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def title_case(c: Column | str) -> Column:
    """Title case the way a word-wise title would: within each run of letters the
    first is upper case and the rest lower case; other characters stay.
    `web-form` gives `Web-Form`, `o'neil` gives `O'Neil`."""
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col_(c).isNotNull(), F.array_join(cased, ""))


def normalize_text(c: Column | str) -> Column:
    """Lower case, drop URLs (runs from `http` or `www.` to the next white space),
    turn anything but a-z, 0-9 and white space into a space, collapse white space
    and trim."""
    s = F.lower(col_(c))
    s = F.regexp_replace(s, r"(?U)http\S+|www\.\S+", "")
    s = F.regexp_replace(s, r"(?U)[^a-z0-9\s]", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.btrim(s, F.lit(" "))


# Word tokens: maximal runs of two or more Unicode word characters.
TOKEN_PATTERN = r"(?U)\w\w+"


def word_tokens(c: Column | str) -> Column:
    """Lower-cased tokens of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(TOKEN_PATTERN), 0)
