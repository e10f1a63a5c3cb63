"""Ticket cleaning steps. Each step is a DataFrame -> DataFrame function that
rewrites its fields in place and adds small integer flag columns, so that one
aggregate over the flagged frame yields every quality counter.

Flag columns are named `_f_<counter>__<field>` (per field) or `_f_<counter>`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.strings import null_if_missing, strip_to_null, strip_ws, title_case
from caseflow.functions.values import parse_decimal, parse_positive_id, parse_timestamp
from caseflow.rules import DEFAULT_RULES, EMAIL_PATTERN, FLAG_NO, FLAG_YES, CleaningRules

FLAG_PREFIX = "_f_"


def flag_name(counter: str, field: str | None = None) -> str:
    return f"{FLAG_PREFIX}{counter}" if field is None else f"{FLAG_PREFIX}{counter}__{field}"


def flag_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(FLAG_PREFIX)]


def drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*flag_columns(df))


def _as_int(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _sum_cols(names: Iterable[str]) -> Column:
    cols = [F.col(n) for n in names]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")


# --- missing values ---------------------------------------------------------

def null_missing_tokens(df: DataFrame, fields: Iterable[str] = DEFAULT_RULES.fields) -> DataFrame:
    """Replace missing-value tokens (exact, case-sensitive) by NULL in `fields`;
    fields absent from the frame are skipped."""
    present = [f for f in fields if f in df.columns]
    return df.withColumns({f: null_if_missing(f) for f in present})


# --- keys -------------------------------------------------------------------

def drop_null_keys(df: DataFrame, key: str = DEFAULT_RULES.key) -> DataFrame:
    """Rows whose key is not NULL. A missing key column is an error."""
    require_columns(df, [key])
    return df.filter(F.col(key).isNotNull())


def parse_valid_keys(df: DataFrame, key: str = DEFAULT_RULES.key) -> DataFrame:
    """Rows whose key parses to a positive 64-bit integer, with the key replaced
    by that integer."""
    parsed = parse_positive_id(key)
    return df.withColumn(key, parsed).filter(F.col(key).isNotNull())


def first_line_per_key(df: DataFrame, key: str = DEFAULT_RULES.key,
                       order: tuple = ("batch_no", "line_no"),
                       line: str = "line_no") -> DataFrame:
    """One row per key: the line of its first occurrence in file order and the
    number of later copies.

    A hash aggregate on the key: map-side partial aggregation means a key that
    repeats on millions of lines never lands on one task as rows, only as one
    partial result per map task."""
    first = F.min(F.struct(*[F.col(c) for c in order]))
    return (
        df.groupBy(key)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(
            F.col(key),
            F.col(f"_first.{line}").alias(line),
            (F.col("_n") - 1).alias("later_copies"),
        )
    )


def keep_first_per_key(df: DataFrame, key: str = DEFAULT_RULES.key,
                       order: tuple = ("batch_no", "line_no"),
                       line: str = "line_no") -> DataFrame:
    """Rows that are the first occurrence of their key in file order.

    The survivors are found by `first_line_per_key` (keys only), then matched to
    the full rows on the unique line number, so no task ever holds all the rows
    of a hot key."""
    firsts = first_line_per_key(df.select(key, *order), key, order, line).select(line)
    return df.join(firsts, on=line, how="left_semi")


def dedupe_identical_rows(df: DataFrame, fields: Iterable[str] = DEFAULT_RULES.fields,
                          order: tuple = ("batch_no", "line_no"),
                          line: str = "line_no") -> DataFrame:
    """One row per group of lines equal in every field (NULL equals NULL): the
    first line in file order and the group size."""
    fields = [f for f in fields if f in df.columns]
    first = F.min(F.struct(*[F.col(c) for c in order]))
    return (
        df.groupBy(*fields)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(F.col(f"_first.{line}").alias(line), F.col("copies"))
    )


# --- typed values -------------------------------------------------------------

def coerce_numbers(df: DataFrame, fields: Iterable[str] = DEFAULT_RULES.numeric_fields) -> DataFrame:
    """Text to double for `fields`; flags `conv` where present text did not parse."""
    present = [f for f in fields if f in df.columns]
    parsed = {f: parse_decimal(f) for f in present}
    flags = {flag_name("conv", f): _as_int(F.col(f).isNotNull() & parsed[f].isNull()) for f in present}
    return df.withColumns(flags).withColumns(parsed)


def repair_dates(df: DataFrame, created: str = "ticket_created_date",
                 resolved: str = "ticket_resolved_date") -> DataFrame:
    """Parse both dates; unparsable values become NULL (flag `date_invalid`), and a
    resolved date earlier than creation becomes NULL (flags `date_invalid` and
    `date_corrected`). Needs both columns."""
    require_columns(df, [created, resolved])
    c_ts, r_ts = parse_timestamp(created), parse_timestamp(resolved)
    backwards = c_ts.isNotNull() & r_ts.isNotNull() & (r_ts < c_ts)
    return df.withColumns({
        flag_name("date_invalid", created): _as_int(F.col(created).isNotNull() & c_ts.isNull()),
        flag_name("date_invalid", resolved): _as_int(F.col(resolved).isNotNull() & r_ts.isNull()),
        flag_name("date_corrected"): _as_int(backwards),
    }).withColumns({
        created: c_ts,
        resolved: F.when(~backwards, r_ts),
    })


def validate_emails(df: DataFrame, field: str = "customer_email",
                    pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Keep the trimmed address when it matches `pattern`, else NULL; the row
    stays. Flag `email_invalid` marks NULL results (a NULL input counts)."""
    if field not in df.columns:
        return df
    s = strip_ws(field)
    ok = F.coalesce(s.rlike(pattern), F.lit(False))
    return df.withColumns({
        flag_name("email_invalid"): _as_int(~ok),
        field: F.when(ok, s),
    })


def standardize_flags(df: DataFrame, fields: Iterable[str] = DEFAULT_RULES.flag_fields,
                      yes: tuple = FLAG_YES, no: tuple = FLAG_NO) -> DataFrame:
    """Yes/No flags: trimmed lower-cased synonyms map to Yes or No, other values
    to NULL. Flag `bool` marks present values other than `yes` and `no`."""
    present = [f for f in fields if f in df.columns]
    out, flags = {}, {}
    for f in present:
        k = F.lower(strip_ws(f))
        out[f] = F.when(k.isin(*yes), F.lit("Yes")).when(k.isin(*no), F.lit("No"))
        flags[flag_name("bool", f)] = _as_int(F.col(f).isNotNull() & ~k.isin("yes", "no"))
    return df.withColumns(flags).withColumns(out)


def standardize_categories(df: DataFrame, allowed: dict | None = None,
                           synonyms: dict | None = None) -> DataFrame:
    """Canonical labels: the trimmed lower-cased value is looked up among the
    allowed labels and synonyms; otherwise the trimmed value is title-cased and
    kept. Flag `cat` marks results outside the allowed list."""
    allowed = DEFAULT_RULES.allowed_labels if allowed is None else allowed
    synonyms = DEFAULT_RULES.synonyms if synonyms is None else synonyms
    out, flags = {}, {}
    for f, labels in allowed.items():
        if f not in df.columns:
            continue
        lookup = {label.lower(): label for label in labels}
        lookup.update(synonyms.get(f, {}))
        mapping = F.create_map(*[F.lit(x) for kv in sorted(lookup.items()) for x in kv])
        trimmed = strip_ws(f)
        mapped = F.coalesce(F.try_element_at(mapping, F.lower(trimmed)), title_case(trimmed))
        out[f] = mapped
        flags[flag_name("cat", f)] = _as_int(F.col(f).isNotNull() & ~F.col(f).isin(*labels))
    return df.withColumns(out).withColumns(flags)


def strip_text(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Strip surrounding Unicode white space; values left empty become NULL."""
    present = [f for f in fields if f in df.columns]
    return df.withColumns({f: strip_to_null(f) for f in present})


# --- outliers -----------------------------------------------------------------

def fit_fences(df: DataFrame, ranges: dict | None = None) -> dict:
    """Interquartile fences per measured field, held inside the field's range.

    q1 and q3 interpolate linearly between sorted values (exact `percentile`,
    whose buffer is one count per distinct value, so it stays small for these
    bounded measures). One aggregate pass computes every field; the result is a
    handful of numbers, so it is brought to the driver and applied as literals.
    A field with no values gets no fence."""
    ranges = DEFAULT_RULES.measure_ranges if ranges is None else ranges
    present = [f for f in ranges if f in df.columns]
    if not present:
        return {}
    row = df.agg(*[
        F.percentile(F.col(f), F.array(F.lit(0.25), F.lit(0.75))).alias(f) for f in present
    ]).first()
    fences = {}
    for f in present:
        q = row[f]
        if q is None:
            continue
        q1, q3 = float(q[0]), float(q[1])
        lo_r, hi_r = ranges[f]
        iqr = q3 - q1
        lo = min(max(max(q1 - 1.5 * iqr, lo_r), lo_r), hi_r)
        hi = max(min(min(q3 + 1.5 * iqr, hi_r), hi_r), lo_r)
        fences[f] = (lo, hi)
    return fences


def clip_outliers(df: DataFrame, fences: dict) -> DataFrame:
    """Clip each fenced field to [lo, hi]; NULL stays NULL. Flag `clip` marks
    changed values."""
    out, flags = {}, {}
    for f, (lo, hi) in fences.items():
        if f not in df.columns:
            continue
        c = F.col(f)
        out[f] = F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
        flags[flag_name("clip", f)] = _as_int((c < lo) | (c > hi))
    return df.withColumns(flags).withColumns(out)
