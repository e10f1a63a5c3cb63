"""Reference SQL (DuckDB dialect) for the ticket cleaning, stated independently
of the Spark plan so tests can compare the two. Tables are referenced by name
(`tickets_raw`), registered as views by the caller.

`CLEAN_TICKETS_SQL` is one SELECT returning the cleaned ticket table; the other
constants reuse it as a common table expression."""

from __future__ import annotations

from caseflow.functions.strings import MISSING_TOKENS, WHITE_SPACE
from caseflow.functions.values import DATE_ONLY, DATE_TIME, DECIMAL_PATTERN, INTEGER_PATTERN
from caseflow.rules import (
    ALLOWED_LABELS, EMAIL_PATTERN, FLAG_NO, FLAG_YES, MEASURE_RANGES, SYNONYMS,
    TICKET_FIELDS,
)


def sql_q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


SQL_TOKENS = ", ".join(sql_q(t) for t in MISSING_TOKENS)
SQL_WS = sql_q(WHITE_SPACE)


def sql_tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({SQL_TOKENS}) THEN NULL ELSE {c} END"


def sql_strip(c: str) -> str:
    return f"trim({c}, {SQL_WS})"


def sql_strip_null(c: str) -> str:
    return f"nullif({sql_strip(c)}, '')"


def sql_dec(c: str) -> str:
    s = sql_strip(c)
    return f"CASE WHEN regexp_matches({s}, {sql_q(DECIMAL_PATTERN)}) THEN TRY_CAST({s} AS DOUBLE) END"


def sql_id(c: str) -> str:
    s = sql_strip(c)
    whole = f"regexp_extract({s}, '^([+-]?[0-9]*)\\.[0-9]*$', 1)"
    value = (
        f"CASE WHEN regexp_matches({s}, {sql_q(INTEGER_PATTERN)}) THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN regexp_matches({s}, '^[+-]?[0-9]*\\.[0-9]*$') "
        f"THEN TRY_CAST(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS BIGINT) "
        f"WHEN regexp_matches({s}, {sql_q(DECIMAL_PATTERN)}) AND abs(TRY_CAST({s} AS DOUBLE)) < 9.2e18 "
        f"THEN CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END"
    )
    return f"CASE WHEN regexp_matches({s}, {sql_q(DECIMAL_PATTERN)}) AND ({value}) >= 1 THEN ({value}) END"


def sql_ts(c: str) -> str:
    s = sql_strip(c)
    return (
        f"CASE WHEN regexp_matches({s}, {sql_q(DATE_ONLY)}) THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_matches({s}, {sql_q(DATE_TIME)}) THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END"
    )


def sql_title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


def sql_category(c: str, f: str) -> str:
    lookup = {label.lower(): label for label in ALLOWED_LABELS[f]}
    lookup.update(SYNONYMS.get(f, {}))
    k = f"lower({sql_strip(c)})"
    whens = " ".join(f"WHEN {k} = {sql_q(a)} THEN {sql_q(b)}" for a, b in sorted(lookup.items()))
    return f"CASE WHEN {c} IS NULL THEN NULL {whens} ELSE {sql_title(sql_strip(c))} END"


def sql_flag(c: str) -> str:
    k = f"lower({sql_strip(c)})"
    yes = ", ".join(sql_q(v) for v in FLAG_YES)
    no = ", ".join(sql_q(v) for v in FLAG_NO)
    return f"CASE WHEN {k} IN ({yes}) THEN 'Yes' WHEN {k} IN ({no}) THEN 'No' END"


def _std_select() -> str:
    cols = []
    for f in TICKET_FIELDS:
        if f == "ticket_id":
            cols.append("ticket_id")
        elif f in MEASURE_RANGES:
            cols.append(f"{sql_dec(f)} AS {f}")
        elif f == "ticket_created_date":
            cols.append(f"{sql_ts(f)} AS {f}")
        elif f == "ticket_resolved_date":
            cols.append(
                f"CASE WHEN {sql_ts('ticket_created_date')} IS NOT NULL AND {sql_ts(f)} < {sql_ts('ticket_created_date')} "
                f"THEN NULL ELSE {sql_ts(f)} END AS {f}")
        elif f == "customer_email":
            cols.append(
                f"CASE WHEN regexp_full_match({sql_strip(f)}, {sql_q(EMAIL_PATTERN)}) THEN {sql_strip_null(f)} END AS {f}")
        elif f in ("escalated", "sla_breached"):
            cols.append(f"{sql_flag(f)} AS {f}")
        elif f in ALLOWED_LABELS:
            cols.append(f"{sql_strip_null(sql_category(f, f))} AS {f}")
        else:
            cols.append(f"{sql_strip_null(f)} AS {f}")
    return ",\n    ".join(cols)


def _clip_select() -> str:
    cols = []
    for f in TICKET_FIELDS:
        if f in MEASURE_RANGES:
            cols.append(f"CASE WHEN s.{f} < fz.{f}_lo THEN fz.{f}_lo WHEN s.{f} > fz.{f}_hi THEN fz.{f}_hi "
                        f"ELSE s.{f} END AS {f}")
        else:
            cols.append(f"s.{f}")
    return ", ".join(cols)


def fence_select() -> str:
    parts = []
    for f, (lo, hi) in MEASURE_RANGES.items():
        q1 = f"quantile_cont({f}, 0.25)"
        q3 = f"quantile_cont({f}, 0.75)"
        parts.append(f"least(greatest({q1} - 1.5 * ({q3} - {q1}), {lo}), {hi}) AS {f}_lo")
        parts.append(f"greatest(least({q3} + 1.5 * ({q3} - {q1}), {hi}), {lo}) AS {f}_hi")
    return ", ".join(parts)


TOKENS_SQL = (
    "SELECT line_no, batch_no, received_at, "
    + ", ".join(f"{sql_tok(f)} AS {f}" for f in TICKET_FIELDS)
    + " FROM tickets_raw"
)

CLEAN_TICKETS_SQL = f"""
WITH tok AS ({TOKENS_SQL}),
valid AS (
  SELECT * REPLACE ({sql_id('ticket_id')} AS ticket_id) FROM tok
  WHERE ticket_id IS NOT NULL AND ({sql_id('ticket_id')}) IS NOT NULL
),
retained AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY batch_no, line_no) = 1
),
s AS (SELECT line_no,
    {_std_select()}
  FROM retained),
fz AS (SELECT {fence_select()} FROM s)
SELECT {_clip_select()} FROM s, fz
"""
