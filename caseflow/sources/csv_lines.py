"""CSV export lines (one row per physical line) parsed into ticket records, entirely
with built-in expressions. A comma separates fields if an even number of quotes comes
before it in the line. Short records are padded and over-long ones are set aside.
Each file's header names the fields, matched by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.rules import TICKET_FIELDS

BOM = "﻿"
# A comma and the field after it: other characters, and stretches between two quotes with any commas
# in them. An odd last quote runs to the end of the line. The possessive loop keeps the regex
# engine from recursing once per character.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


@dataclass
class ParsedExports:
    records: DataFrame
    overlong: DataFrame
    blank_lines: DataFrame
    headers: DataFrame


def split_fields(line: F.Column) -> F.Column:
    """The raw fields of a line, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def unquoted(field: F.Column) -> F.Column:
    """A field without the quotes around it and with each doubled quote inside them as one; others as they are."""
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _field_at(values, pos) -> F.Column:
    return F.when((pos > 0) & (pos <= F.size(values)), F.element_at(values, pos))


def parse_export_lines(lines: DataFrame, fields=TICKET_FIELDS, file_col: str = "file_name",
                       line_no_col: str = "line_no", line_col: str = "line") -> ParsedExports:
    """Records of every file: line 1 is the header; later non-empty lines are
    records. Records with more fields than the header are returned aside."""
    n = len(fields)
    names = F.transform(split_fields(F.regexp_replace(F.col(line_col), f"^{BOM}", "")), unquoted)
    header = lines.filter(F.col(line_no_col) == 1).select(F.col(file_col), names.alias("_h")).select(
        file_col, *[F.array_position("_h", f).cast("int").alias(f"_p{i}") for i, f in enumerate(fields)])
    body = lines.filter(F.col(line_no_col) > 1)
    blank = body.filter(F.col(line_col) == "")
    body = body.filter(F.col(line_col) != "").withColumn("_v", split_fields(F.col(line_col)))
    overlong = body.filter(F.size("_v") > n).select(file_col, line_no_col, line_col)
    parsed = body.filter(F.size("_v") <= n).select(file_col, line_no_col, F.transform("_v", unquoted).alias("_v"))
    if header.count() <= 100_000:
        header = F.broadcast(header)
    joined = parsed.join(header, file_col)
    out = joined.select(
        F.col(file_col), F.col(line_no_col).cast("int").alias(line_no_col),
        *[F.nullif(_field_at(F.col("_v"), F.col(f"_p{i}")), F.lit("")).alias(f) for i, f in enumerate(fields)],
    )
    return ParsedExports(out, overlong, blank.select(file_col, line_no_col), header)
