"""Export fields with quotes, large ids, dates in any zone, ties in search and streams over folders. All rows are made up."""

import random

from pyspark.sql import functions as F

from caseflow.functions.values import parse_positive_id, parse_timestamp
from caseflow.operators.retrieval import exact_top_k
from caseflow.plans.stream_jobs import ingest_help_requests
from caseflow.sources.csv_lines import split_fields, unquoted


def fields_of(line):
    """Cuts a line at each comma that an even number of quotes precedes."""
    fields, quotes = [""], 0
    for c in line:
        quotes += c == '"'
        if c == "," and quotes % 2 == 0:
            fields.append("")
        else:
            fields[-1] += c
    return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def test_commas_between_quotes_are_text(spark):
    random.seed(4)
    lines = ['3,a"b,c"d,e,f', '1,"said ""no"", left",z', '"a,b",,', '"",x', '1,"he said, see "notes"",z', '"""a"",""b""",c', ",", '"', ',"a,b']
    lines += ["".join(random.choice('ab",, é') for _ in range(random.randint(1, 30))) for _ in range(500)]
    lines.append("1," + '"x ""y"", z",' * 3_000)
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select(
        "line", F.transform(split_fields(F.col("line")), unquoted).alias("fields")).collect()
    assert fields_of(lines[0]) == ["3", 'a"b,c"d', "e", "f"]
    for row in rows:
        assert row.fields == fields_of(row.line), row.line


def test_exponent_ids_keep_all_digits(spark):
    ids = {"12345678901234567e0": 12345678901234567, "9.21e18": 9210000000000000000, "9.3e18": None, "1.5e1": 15, "5e-1": None,
           "-3e2": None, "9223372036854775807": 2**63 - 1, "1e400": None}
    rows = spark.createDataFrame([(text,) for text in ids], "id string").select("id", parse_positive_id("id").alias("n")).collect()
    assert {row.id: row.n for row in rows} == ids


def test_dates_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-03-10 02:30:00", "2024-02-30", "2024-02-29", "2024-01-01 25:00:00"]
        found = spark.createDataFrame([(text,) for text in texts], "d string").select(parse_timestamp("d").cast("string").alias("d"))
        assert [row.d for row in found.collect()] == ["2024-03-10 02:30:00", None, "2024-02-29 00:00:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_equal_documents_rank_by_id(spark):
    docs = spark.range(100, 140).select(F.col("id").alias("doc_id"), F.array(F.lit(0.6), F.lit(0.8)).alias("embedding"))
    asked = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<double>")
    found = exact_top_k(asked, docs.orderBy(F.rand(1))).orderBy("rank").collect()
    assert [row.doc_id for row in found] == [100, 101, 102]


def test_streams_read_tables_stored_as_folders(spark, tiny, scratch):
    for name in ("help_requests",):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = spark.read.parquet(f"{tiny}/help_requests.parquet").select("request_id").distinct().count()
    assert ingest_help_requests(spark, scratch).count() == expected
