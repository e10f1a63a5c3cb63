"""Laws the jobs must keep, checked on the smallest tables and on the odd rows."""

import csv
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from caseflow.operators import prep as P
from caseflow.operators import retrieval as R
from caseflow.plans import cleaning, cleaning_steps, io_jobs, model_prep, retrieval_jobs
from caseflow.session import read_table


def test_cleaning_reconciles(spark, odd):
    report = {(r["metric"], r["column_name"]): r["value"]
              for r in cleaning_steps.ticket_quality_report(spark, odd).collect()}
    lines = report[("total_records_raw", None)]
    removed = (report[("null_primary_keys_removed", None)] + report[("invalid_ids_removed", None)]
               + report[("duplicate_records_removed", None)])
    assert lines == report[("rows_retained_total", None)] + removed
    cleaned = cleaning_steps.clean_tickets(spark, odd)
    assert cleaned.count() == report[("rows_retained_total", None)]
    assert cleaned.select("ticket_id").distinct().count() == cleaned.count()
    assert cleaned.filter(F.col("ticket_id") <= 0).count() == 0
    per_col = sum(v for (m, c), v in report.items() if m == "outliers_clipped_by_column")
    assert per_col == report[("outliers_clipped", None)]


def test_cleaning_ignores_partitioning(spark, odd):
    raw = read_table(spark, odd, "tickets_raw")
    a = cleaning.clean_ticket_load(raw.repartition(7, "line_no"))
    b = cleaning.clean_ticket_load(raw.coalesce(1))
    cols = list(cleaning.output_frame(a.cleaned).columns)
    x = cleaning.output_frame(a.cleaned).select(*cols)
    y = cleaning.output_frame(b.cleaned).select(*cols)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_dedupe_counts_add_up(spark, odd):
    keyed = cleaning_steps.drop_invalid_keys(spark, odd).count()
    total = cleaning_steps.dedupe_tickets_by_key(spark, odd).agg(F.sum(1 + F.col("later_copies"))).first()[0]
    assert total == keyed
    copies = cleaning_steps.dedupe_identical_rows(spark, odd).agg(F.sum("copies")).first()[0]
    assert copies == read_table(spark, odd, "tickets_raw").count()


def test_splits(spark, tiny):
    split = model_prep.split_train_test(spark, tiny)
    assert split.count() == cleaning_steps.clean_tickets(spark, tiny).count()
    strat = model_prep.stratified_split(spark, tiny)
    per = strat.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    for r in per:
        assert r["t"] == math.floor(0.2 * r["n"] + 0.5)


def test_stratified_split_matches_window_rank(spark):
    rows = [(i, f"c{i % 3 if i % 11 else 0}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "ticket_id bigint, label string")
    fast = {r["ticket_id"]: r["is_test"] for r in P.stratified_split(df, bucket_bits=4).collect()}
    from caseflow.functions.values import split_hash
    from pyspark.sql.window import Window
    w = Window.partitionBy("label").orderBy(split_hash("ticket_id"), "ticket_id")
    slow = df.withColumn("rn", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("label")))
    slow = {r["ticket_id"]: r["rn"] <= math.floor(0.2 * r["n"] + 0.5) for r in slow.collect()}
    assert fast == slow


def test_exact_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    docs = rng.normal(size=(60, 8)).astype(np.float32)
    docs[5] = docs[4]  # an exact duplicate to exercise the tie rule
    qs = rng.normal(size=(9, 8)).astype(np.float32)
    d_df = spark.createDataFrame([(i + 100, docs[i].tolist()) for i in range(60)], "doc_id bigint, embedding array<float>")
    q_df = spark.createDataFrame([(i, qs[i].tolist()) for i in range(9)] + [(0, qs[0].tolist())],
                                 "query_id bigint, embedding array<float>")
    got = {(r["query_id"], r["rank"]): (r["doc_id"], r["distance"])
           for r in R.exact_top_k(q_df, d_df.repartition(3), k=3).collect()}
    for qi in range(9):
        dist = np.sqrt(((docs.astype(np.float64) - qs[qi].astype(np.float64)) ** 2).sum(axis=1))
        order = sorted(range(60), key=lambda j: (dist[j], j + 100))[:3]
        for rank, j in enumerate(order, start=1):
            doc, d = got[(qi, rank)]
            assert doc == j + 100 and abs(d - dist[j]) < 1e-9


def test_approx_search_recall(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = {(r["request_id"], r["doc_id"]) for r in retrieval_jobs.top_similar_cases(spark, tables).collect()}
    approx = retrieval_jobs.approx_similar_cases(spark, tables).collect()
    pairs = {(r["request_id"], r["doc_id"]) for r in approx}
    assert len(pairs & exact) >= 0.9 * len(exact)
    assert {r["request_id"] for r in approx} == {r[0] for r in exact}


def test_generation_errors_stay_per_row(spark):
    prompts = spark.createDataFrame([(1, "ok"), (2, "boom"), (3, "list")], "request_id bigint, prompt string")

    def gen(p):  # a made-up generator for the test
        if p == "boom":
            raise RuntimeError("no reply")
        return [{"text": "first part"}, {"text": "second"}] if p == "list" else "fine"

    out = {r["request_id"]: (r["answer"], r["error"]) for r in R.generate_answers(prompts, gen).collect()}
    assert out[1] == ("fine", None) and out[3] == ("first part", None)
    assert out[2][0] is None and "no reply" in out[2][1]


def test_prompt_replacement_is_literal(spark):
    df = spark.createDataFrame([("ctx {question}", "why {context}?")], "context string, text string")
    out = df.select(R.render_prompt("A:{context}|B:{question}", F.col("context"), F.col("text"))).first()[0]
    assert out == "A:ctx {question}|B:why {context}?"


def test_junk_gate_examples(spark):
    from caseflow.operators.gate import junk_scores
    lex = spark.createDataFrame([("refund", True), ("hello", False), ("there", False)], "word string, is_keyword boolean")
    req = spark.createDataFrame([(1, "xqzt xqzt xqzt refund"), (2, "xqzt vbnm qwrt refund"), (3, "hello there"),
                                 (4, "12345"), (5, None)], "request_id bigint, text string")
    out = {r["request_id"]: r for r in junk_scores(req, lex).collect()}
    assert out[1]["known_ratio"] == 0.75 and not out[1]["junk"]
    assert out[2]["known_ratio"] == 0.25 and out[2]["junk"]
    assert out[3]["junk"] and out[4]["junk"] and out[5]["junk"] and out[5]["n_words"] == 0


def test_csv_export_round_trip(spark, scratch):
    from caseflow.sources.warehouse import read_csv, write_csv
    df = spark.createDataFrame([(1, 'say "hi", ok', "line\nbreak"), (2, None, "plain")],
                               "id bigint, a string, b string")
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_parse_matches_csv_module(spark, tiny):
    lines = read_table(spark, tiny, "ticket_exports").toPandas()
    parsed = {(r["file_name"], r["line_no"]): r for r in io_jobs.parse_ticket_exports(spark, tiny).collect()}
    for rec in lines.itertuples():
        if rec.line_no == 1 or rec.line == "":
            continue
        fields = next(csv.reader(io.StringIO(rec.line)))
        key = (rec.file_name, rec.line_no)
        if len(fields) > 30:
            assert key not in parsed
            continue
        if '"' in rec.line:
            continue  # quoted values: field count checked above, values by the parser's own rule
        assert key in parsed
        assert parsed[key]["ticket_id"] == (fields[0] or None)
        assert parsed[key]["customer_segment"] == (fields[29] if len(fields) == 30 and fields[29] else None)


def test_warehouse_rejects_repeated_keys(spark):
    from caseflow.sources.warehouse import KeyViolation, check_primary_key
    df = spark.createDataFrame([(1,), (1,), (2,)], "ticket_id bigint")
    with pytest.raises(KeyViolation):
        check_primary_key(df)
    with pytest.raises(KeyViolation):
        check_primary_key(spark.createDataFrame([(1,), (None,)], "ticket_id bigint"))


def test_csv_file_scan_pads_and_sets_aside(spark, scratch):
    from caseflow.sources.csv_files import scan_ticket_csv
    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as fh:  # made-up export lines for the test
        fh.write("a,b,c\n")
        fh.write('1,"x, y",z\n')
        fh.write("2,short\n")
        fh.write("3,p,q,extra\n")
    scan = scan_ticket_csv(spark, path, fields=("a", "b", "c"))
    rows = sorted(tuple(r) for r in scan.records.collect())
    assert rows == [("1", "x, y", "z"), ("2", "short", None)]
    assert scan.overlong.count() == 1
