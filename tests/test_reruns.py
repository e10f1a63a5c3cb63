"""Jobs see changed tables, and replaced tables stay whole."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators.embedding import hashing_encoder
from caseflow.plans import cleaning, io_jobs, retrieval_jobs, stream_jobs
from caseflow.session import read_table
from caseflow.sources import warehouse as W


def test_added_lines_are_cleaned_in_the_same_session(spark, odd, scratch):
    raw = read_table(spark, odd, "tickets_raw")
    table = os.path.join(scratch, "tickets_raw.parquet")
    late = raw.filter("ticket_id = '12345678901' or line_no % 2 = 1")
    raw.join(late, "line_no", "left_anti").select(raw.columns).write.parquet(table)
    before = cleaning.cleaned_tickets(spark, scratch).count()
    place = io_jobs.warehouse_path(spark, scratch)
    assert io_jobs.load_ticket_warehouse(spark, scratch).count() == before
    late.write.mode("append").parquet(table)
    loaded = io_jobs.load_ticket_warehouse(spark, scratch).count()
    assert io_jobs.warehouse_path(spark, scratch) == place and loaded == W.read_parquet_table(spark, place).count() > before
    assert before < cleaning.cleaned_tickets(spark, scratch).count() == cleaning.cleaned_tickets(spark, odd).count()


def test_failed_load_leaves_the_table(spark, scratch):
    path = os.path.join(scratch, "table")
    assert W.load_parquet_table(spark.range(1, 4).toDF("ticket_id"), path) == 3
    old = W.read_parquet_table(spark, path)
    broken = spark.range(1, 9).select(F.col("id").alias("ticket_id"), F.when(
        F.col("id") == 8, F.raise_error(F.lit("made to fail"))).alias("note"))
    with pytest.raises(Exception, match="made to fail"):
        W.load_parquet_table(broken, path)
    assert W.read_parquet_table(spark, path).count() == 3
    W.load_parquet_table(spark.range(1, 3).toDF("ticket_id"), path)
    assert W.read_parquet_table(spark, path).count() == 2 and old.count() == 3


def test_streams_resume_where_they_stopped(spark, odd):
    first = stream_jobs.ingest_help_requests(spark, odd).count()
    assert stream_jobs.ingest_help_requests(spark, odd).count() == first
    assert spark.sparkContext.applicationId not in stream_jobs._base(spark, odd, "requests")


def test_generated_answers_keep_their_errors(spark, tiny):
    def reply(prompt):  # a made-up generator for the test
        if "refund" in prompt:
            raise RuntimeError("no reply")
        return "made-up answer"

    got = retrieval_jobs.suggest_resolutions(spark, tiny, reply)
    plain = retrieval_jobs.suggest_resolutions(spark, tiny)
    assert got.count() == plain.count()
    assert {(r["answer"], r["error"]) for r in got.filter("sources is not null").collect()} <= {
        ("made-up answer", None), (None, "RuntimeError: no reply")}
    assert got.filter("sources is null and (answer is not null or error is not null)").count() == 0


def test_every_vector_has_unit_length():
    vectors = hashing_encoder()(["Printer is broken", "a b", "?", "", "é"])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1.0)
