"""Cleaning whole exports, answers from request text, and saved tabular recipes. Rows that the tests build are made up."""

import os

import pytest
from caseflow.plans import io_jobs, retrieval_jobs, tabular
from caseflow.plans.cleaning import cleaned_tickets

LINES = "file_name string, line_no int, line string"


def test_exports_without_lines_or_ids_fail(spark, scratch):
    lines = spark.createDataFrame([("a.csv", 1, "customer_name"), ("a.csv", 2, "Bo")], LINES)
    with pytest.raises(ValueError, match="a.csv"):
        io_jobs.clean_exports(lines, scratch)
    with pytest.raises(ValueError, match="no export lines"):
        io_jobs.clean_exports(lines.limit(0), scratch)


def test_all_records_of_the_exports_are_accounted_for(spark, tiny, odd):
    for tables in (tiny, odd):
        parsed = io_jobs.parse_ticket_exports(spark, tables).count()
        cleaned = io_jobs.clean_ticket_exports(spark, tables)
        report = {r.metric: r.value for r in spark.read.parquet(os.path.join(os.path.dirname(cleaned.inputFiles()[0][5:]), "..", "report")).collect()
                  if r.column_name is None}
        assert report["total_records_raw"] == parsed == cleaned.count() + report["rows_removed_total"]


def test_answers_from_text(spark, tiny):
    def reply(prompt):
        if "refund" in prompt.lower():
            raise ValueError("no refunds today")
        return [{"text": "done"}]

    offline = retrieval_jobs.answer_requests_from_text(spark, tiny).collect()
    texts = {r.request_id: r.text for r in retrieval_jobs.distinct_requests(spark, tiny).collect()}
    assert {row.request_id for row in offline} == set(texts) and len(offline) == len(texts)
    same = {}
    for row in offline:
        if not (texts[row.request_id] or "").strip():
            assert row.doc_ids is row.sources is row.answer is row.error is None
        else:
            assert len(row.doc_ids) == len(row.sources) == 3 and row.answer and row.error is None
            assert same.setdefault(texts[row.request_id], tuple(row)[1:]) == tuple(row)[1:]
    asked = retrieval_jobs.answer_requests_from_text(spark, tiny, generator=reply).where("doc_ids IS NOT NULL").collect()
    assert {(row.answer, row.error) for row in asked} == {("done", None), (None, "ValueError: no refunds today")}
