"""Nearest-case search keeps its tie rule at any number of blocks."""

import datetime as dt

import numpy as np
import pyarrow as pa

from caseflow.operators import retrieval as R
from caseflow.operators.embedding import embed_column
from caseflow.plans.retrieval_jobs import extend_case_index, open_case_index


def _frame(spark, vectors, name, first=0):
    return spark.createDataFrame([(first + i, v.tolist()) for i, v in enumerate(vectors)],
                                 f"{name} bigint, embedding array<float>")


def test_equal_documents_give_the_smallest_ids(spark):
    docs = _frame(spark, np.ones((40, 4), np.float32), "doc_id", 100).repartition(5)
    query = _frame(spark, np.zeros((1, 4), np.float32), "query_id")
    hits = R.exact_top_k(query, docs, k=3).orderBy("rank").collect()
    assert [(h["rank"], h["doc_id"], h["distance"]) for h in hits] == [(1, 100, 2.0), (2, 101, 2.0), (3, 102, 2.0)]


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    rng = np.random.default_rng(3)
    docs, queries = rng.normal(size=(70, 6)).astype(np.float32), rng.normal(size=(11, 6)).astype(np.float32)
    monkeypatch.setattr(R, "BLOCK_BYTES", 8 * 6 * 4)  # four vectors a block
    hits = R.exact_top_k(_frame(spark, queries, "query_id"), _frame(spark, docs, "doc_id"), k=5).collect()
    got = {(h["query_id"], h["rank"]): h["doc_id"] for h in hits}
    far = ((docs[None].astype(float) - queries[:, None]) ** 2).sum(axis=2)
    assert got == {(q, r + 1): d for q in range(11) for r, d in enumerate(np.argsort(far[q])[:5])}


def test_a_block_is_compared_in_small_parts(monkeypatch):
    """A task never holds all documents of its block in double precision, and still finds the exact neighbours."""
    rng, sizes, matrix = np.random.default_rng(5), [], R._matrix
    monkeypatch.setattr(R, "_matrix", lambda vectors, *kind: sizes.append(len(vectors)) or matrix(vectors, *kind))
    docs, queries = (1_000 + rng.normal(size=(n, 5)).astype(np.float32) for n in (9_000, 300))
    docs[4_000:8_000] = docs[:4_000]
    found = R._nearest_of_block(3)(*(pa.table({name: np.arange(len(rows)), "embedding": list(rows)})
                                     for name, rows in (("query_id", queries), ("doc_id", docs))))
    far = np.sqrt(((docs[None].astype(float) - queries[:, None]) ** 2).sum(axis=2))
    nearest = np.argsort(far, axis=1, kind="stable")[:, :3]
    assert found["doc_id"].to_numpy().reshape(-1, 3).tolist() == nearest.tolist()
    assert found["distance"].to_numpy().reshape(-1, 3).tolist() == np.take_along_axis(far, nearest, 1).tolist()
    assert max(sizes) <= 2_048


def test_search_without_rows(spark):
    docs, none = _frame(spark, np.ones((2, 4), np.float32), "doc_id"), "bigint, embedding array<float>"
    for search in (R.exact_top_k, R.approx_top_k):
        assert search(spark.createDataFrame([], f"query_id {none}"), docs).count() == 0
        assert search(docs.withColumnRenamed("doc_id", "query_id"), spark.createDataFrame([], f"doc_id {none}")).count() == 0


def test_saved_index_grows_without_repeats(spark, scratch):
    """The cases are made up. An index that grew in two runs holds what one run would give."""
    cases = spark.createDataFrame(
        [(i, dt.datetime(2024, 1 + i % 3, 1), "It fails", "Restart it" if i else None) for i in range(9)],
        "case_id long, closed_at timestamp, issue_description string, resolution_notes string")
    vectors = _frame(spark, np.eye(9, dtype=np.float32), "case_id")
    path = f"{scratch}/index"
    assert [extend_case_index(cases.where(f"case_id < {n}"), vectors, path) for n in (5, 9, 9)] == [4, 4, 0]
    found = open_case_index(spark, path)
    assert sorted(row.doc_id for row in found.collect()) == list(range(1, 9))
    asked = _frame(spark, np.eye(9, dtype=np.float32)[2:3], "query_id").selectExpr("*", "timestamp'2024-02-15' AS asked")
    hits = R.exact_top_k(asked, found, k=9, asked_at="asked", known_at="closed_at").orderBy("rank").collect()
    assert [row.doc_id for row in hits] == [1, 3, 4, 6, 7]


def test_centers_are_sought_without_copying_rows(spark):
    """Rows keep all their columns, as only the cells' numbers are computed outside the table."""
    points = _frame(spark, np.eye(4, dtype=np.float32), "doc_id").selectExpr("*", "doc_id * 2 AS at")
    found = R.nearest_cells(points, np.eye(4, dtype=np.float32)[::-1].copy(), 1)
    assert {(row.doc_id, row["at"], row.cell) for row in found.collect()} == {(i, 2 * i, 3 - i) for i in range(4)}


def test_encoder_gets_few_texts_at_once(spark):
    def factory():
        def encode(texts):
            assert len(texts) <= 1_024
            return np.array([[len(text), 1] for text in texts], np.float32)
        return encode

    texts = spark.range(0, 5000, 1, 1).selectExpr("id", "if(id % 7 = 0, NULL, repeat('a', int(id % 50))) AS text")
    found = texts.select("id", embed_column("text", factory).alias("vector")).collect()
    assert all(row.vector == (None if row.id % 7 == 0 else [row.id % 50, 1]) for row in found) and len(found) == 5000
