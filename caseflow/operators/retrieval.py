"""Similar-case retrieval: case documents, exact and approximate k-nearest
search by Euclidean distance, context assembly, prompt rendering and
resolution generation.

Search never materialises query x document pairs as rows: both sides are cut into
blocks, each pair of blocks is one grouped task that multiplies their vectors and
keeps the best few documents per query, and a `row_number() <= k` merges those
partial lists. No vector of a query passes through the driver."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from caseflow.functions.strings import MISSING_TOKENS, strip_ws
from caseflow.session import cut_lineage

SOURCE_TAG = "customer_support_ticket"
NO_SOLUTION = "No relevant solution found."

# Support-assistant prompt with {context} and {question} placeholders, as the
# service sends it to the language model.
DEFAULT_PROMPT = """
You are an experienced Customer Support Assistant.

Use ONLY the retrieved ticket history.

If the answer cannot be found,
reply with:
"No relevant solution found."

Context:
{context}

Customer Issue:
{question}

Provide the best resolution.
"""

# Bytes that one block's vectors would take in double precision.
BLOCK_BYTES = 64 * 1024 * 1024
# Documents and queries of a block that are compared at once, and pairs whose exact distance is taken at once.
DOCS_AT_ONCE, QUERIES_AT_ONCE, PAIRS_AT_ONCE = 2_048, 256, 2_048
# Vectors whose nearest centers are sought at once.
VECTORS_AT_ONCE = 1_024
# Lists that the approximate search looks into, set by measured recall.
N_PROBE = 8


def usable_text(c: Column | str) -> Column:
    """True when the value is present, not a missing token and not blank."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS) & (strip_ws(c) != "")


def case_documents(cases: DataFrame) -> DataFrame:
    """(doc_id, page_content, metadata) for complete cases, one per case."""
    complete = cases.filter(usable_text("issue_description") & usable_text("resolution_notes"))
    return complete.select(
        F.col("case_id").alias("doc_id"),
        F.concat(F.lit("Issue: "), F.col("issue_description"), F.lit("\nResolution: "),
                 F.col("resolution_notes")).alias("page_content"),
        F.create_map(F.lit("source"), F.lit(SOURCE_TAG)).alias("metadata"),
    )


HITS = "query_id bigint, doc_id bigint, distance double"


def _matrix(vectors: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Vectors of equal length as the rows of one matrix."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks]
    return np.concatenate(flat, dtype=kind).reshape(len(vectors), -1)


def _screened(q: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all pairs in single precision, and by how much those of a query may be wrong.

    The smaller the vectors, the smaller the error: a sum of n products is off by at most n roundings."""
    q_sq, d_sq = (np.einsum("ij,ij->i", rows, rows)[:, None] for rows in (q, d))
    left, right = np.hstack([-2.0 * q, q_sq, np.ones_like(q_sq)]), np.hstack([d, np.ones_like(d_sq), d_sq])
    error = np.finfo(np.float32).eps * (q.shape[1] / 2 + 8) * (np.sqrt(q_sq[:, 0]) + np.sqrt(d_sq.max())) ** 2
    return left.astype(np.float32) @ right.astype(np.float32).T, error


def _nearest_of_block(k: int):
    """Body of a grouped map: the k documents of one block nearest each of its queries.

    Distances are screened in single precision. All documents that may be among the k nearest, ties
    included, then get their exact distance. Besides both blocks as they came, a task holds only the k best
    documents of each query and what a few documents and queries need."""
    def nearest(queries: pa.Table, docs: pa.Table) -> pa.Table:
        ids, known = docs["doc_id"].to_numpy(), docs["at"].to_numpy() if "at" in docs.column_names else None
        best, best_ids = np.full((len(queries), k), np.inf), np.zeros((len(queries), k), np.int64)
        center = _matrix(docs["embedding"].slice(0, DOCS_AT_ONCE)).mean(axis=0) if len(queries) and len(docs) else None
        for first in range(0, len(docs) if len(queries) else 0, DOCS_AT_ONCE):
            d = _matrix(docs["embedding"].slice(first, DOCS_AT_ONCE))
            around = d - center
            for low in range(0, len(queries), QUERIES_AT_ONCE):
                part, own = queries.slice(low, QUERIES_AT_ONCE), slice(low, low + QUERIES_AT_ONCE)
                q = _matrix(part["embedding"])
                screen, error = _screened(q - center, around)
                later = None
                if known is not None:
                    later = known[first:first + len(d)] >= part["at"].to_numpy()[:, None]
                    screen[later] = np.inf
                limit = best[own, -1] ** 2
                if np.isinf(limit).any() and len(d) >= k:
                    limit = np.fmin(limit, np.partition(screen, k - 1, axis=1)[:, k - 1] + error)
                near = ~(screen > (limit + error).astype(np.float32)[:, None])
                if later is not None:
                    near &= ~later
                rows, columns = np.divmod(np.flatnonzero(near), len(d))
                if len(rows):
                    exact = np.concatenate([np.sqrt(((d[columns[at:at + PAIRS_AT_ONCE]] - q[rows[at:at + PAIRS_AT_ONCE]]) ** 2).sum(axis=1))
                                            for at in range(0, len(rows), PAIRS_AT_ONCE)])
                    # Each query's k best so far and its new ones in order, of which the first k stay.
                    rows = np.r_[np.repeat(np.arange(len(q)), k), rows]
                    exact, found = np.r_[best[own].ravel(), exact], np.r_[best_ids[own].ravel(), ids[first + columns]]
                    order = np.lexsort((found, exact, rows))
                    rows = rows[order]
                    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
                    best[own], best_ids[own] = exact[order].reshape(-1, k), found[order].reshape(-1, k)
        rows, places = np.nonzero(best < np.inf)
        return pa.table({"query_id": queries["query_id"].take(pa.array(rows)), "doc_id": pa.array(best_ids[rows, places], pa.int64()),
                         "distance": best[rows, places]})
    return nearest


def _top_k_by_cell(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, doc_id, distance): the k documents nearest each query among those in its cells.

    Both sides hold id, cell and embedding. A cell of any size is cut into blocks of bounded
    bytes on both sides; each pair of blocks is one group, of which k documents a query leave."""
    first = docs.first()
    block = max(1, BLOCK_BYTES // (8 * max(1, len(first["embedding"])))) if first else 1

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    def every(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    sizes = parts(queries, "q_parts").join(parts(docs, "d_parts"), "cell")
    times = ["at"] if "at" in queries.columns else []
    q = queries.join(sizes, "cell").select("query_id", "embedding", "cell", *times, every("d_parts").alias("d_part"), F.pmod(
        F.xxhash64("query_id"), "q_parts").cast("int").alias("q_part"))
    d = docs.join(sizes, "cell").select("doc_id", "embedding", "cell", *times, every("q_parts").alias("q_part"), F.pmod(
        F.xxhash64("doc_id"), "d_parts").cast("int").alias("d_part"))
    pair = ["cell", "q_part", "d_part"]
    hits = q.groupBy(*pair).cogroup(d.groupBy(*pair)).applyInArrow(_nearest_of_block(k), HITS)
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "doc_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "doc_id", "distance")


def _vectors(rows: DataFrame, key: str, vector: str, name: str, at: str | None = None) -> DataFrame:
    times = [F.unix_micros(F.col(at).cast("timestamp")).alias("at")] if at else []
    return rows.filter(F.col(vector).isNotNull()).select(F.col(key).alias(name), F.col(vector).alias("embedding"), *times)


def exact_top_k(queries: DataFrame, docs: DataFrame, k: int = 3, query_id: str = "query_id",
                doc_id: str = "doc_id", vector: str = "embedding", asked_at: str | None = None,
                known_at: str | None = None) -> DataFrame:
    """(query_id, rank, doc_id, distance): the k documents nearest each query by
    Euclidean distance, ties to the smaller doc_id. Rows without a vector are ignored.
    With the names of two time columns, only documents known before the query count."""
    q = _vectors(queries, query_id, vector, "query_id", asked_at).dropDuplicates(["query_id"])
    d = _vectors(docs, doc_id, vector, "doc_id", known_at)
    return _top_k_by_cell(q.withColumn("cell", F.lit(0)), d.withColumn("cell", F.lit(0)), k)


def nearest_cells(rows: DataFrame, centers: np.ndarray, n: int) -> DataFrame:
    """`rows` (id, embedding) once for each of the n centers nearest them, with its number as `cell`."""
    sent = rows.sparkSession.sparkContext.broadcast(centers)

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        known = sent.value
        c_sq = (known * known).sum(axis=1)
        m = min(n, len(known))
        cells = np.zeros((len(vectors), m), np.int32)
        for low in range(0, len(vectors), VECTORS_AT_ONCE):
            far = c_sq - 2.0 * _matrix(vectors.slice(low, VECTORS_AT_ONCE), np.float32) @ known.T
            cells[low:low + VECTORS_AT_ONCE] = np.argpartition(far, m - 1, axis=1)[:, :m]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * m, pa.int32()), pa.array(cells.ravel()))

    return rows.select("*", F.explode(nearest("embedding")).alias("cell"))


def approx_top_k(queries: DataFrame, docs: DataFrame, k: int = 3, query_id: str = "query_id",
                 doc_id: str = "doc_id", vector: str = "embedding", n_lists: int | None = None,
                 n_probe: int = N_PROBE) -> DataFrame:
    """Inverted-file approximate search: every document belongs to the nearest of
    `n_lists` documents drawn by hash, and a query is compared with those of its
    `n_probe` nearest lists. Distances returned are exact.

    By default there are as many lists as the square root of the number of documents, so
    both the lists' centers, which every task gets, and a list's length grow with that root."""
    d = _vectors(docs, doc_id, vector, "doc_id")
    q = _vectors(queries, query_id, vector, "query_id").dropDuplicates(["query_id"])
    drawn = d.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_lists or math.isqrt(d.count()) + 1)
    centers = np.array([row["embedding"] for row in drawn.select("embedding").collect()], np.float32)
    if not len(centers):
        return _top_k_by_cell(q.withColumn("cell", F.lit(0)), d.withColumn("cell", F.lit(0)), k)
    return _top_k_by_cell(nearest_cells(q, centers, n_probe), cut_lineage(nearest_cells(d, centers, 1), "case-lists"), k)


def assemble_context(hits: DataFrame, query_id: str = "request_id") -> DataFrame:
    """(query_id, context, sources, n_hits): hit texts in rank order, joined by
    a blank line. Groups hold at most k rows."""
    g = hits.groupBy(query_id).agg(F.array_sort(F.collect_list(F.struct("rank", "page_content"))).alias("_h"))
    sources = F.transform(F.col("_h"), lambda s: s["page_content"])
    return g.select(query_id, F.array_join(sources, "\n\n").alias("context"), sources.alias("sources"),
                    F.size("_h").cast("int").alias("n_hits"))


def render_prompt(template: str, context: Column, question: Column) -> Column:
    """The template with {context} and {question} replaced literally (braces in
    the inserted texts are left alone)."""
    pieces: list = []
    rest = template
    while rest:
        i_c, i_q = rest.find("{context}"), rest.find("{question}")
        cands = [(i, name) for i, name in ((i_c, "context"), (i_q, "question")) if i >= 0]
        if not cands:
            pieces.append(F.lit(rest))
            break
        i, name = min(cands)
        pieces.append(F.lit(rest[:i]))
        pieces.append(F.coalesce(context, F.lit("")) if name == "context" else question)
        rest = rest[i + len(name) + 2:]
    return F.concat(*pieces)


def generate_answers(prompts: DataFrame, generator: Callable[[str], object], id_col: str = "request_id",
                     prompt_col: str = "prompt") -> DataFrame:
    """Call `generator(prompt)` for each row inside the executors (Arrow
    batches). A list reply yields the text of its first part. Failures are kept
    per row in `error`, never failing the job."""
    def first_text(reply) -> str:
        if isinstance(reply, list):
            reply = reply[0] if reply else ""
            if isinstance(reply, dict):
                reply = reply.get("text", "")
        return str(reply)

    def run(batches):
        for pdf in batches:
            answers, errors = [], []
            for p in pdf[prompt_col]:
                try:
                    answers.append(first_text(generator(p)))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({id_col: pdf[id_col], "answer": answers, "error": errors})

    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("answer", T.StringType()),
                           T.StructField("error", T.StringType())])
    return prompts.select(id_col, prompt_col).mapInPandas(run, schema)
