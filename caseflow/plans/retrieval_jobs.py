"""Retrieval jobs: case documents and the searchable case index, nearest-case
search (exact and approximate), context and prompts, suggested resolutions,
the junk-text gate, neighbour voting and duplicate-case detection."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.functions.strings import normalize_text, strip_ws
from caseflow.operators import gate as G
from caseflow.operators import retrieval as R
from caseflow.operators.embedding import embed_column
from caseflow.plans.clean_sql import SQL_TOKENS, sql_q, sql_strip
from caseflow.plans.cleaning import input_version
from caseflow.session import cut_lineage, job_path, read_table



def _complete_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ({SQL_TOKENS}) AND {sql_strip(c)} <> '')"


_DOCS_SQL = (
    "SELECT case_id AS doc_id, 'Issue: ' || issue_description || chr(10) || 'Resolution: ' || resolution_notes "
    "AS page_content, MAP {'source': 'customer_support_ticket'} AS metadata, resolution_notes FROM case_history "
    f"WHERE {_complete_sql('issue_description')} AND {_complete_sql('resolution_notes')}"
)


def build_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One retrieval document per complete solved case."""
    return R.case_documents(read_table(spark, tables_dir, "case_history"))


BUILD_CASE_DOCUMENTS_SQL = f"SELECT doc_id, page_content, metadata FROM ({_DOCS_SQL})"


def write_case_index(cases: DataFrame, vectors: DataFrame, path: str) -> str:
    """Write the document table (documents + stand-in embeddings) to a new folder.
    Both inputs are keyed by case id, so this is one shuffle join on a unique
    key."""
    docs = R.case_documents(cases).join(
        vectors.select(F.col("case_id").alias("doc_id"), "embedding"), "doc_id")
    docs.write.parquet(path)
    return path


def open_case_index(spark: SparkSession, path: str) -> DataFrame:
    """Reopen a written case index for search, without rebuilding it."""
    return spark.read.parquet(path)


def new_case_index(spark: SparkSession, tables_dir: str) -> str:
    """Builds the case index in a folder of its own, so indexes in use stay readable."""
    return write_case_index(read_table(spark, tables_dir, "case_history"), read_table(spark, tables_dir, "case_vectors"),
                            job_path(spark, "case_index", input_version(spark, tables_dir), uuid.uuid4().hex))


_INDEXES: dict = {}


def case_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case index for `tables_dir`, built once per session and reopened."""
    memo = (spark.sparkContext.applicationId, input_version(spark, tables_dir))
    if memo not in _INDEXES:
        _INDEXES[memo] = new_case_index(spark, tables_dir)
    return open_case_index(spark, _INDEXES[memo])


def index_case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable case table: documents with their embeddings."""
    return open_case_index(spark, new_case_index(spark, tables_dir))


INDEX_CASE_HISTORY_SQL = (
    f"SELECT d.doc_id, d.page_content, d.metadata, v.embedding FROM ({_DOCS_SQL}) d "
    "JOIN case_vectors v ON v.case_id = d.doc_id")


def extend_case_index(cases: DataFrame, vectors: DataFrame, path: str) -> int:
    """Add the closed cases that a saved index lacks, and return their number.

    The index keeps `closed_at` and is cut into months of it. Only its ids are read, so the cost follows
    the new cases; a repeated run adds none twice. The first run makes the index."""
    spark = cases.sparkSession
    new = R.case_documents(cases).join(vectors.select(F.col("case_id").alias("doc_id"), "embedding"), "doc_id").join(
        cases.select(F.col("case_id").alias("doc_id"), "closed_at"), "doc_id")
    try:
        new = new.join(open_case_index(spark, path).select("doc_id"), "doc_id", "left_anti")
    except AnalysisException:
        pass
    new = cut_lineage(new.withColumn("closed_month", F.date_format("closed_at", "yyyy-MM")), "new-cases")
    new.repartition("closed_month").write.mode("append").partitionBy("closed_month").parquet(path)
    return new.count()


def replay_case_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest cases of each request among those closed before it came in.

    The saved index is extended by the cases it lacks and searched after reopening it."""
    path = job_path(spark, "case_log", input_version(spark, tables_dir))
    extend_case_index(read_table(spark, tables_dir, "case_history"), read_table(spark, tables_dir, "case_vectors"), path)
    asked = distinct_requests(spark, tables_dir).select("request_id", "submitted_at").join(
        read_table(spark, tables_dir, "request_vectors"), "request_id")
    hits = R.exact_top_k(asked, open_case_index(spark, path), k=3, query_id="request_id", asked_at="submitted_at", known_at="closed_at")
    return hits.withColumnRenamed("query_id", "request_id")


def score_case_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category that staff gave to requests: how often the replayed search finds a case of it, first or at all."""
    def plain(name: str) -> Column:
        return F.lower(strip_ws(name))

    labels = read_table(spark, tables_dir, "request_labels").select("request_id", plain("category").alias("category"))
    asked = distinct_requests(spark, tables_dir).select("request_id").join(labels.where("category <> ''"), "request_id")
    cases = read_table(spark, tables_dir, "case_history").select(F.col("case_id").alias("doc_id"), plain("category").alias("found"))
    hits = replay_case_search(spark, tables_dir).join(cases, "doc_id").select("request_id", "rank", "found")
    right = asked.join(hits, (asked["request_id"] == hits["request_id"]) & (asked["category"] == hits["found"])).groupBy(
        asked["request_id"]).agg(F.min("rank").alias("rank"))
    return asked.join(right, "request_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("rank") == 1).alias("top1"), F.count("rank").alias("top3"),
        F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))


def _hits(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    docs = case_index(spark, tables_dir)
    queries = read_table(spark, tables_dir, "request_vectors")
    search = R.approx_top_k if approximate else R.exact_top_k
    hits = search(queries, docs, k=3, query_id="request_id")
    return hits.join(docs.select("doc_id", "page_content"), "doc_id").select(
        F.col("query_id").alias("request_id"), "rank", "doc_id", "distance", "page_content")


def top_similar_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest case documents of each request (exact)."""
    return _hits(spark, tables_dir)


_DIST_SQL = ("sqrt(list_sum(list_transform(list_zip(q.embedding, d.embedding), "
             "lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)))")
TOP_SIMILAR_CASES_SQL = f"""
WITH d AS (SELECT d.doc_id, d.page_content, v.embedding FROM ({_DOCS_SQL}) d
           JOIN case_vectors v ON v.case_id = d.doc_id),
q AS (SELECT DISTINCT request_id, embedding FROM request_vectors),
p AS (SELECT q.request_id, d.doc_id, d.page_content, {_DIST_SQL} AS distance FROM q, d)
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, distance, page_content FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, doc_id) AS rank FROM p)
WHERE rank <= 3
"""


REPLAY_CASE_SEARCH_SQL = f"""
WITH d AS (SELECT d.doc_id, c.closed_at, v.embedding FROM ({_DOCS_SQL}) d
           JOIN case_vectors v ON v.case_id = d.doc_id JOIN case_history c ON c.case_id = d.doc_id),
q AS (SELECT DISTINCT r.request_id, r.submitted_at, v.embedding FROM help_requests r JOIN request_vectors v USING (request_id)),
p AS (SELECT q.request_id, d.doc_id, {_DIST_SQL} AS distance FROM q JOIN d ON d.closed_at < q.submitted_at)
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, doc_id) AS rank FROM p)
WHERE rank <= 3
"""

SCORE_CASE_SUGGESTIONS_SQL = f"""
WITH l AS (SELECT r.request_id, lower({sql_strip('l.category')}) AS category FROM request_labels l
           JOIN (SELECT DISTINCT request_id FROM help_requests) r USING (request_id)
           WHERE {sql_strip('l.category')} <> ''),
h AS (SELECT h.request_id, h.rank, lower({sql_strip('c.category')}) AS found FROM ({REPLAY_CASE_SEARCH_SQL}) h
      JOIN case_history c ON c.case_id = h.doc_id),
b AS (SELECT l.category, l.request_id, min(h.rank) AS rank FROM l
      LEFT JOIN h ON h.request_id = l.request_id AND h.found = l.category GROUP BY ALL)
SELECT category, count(*) AS requests, count(*) FILTER (WHERE rank = 1) AS top1, count(rank) AS top3,
  avg(coalesce(1.0 / rank, 0.0)) AS mean_reciprocal_rank FROM b GROUP BY category
"""


def approx_similar_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate three-nearest search (inverted file over lists around drawn cases)."""
    return _hits(spark, tables_dir, approximate=True)


def assemble_case_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's hits as one context text and an ordered source list."""
    return R.assemble_context(_hits(spark, tables_dir))


ASSEMBLE_CASE_CONTEXT_SQL = f"""
WITH h AS ({TOP_SIMILAR_CASES_SQL})
SELECT request_id, array_to_string(list(page_content ORDER BY rank), chr(10) || chr(10)) AS context,
  list(page_content ORDER BY rank) AS sources, CAST(count(*) AS INTEGER) AS n_hits
FROM h GROUP BY request_id
"""


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Help requests, one row per request id (redelivered copies are identical)."""
    return read_table(spark, tables_dir, "help_requests").dropDuplicates(["request_id"])


def render_support_prompts(spark: SparkSession, tables_dir: str, template: str = R.DEFAULT_PROMPT) -> DataFrame:
    """The assistant prompt for each request with text, filled with its context."""
    req = distinct_requests(spark, tables_dir).filter(~G.blank("text"))
    ctx = R.assemble_context(_hits(spark, tables_dir))
    joined = req.join(ctx, "request_id", "left")
    return joined.select("request_id", R.render_prompt(template, F.col("context"), F.col("text")).alias("prompt"))


def _sql_prompt(template: str) -> str:
    parts = template.replace("{context}", "\x00C\x00").replace("{question}", "\x00Q\x00").split("\x00")
    sql = []
    for p in parts:
        if p == "C":
            sql.append("coalesce(c.context, '')")
        elif p == "Q":
            sql.append("r.text")
        elif p:
            sql.append(sql_q(p))
    return " || ".join(sql)


RENDER_SUPPORT_PROMPTS_SQL = f"""
WITH c AS ({ASSEMBLE_CASE_CONTEXT_SQL}),
r AS (SELECT DISTINCT request_id, text FROM help_requests)
SELECT r.request_id, {_sql_prompt(R.DEFAULT_PROMPT)} AS prompt FROM r LEFT JOIN c USING (request_id)
WHERE r.text IS NOT NULL AND {sql_strip('r.text')} <> ''
"""


def suggest_resolutions(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """Suggested resolution and sources for every request: the nearest case's
    resolution, or the no-solution sentence. With a `generator` of answers from
    prompts, its reply is the answer, and a column `error` tells why one failed."""
    req = distinct_requests(spark, tables_dir).select("request_id", "text")
    hits = _hits(spark, tables_dir)
    cases = read_table(spark, tables_dir, "case_history").select(F.col("case_id").alias("doc_id"),
                                                                 "resolution_notes")
    top = hits.filter(F.col("rank") == 1).join(cases, "doc_id").select("request_id", "resolution_notes")
    ctx = R.assemble_context(hits)
    out = req.join(ctx, "request_id", "left").join(top, "request_id", "left")
    is_blank = G.blank("text")
    answer = F.when(is_blank, F.lit(None)).when(F.col("resolution_notes").isNotNull(), F.col("resolution_notes")) \
        .otherwise(F.lit(R.NO_SOLUTION))
    sources = F.when(is_blank, F.lit(None)).otherwise(
        F.coalesce(F.col("sources"), F.array().cast("array<string>")))
    suggested = out.select("request_id", answer.alias("answer"), sources.alias("sources"))
    if generator is None:
        return suggested
    replies = generate_resolutions(spark, tables_dir, generator)
    return suggested.drop("answer").join(replies, "request_id", "left").select("request_id", "answer", "sources", "error")


_BLANK_R = f"(r.text IS NULL OR {sql_strip('r.text')} = '')"
SUGGEST_RESOLUTIONS_SQL = f"""
WITH h AS ({TOP_SIMILAR_CASES_SQL}),
c AS (SELECT request_id, list(page_content ORDER BY rank) AS sources FROM h GROUP BY request_id),
t AS (SELECT h.request_id, ch.resolution_notes FROM h JOIN case_history ch ON ch.case_id = h.doc_id
      WHERE h.rank = 1),
r AS (SELECT DISTINCT request_id, text FROM help_requests)
SELECT r.request_id,
  CASE WHEN {_BLANK_R} THEN NULL ELSE coalesce(t.resolution_notes, 'No relevant solution found.') END AS answer,
  CASE WHEN {_BLANK_R} THEN NULL ELSE coalesce(c.sources, []) END AS sources
FROM r LEFT JOIN c USING (request_id) LEFT JOIN t USING (request_id)
"""


def generate_resolutions(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """Send each rendered prompt to a generator at temperature 0 and keep the
    first text part of the reply; errors are recorded per row. Without a
    generator, an offline stand-in answers with the prompt's first retrieved
    resolution, or the no-solution sentence."""
    prompts = render_support_prompts(spark, tables_dir)
    return R.generate_answers(prompts, generator or offline_generator)


def answer_requests_from_text(spark: SparkSession, tables_dir: str, encoder_factory=None, generator=None) -> DataFrame:
    """doc_ids, sources, answer and error for each request, from its text alone.

    Requests and case documents go through one encoder, and each distinct text is searched and answered
    once, so equal texts get equal results. `generator` answers a prompt; its failures stay in their rows
    as `error`. Without one the answer is the nearest case's resolution. A blank text gives NULLs."""
    requests = distinct_requests(spark, tables_dir).select("request_id", "text")
    texts = cut_lineage(requests.where(~G.blank("text")).groupBy("text").agg(F.min("request_id").alias("query_id")), "texts")
    docs = cut_lineage(build_case_documents(spark, tables_dir).select(
        "doc_id", "page_content", embed_column("page_content", encoder_factory).alias("embedding")), "case-vectors")
    hits = R.exact_top_k(texts.select("query_id", embed_column("text", encoder_factory).alias("embedding")), docs, k=3)
    named = hits.join(docs.select("doc_id", "page_content"), "doc_id")
    ordered = F.array_sort(F.collect_list(F.struct("rank", "doc_id", "page_content")))
    found = texts.join(named.groupBy("query_id").agg(ordered.alias("hits")), "query_id", "left").select(
        "query_id", "text", F.coalesce(F.col("hits.doc_id"), F.array().cast("array<bigint>")).alias("doc_ids"),
        F.coalesce(F.col("hits.page_content"), F.array().cast("array<string>")).alias("sources"))
    found = cut_lineage(found, "found")
    if generator is None:
        cases = read_table(spark, tables_dir, "case_history").select(F.col("case_id").alias("nearest"), "resolution_notes")
        answers = found.select("query_id", F.get("doc_ids", F.lit(0)).alias("nearest")).join(cases, "nearest", "left").select(
            "query_id", F.coalesce("resolution_notes", F.lit(R.NO_SOLUTION)).alias("answer"), F.lit(None).cast("string").alias("error"))
    else:
        prompt = R.render_prompt(R.DEFAULT_PROMPT, F.array_join("sources", "\n\n"), F.col("text"))
        answers = cut_lineage(R.generate_answers(found.select("query_id", prompt.alias("prompt")), generator, "query_id"), "answers")
    results = found.join(answers, "query_id").drop("query_id")
    return requests.join(results, "text", "left").select("request_id", "doc_ids", "sources", "answer", "error")


def offline_generator(prompt: str) -> str:
    """Stand-in language model: the first `Resolution:` line of the context."""
    for line in prompt.splitlines():
        if line.startswith("Resolution: "):
            return line[len("Resolution: "):]
    return R.NO_SOLUTION


def embed_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode case documents and help requests with one sentence encoder into
    unit vectors (offline default: hashed lexical encoder, 384 dimensions)."""
    docs = build_case_documents(spark, tables_dir).select(
        F.lit("case").alias("source"), F.col("doc_id").alias("id"), F.col("page_content").alias("text"))
    req = distinct_requests(spark, tables_dir).filter(~G.blank("text")).select(
        F.lit("request").alias("source"), F.col("request_id").alias("id"), "text")
    both = docs.unionByName(req)
    return both.select("source", "id", embed_column("text").alias("embedding"))


def junk_text_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, unknown-word ratio and junk flag per distinct request."""
    req = distinct_requests(spark, tables_dir)
    return G.junk_scores(req, read_table(spark, tables_dir, "lexicon")).drop("is_blank")


JUNK_TEXT_GATE_SQL = """
WITH r AS (SELECT DISTINCT request_id, text FROM help_requests),
w AS (SELECT request_id, coalesce(regexp_extract_all(lower(text), '[a-z'']+'), []) AS words FROM r),
lx AS (SELECT lower(word) AS word, bool_or(is_keyword) AS kw FROM lexicon GROUP BY 1),
dw AS (SELECT request_id, unnest(list_distinct(words)) AS word FROM w),
s AS (SELECT dw.request_id, count(*) FILTER (WHERE lx.word IS NULL) AS unknown, bool_or(coalesce(lx.kw, false)) AS has_kw
      FROM dw LEFT JOIN lx USING (word) GROUP BY dw.request_id)
SELECT w.request_id, CAST(len(words) AS INTEGER) AS n_words, CAST(coalesce(s.unknown, 0) AS INTEGER) AS unknown_distinct,
  CASE WHEN len(words) > 0 THEN 1 - coalesce(s.unknown, 0) / len(words) END AS known_ratio,
  (len(words) = 0 OR 1 - coalesce(s.unknown, 0) / len(words) < 0.5 OR NOT coalesce(s.has_kw, false)) AS junk
FROM w LEFT JOIN s USING (request_id)
"""


def knn_vote_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Category of each request by majority vote of its k nearest labelled cases."""
    cases = read_table(spark, tables_dir, "case_history").filter(F.col("category").isNotNull()).select(
        F.col("case_id"), "category")
    points = read_table(spark, tables_dir, "case_vectors").join(cases, "case_id")
    queries = read_table(spark, tables_dir, "request_vectors")
    hits = R.exact_top_k(queries, points.withColumnRenamed("case_id", "doc_id"), k=k, query_id="request_id")
    labelled = hits.join(cases.withColumnRenamed("case_id", "doc_id"), "doc_id")
    votes = labelled.groupBy("query_id", "category").agg(F.count(F.lit(1)).cast("int").alias("votes"),
                                                         F.min("rank").alias("_best"))
    w = Window.partitionBy("query_id").orderBy(F.desc("votes"), F.asc("category"))
    winner = votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    nearest = labelled.filter(F.col("rank") == 1).select("query_id", F.col("doc_id").alias("nearest_case_id"))
    return winner.join(nearest, "query_id").select(
        F.col("query_id").alias("request_id"), F.col("category").alias("predicted_category"), "votes",
        "nearest_case_id")


KNN_VOTE_CATEGORY_SQL = f"""
WITH d AS (SELECT v.case_id AS doc_id, v.embedding, c.category FROM case_vectors v
           JOIN case_history c ON c.case_id = v.case_id WHERE c.category IS NOT NULL),
q AS (SELECT DISTINCT request_id, embedding FROM request_vectors),
p AS (SELECT q.request_id, d.doc_id, d.category, {_DIST_SQL} AS distance FROM q, d),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, doc_id) AS rank FROM p)
      WHERE rank <= 5),
v AS (SELECT request_id, category, count(*) AS votes FROM h GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY votes DESC, category) AS r
         FROM v) WHERE r = 1)
SELECT best.request_id, best.category AS predicted_category, CAST(best.votes AS INTEGER) AS votes,
  h.doc_id AS nearest_case_id
FROM best JOIN h ON h.request_id = best.request_id AND h.rank = 1
"""


def dedupe_case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of complete cases whose normalised issue and resolution repeat:
    the smallest case id and the group size."""
    cases = read_table(spark, tables_dir, "case_history")
    complete = cases.filter(R.usable_text("issue_description") & R.usable_text("resolution_notes"))
    keyed = complete.select("case_id", normalize_text("issue_description").alias("_i"),
                            normalize_text("resolution_notes").alias("_r"))
    return keyed.groupBy("_i", "_r").agg(F.min("case_id").alias("kept_case_id"),
                                         F.count(F.lit(1)).alias("copies")).drop("_i", "_r")


def _dedupe_sql() -> str:
    from caseflow.plans.text_jobs import sql_normalize
    return f"""
SELECT min(doc_id) AS kept_case_id, count(*) AS copies FROM (
  SELECT doc_id, {sql_normalize('c.issue_description')} AS i, {sql_normalize('c.resolution_notes')} AS r
  FROM ({_DOCS_SQL}) d JOIN case_history c ON c.case_id = d.doc_id)
GROUP BY i, r
"""


DEDUPE_CASE_HISTORY_SQL = _dedupe_sql()
