"""Text features: normalisation, tokens, stop words and bigrams, vocabulary,
smoothed idf and unit-length TF-IDF, in long form (ticket, term, weight) and in
vector form for MLlib.

Fitting the vocabulary is one partially aggregated shuffle keyed by term;
applying it is a broadcast join against the vocabulary, whose size is bounded
by `max_terms`, inside one hash partitioning of the documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from importlib import resources

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StopWordsRemover
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.functions.strings import col_, normalize_text, word_tokens


def english_stop_words() -> list[str]:
    text = resources.files("caseflow.resources").joinpath("english_stop_words.txt").read_text("utf-8")
    return [w for w in text.splitlines() if w and not w.startswith("#")]


def remove_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Tokens that are not stop words, in order; NULL stays NULL. The words form
    one constant map, so each token is a single lookup."""
    stops = F.create_map(*[v for w in sorted(set(stop_words)) for v in (F.lit(w), F.lit(True))])
    return F.filter(col_(tokens), lambda x: F.element_at(stops, x).isNull())


def bigrams(tokens: Column | str) -> Column:
    """Each pair of consecutive tokens joined by one space, in order."""
    t = col_(tokens)
    n = F.size(t)
    pairs = F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(t.isNull(), F.lit(None)).when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class TextPreset:
    """How documents become terms and how many terms are kept."""

    stop_words: tuple | None
    bigrams: bool
    min_df: int
    max_terms: int
    normalize: bool = False


def serving_preset() -> TextPreset:
    """English stop words, unigrams and bigrams, terms in >= 2 documents, 5,000 terms."""
    return TextPreset(stop_words=tuple(english_stop_words()), bigrams=True, min_df=2, max_terms=5000)


def comparison_preset() -> TextPreset:
    """Normalised text, unigrams, no stop words, 3,000 terms."""
    return TextPreset(stop_words=None, bigrams=False, min_df=1, max_terms=3000, normalize=True)


def with_terms(df: DataFrame, text: str, preset: TextPreset, out: str = "terms") -> DataFrame:
    """Adds the preset's terms of `text` as `out`. Stop words are removed by
    MLlib's StopWordsRemover (a hash-set lookup per token); the kept tokens are
    their own projection, so the bigrams read them without recomputing."""
    t = normalize_text(text) if preset.normalize else F.col(text)
    df = df.withColumn("_tok", word_tokens(t))
    if preset.stop_words:
        remover = StopWordsRemover(inputCol="_tok_in", outputCol="_kept", stopWords=list(preset.stop_words),
                                   caseSensitive=True)
        df = remover.transform(df.withColumn("_tok_in", F.coalesce("_tok", F.array().cast("array<string>"))))
        df = df.withColumn("_kept", F.when(F.col("_tok").isNotNull(), F.col("_kept"))).drop("_tok_in")
    else:
        df = df.withColumn("_kept", F.col("_tok"))
    terms = F.concat(F.col("_kept"), bigrams("_kept")) if preset.bigrams else F.col("_kept")
    return df.withColumn(out, terms).drop("_kept", "_tok")


def term_stats(docs: DataFrame, terms: str) -> DataFrame:
    """(term, doc_freq, total_count) in one partially aggregated shuffle: each
    document contributes its terms (counting occurrences) and its distinct
    terms (counting documents)."""
    sides = F.array(F.struct(F.col(terms).alias("terms"), F.lit(1).alias("n"), F.lit(0).alias("d")),
                    F.struct(F.array_distinct(terms).alias("terms"), F.lit(0).alias("n"), F.lit(1).alias("d")))
    pairs = docs.select(terms).select(F.inline(sides)).select(F.explode("terms").alias("term"), "n", "d")
    return pairs.groupBy("term").agg(F.sum("d").cast("long").alias("doc_freq"), F.sum("n").cast("long").alias("total_count"))


def fit_vocabulary(docs: DataFrame, doc_id: str, terms: str, min_df: int = 2,
                   max_terms: int = 5000) -> tuple[DataFrame, int]:
    """Vocabulary over `docs`: terms in at least `min_df` documents, the
    `max_terms` with the largest total count (ties by term), indexed in term
    order. Returns (term, term_index, doc_freq, total_count) and the number of
    documents. The kept terms are bounded by `max_terms`, so they are collected
    and rebuilt as a small table that later joins can broadcast."""
    spark = docs.sparkSession
    n_docs = docs.count()  # needs no terms, so only the next line extracts them
    stats = term_stats(docs, terms).filter(F.col("doc_freq") >= min_df)
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(max_terms).collect()
    rows = sorted((r["term"], int(r["doc_freq"]), int(r["total_count"])) for r in top)
    vocab = spark.createDataFrame(
        [(t, i, d, c) for i, (t, d, c) in enumerate(rows)],
        "term string, term_index int, doc_freq bigint, total_count bigint",
    )
    return vocab, n_docs


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed idf = ln((1 + n) / (1 + doc_freq)) + 1."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + 1.0)


def tfidf_long(docs: DataFrame, doc_id: str, terms: str, vocab_idf: DataFrame) -> DataFrame:
    """(doc_id, term, weight): count x idf over vocabulary terms, divided by the
    document's L2 norm. When `docs` arrive hash-partitioned by id (see
    `partition_docs`), the term counts and the per-document norm run inside that
    partitioning with no further shuffle; the vocabulary (bounded by max_terms)
    is broadcast."""
    idf = F.broadcast(vocab_idf.select("term", "idf"))
    exploded = docs.select(F.col(doc_id), F.explode(F.col(terms)).alias("term")).join(idf, "term")
    raw = exploded.groupBy(doc_id, "term").agg((F.count(F.lit(1)) * F.first("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(doc_id)))
    return raw.select(F.col(doc_id), "term", (F.col("raw") / norm).alias("weight"))


def partition_docs(df: DataFrame, doc_id: str) -> DataFrame:
    """Hash-partition documents by id before the CPU-heavy term extraction: it
    spreads the work over all cores even when the source has few files, and
    later per-document steps reuse the partitioning."""
    return df.repartition(doc_id)


@dataclass
class TfidfModel:
    """Fitted vocabulary and idf weights, in term-index order."""

    terms: list
    idf: list
    n_docs: int

    def vocabulary_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(t, i, float(w)) for i, (t, w) in enumerate(zip(self.terms, self.idf))],
            "term string, term_index int, idf double")

    def transform(self, df: DataFrame, terms: str, output: str) -> DataFrame:
        """Unit-length TF-IDF vectors: counts, times idf, L2-normalised. All
        three stages are row-local, so scoring never shuffles."""
        counts = CountVectorizerModel.from_vocabulary(self.terms, inputCol=terms, outputCol="_tf")
        scaled = ElementwiseProduct(scalingVec=DenseVector(self.idf), inputCol="_tf", outputCol="_tfidf")
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output)
        out = norm.transform(scaled.transform(counts.transform(df.withColumn(
            terms, F.coalesce(F.col(terms), F.array().cast("array<string>"))))))
        return out.drop("_tf", "_tfidf")


def fit_tfidf(docs: DataFrame, doc_id: str, terms: str, min_df: int, max_terms: int) -> TfidfModel:
    vocab, n = fit_vocabulary(docs, doc_id, terms, min_df, max_terms)
    rows = vocab.orderBy("term_index").collect()
    return TfidfModel(
        terms=[r["term"] for r in rows],
        idf=[math.log((1.0 + n) / (1.0 + r["doc_freq"])) + 1.0 for r in rows],
        n_docs=n,
    )
