"""Training jobs: the shared text-plus-metadata feature set, the compared
classifier families, the two-target triage models and
their save/reload check, plus metrics over prediction rows.

Features are built once per target and persisted (checkpointed into the shared
work folder), then every learner reads the same frame. Fitted state that the
service needs again (vocabulary, idf, medians, levels, label orders) is small
and saved beside the models as Parquet."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.strings import normalize_text, strip_ws
from caseflow.operators import boosting as B
from caseflow.operators import deep_tree as D
from caseflow.operators import gate as G
from caseflow.operators import metrics as MT
from caseflow.operators import models as M
from caseflow.operators import prep as P
from caseflow.operators import text as X
from caseflow.plans.clean_sql import CLEAN_TICKETS_SQL
from caseflow.plans.cleaning import cleaned_tickets, input_version
from caseflow.plans.model_prep import SQL_HASH
from caseflow.plans.retrieval_jobs import distinct_requests
from caseflow.session import cut_lineage, job_path, read_table

TARGETS = ("category", "priority")


def for_targets(job: Callable[[str], object]) -> dict:
    """Runs a job for all targets at the same time; its Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(TARGETS)) as pool:
        return dict(zip(TARGETS, pool.map(job, TARGETS)))


@dataclass
class TargetFeatures:
    """Feature frame of one target: ticket_id, is_test, label, label_index,
    features; plus the fitted pieces needed to rebuild it."""

    target: str
    frame: DataFrame
    labels: list
    n_features: int
    tfidf: X.TfidfModel
    medians: dict
    levels: dict


def _label_codes(df: DataFrame) -> tuple[list, DataFrame]:
    """The labels of the training rows in sorted order, and `df` with their codes; other labels get none."""
    labels = sorted(r["label"] for r in df.filter(~F.col("is_test")).select("label").distinct().collect())
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    return labels, df.withColumn("label_index", F.element_at(mapping, F.col("label")))


@dataclass
class TicketFacts:
    """What every target's features are made from: each ticket's terms and metadata, the names of the
    chosen numeric columns and the levels of the chosen categorical ones."""

    rows: DataFrame
    numeric: list
    levels: dict


def ticket_facts(cleaned: DataFrame, preset: X.TextPreset | None = None) -> TicketFacts:
    """Terms of the normalised text and selected metadata of all tickets with a text. They don't depend on
    the target, so texts are read only once."""
    base = P.exclude_leaky_columns(cleaned.withColumn("_id", F.col("ticket_id"))).withColumnRenamed("_id", "ticket_id")
    candidates = [c for c in base.columns if c not in ("ticket_id", "issue_description", *TARGETS)]
    chosen = P.low_cardinality(base.select(*candidates), candidates).filter("selected").collect()
    numeric = [r["column_name"] for r in chosen if r["kind"] == "numeric"]
    levels: dict = {r["column_name"]: [] for r in chosen if r["kind"] == "categorical"}
    if levels:
        for r in P.fit_levels(base, list(levels)).orderBy("column_name", "level_index").collect():
            levels[r["column_name"]].append(r["level"])
    texts = base.withColumn("clean_text", normalize_text("issue_description")).filter(F.col("clean_text").isNotNull())
    terms = X.with_terms(texts, "clean_text", replace(preset or X.comparison_preset(), normalize=False))
    return TicketFacts(cut_lineage(terms.select("ticket_id", *TARGETS, "terms", *numeric, *levels), "facts"), numeric, levels)


def text_metadata_features(cleaned: DataFrame, target: str, preset: X.TextPreset | None = None,
                           seed: int = 42, facts: TicketFacts | None = None) -> TargetFeatures:
    """Features of one target: TF-IDF of normalised text (fitted on training
    rows) followed by selected metadata (numbers imputed with training medians,
    categories dummy-coded over the whole table, first level dropped). The `facts`
    of `cleaned` may be given, so that several targets share them."""
    preset = preset or X.comparison_preset()
    facts = facts or ticket_facts(cleaned, preset)
    rows = facts.rows.filter(F.col(target).isNotNull()).withColumn("label", F.col(target)).drop(*TARGETS)
    rows = cut_lineage(P.stratified_split(rows, label="label", seed=seed))
    train = rows.filter(~F.col("is_test"))
    tfidf = X.fit_tfidf(train, "ticket_id", "terms", preset.min_df, preset.max_terms)
    medians = P.fit_medians(train, facts.numeric) if facts.numeric else {}

    feats = P.fill_values(tfidf.transform(rows, "terms", "_text_vec"), medians)
    inputs = ["_text_vec", *facts.numeric]
    # Dummies are counts of the row's own levels, so a row costs one look-up for each column, not one for each level.
    dummies = [f"{i}={level}" for i, levels in enumerate(facts.levels.values()) for level in levels[1:]]
    if dummies:
        own = F.array(*[F.coalesce(F.concat(F.lit(f"{i}="), F.col(c).cast("string")), F.lit("")) for i, c in enumerate(facts.levels)])
        feats = CountVectorizerModel.from_vocabulary(dummies, inputCol="_levels", outputCol="_dummies").transform(
            feats.withColumn("_levels", own))
        inputs.append("_dummies")
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    labels, out = _label_codes(assembler.transform(feats))
    frame = cut_lineage(out.select("ticket_id", "is_test", "label", "label_index", "features"))
    n_features = len(tfidf.terms) + len(facts.numeric) + len(dummies)
    return TargetFeatures(target, frame, labels, n_features, tfidf, medians, facts.levels)


_FACTS: dict = {}
_FACTS_LOCK = Lock()
_FEATURES: dict = {}


def shared_features(spark: SparkSession, tables_dir: str, target: str) -> TargetFeatures:
    """The persisted feature set of one target, built once per session."""
    table = (spark.sparkContext.applicationId, input_version(spark, tables_dir))
    memo = (*table, target)
    if memo not in _FEATURES:
        with _FACTS_LOCK:  # targets may ask at the same time, and tickets need cleaning only once
            cleaned = cleaned_tickets(spark, tables_dir)
            if table not in _FACTS:
                _FACTS[table] = ticket_facts(cleaned)
        _FEATURES[memo] = text_metadata_features(cleaned, target, facts=_FACTS[table])
    return _FEATURES[memo]


def train_text_metadata_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket and target: split side, label, vector length and non-zeros;
    the fitted vocabulary, medians and levels are saved beside them."""
    parts = []
    for t in TARGETS:
        tf = shared_features(spark, tables_dir, t)
        save_feature_state(spark, tf, job_path(spark, "text_metadata", input_version(spark, tables_dir), t))
        nonzero = F.size(F.filter(B.sparse_entries()[1], lambda x: x != 0)).cast("int")
        parts.append(tf.frame.select("ticket_id", F.lit(t).alias("target"), "is_test", "label",
                                     F.lit(tf.n_features).alias("n_features"), nonzero.alias("nonzero")))
    return parts[0].unionByName(parts[1])


def save_feature_state(spark: SparkSession, tf: TargetFeatures, path: str) -> None:
    """Vocabulary with idf, medians and levels as small Parquet tables."""
    tf.tfidf.vocabulary_frame(spark).write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    spark.createDataFrame([(k, v) for k, v in tf.medians.items()], "column_name string, median double") \
        .write.mode("overwrite").parquet(os.path.join(path, "medians"))
    spark.createDataFrame([(c, lev, i) for c, ls in tf.levels.items() for i, lev in enumerate(ls)],
                          "column_name string, level string, level_index int") \
        .write.mode("overwrite").parquet(os.path.join(path, "levels"))


# --- learners ---------------------------------------------------------------------

def _decode(preds: DataFrame, labels: list, target: str, model_name: str) -> DataFrame:
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    return preds.select("ticket_id", F.lit(target).alias("target"), F.col("label").alias("actual"),
                        F.element_at(mapping, F.col("prediction").cast("double")).alias("predicted"),
                        F.lit(model_name).alias("model"))


def _estimator(name: str, n_train: int):
    if name == "boosted_trees_100":
        return B.BoostedTrees(B.COMPARISON_BOOSTING)
    if name == "boosted_trees_200":
        return B.BoostedTrees(B.LEAFWISE_BOOSTING)
    if name == "boosted_trees_300":
        return B.BoostedTrees(B.SERVING_BOOSTING)
    if name == "decision_tree":
        return D.DeepTree(M.MAX_TREE_DEPTH)
    if name == "logistic_regression":
        return M.logistic_regression(n_train)
    if name == "linear_svm":
        return M.linear_svm(n_train)
    raise ValueError(name)


def fit_and_predict(tf: TargetFeatures, name: str) -> tuple[DataFrame, float, object]:
    """Fit one learner on the training rows and predict the test rows."""
    train = tf.frame.filter(~F.col("is_test"))
    test = tf.frame.filter(F.col("is_test"))
    if name == "knn_5":
        import time
        start = time.perf_counter()
        pred = M.knn_predict(train, test, k=5).join(test.select("ticket_id", "label"), "ticket_id")
        pred = cut_lineage(pred)
        return _decode(pred, tf.labels, tf.target, name), time.perf_counter() - start, None
    train = M.right_size(train, len(tf.labels) if name == "linear_svm" else 1).persist()
    fitted = M.fit_timed(name, _estimator(name, train.count()), train)
    train.unpersist()
    pred = fitted.model.transform(test)
    return _decode(pred, tf.labels, tf.target, name), fitted.seconds, fitted.model


_FITS: dict = {}


def fitted_predictions(spark: SparkSession, tables_dir: str, target: str, name: str) -> tuple[DataFrame, float]:
    """Test predictions and fit seconds of one learner on one target's shared
    features, fitted once per session and written to the work folder."""
    memo = (spark.sparkContext.applicationId, input_version(spark, tables_dir), target, name)
    if memo not in _FITS:
        pred, seconds, _ = fit_and_predict(shared_features(spark, tables_dir, target), name)
        path = job_path(spark, "predictions", input_version(spark, tables_dir), target, name)
        pred.write.mode("overwrite").parquet(path)
        _FITS[memo] = (path, seconds)
    path, seconds = _FITS[memo]
    return spark.read.parquet(path), seconds


def predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    parts = [pred for pred, _ in for_targets(lambda t: fitted_predictions(spark, tables_dir, t, name)).values()]
    return parts[0].unionByName(parts[1]).select("ticket_id", "target", "actual", "predicted")


def train_boosted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of boosted trees (comparison preset)."""
    return predictions(spark, tables_dir, "boosted_trees_100")


def train_leafwise_boosted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the 200-round, depth-5 boosted-tree preset."""
    return predictions(spark, tables_dir, "boosted_trees_200")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of a single decision tree (up to MAX_TREE_DEPTH levels)."""
    return predictions(spark, tables_dir, "decision_tree")


def train_logistic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of multinomial logistic regression."""
    return predictions(spark, tables_dir, "logistic_regression")


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of one-vs-rest linear SVMs."""
    return predictions(spark, tables_dir, "linear_svm")


COMPARED_MODELS = ("boosted_trees_100", "boosted_trees_200", "decision_tree", "logistic_regression",
                   "linear_svm", "knn_5")


def compare_ticket_classifiers(spark: SparkSession, tables_dir: str, models=COMPARED_MODELS) -> DataFrame:
    """Accuracy, macro F1 (4 places) and fit seconds (2 places) per target and
    model on the shared features."""
    rows = []
    preds = []
    for t in TARGETS:
        for name in models:
            pred, seconds = fitted_predictions(spark, tables_dir, t, name)
            preds.append(pred)
            rows.append((t, name, float(seconds)))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    allp = cut_lineage(allp)
    acc = MT.accuracy(allp)
    f1 = MT.macro_f1(allp)
    secs = spark.createDataFrame(rows, "target string, model string, train_seconds double")
    return acc.join(f1, ["model", "target"]).join(secs, ["model", "target"]).select(
        "target", "model", F.round("accuracy", 4).alias("accuracy"), F.round("macro_f1", 4).alias("macro_f1"),
        F.round("train_seconds", 2).alias("train_seconds"))


# --- metrics over a baseline learner ------------------------------------------------

def product_majority_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction rows of a baseline learner, per target: the most common
    training label among tickets of the same product (ties to the smallest
    label), else the overall training majority. Split as stratified_split per
    target. Columns: model, ticket_id, target, actual, predicted."""
    cleaned = cleaned_tickets(spark, tables_dir)
    roles = P.project_roles(cleaned, others=["product"])
    parts = []
    for t in TARGETS:
        rows = roles.filter(F.col("text").isNotNull() & F.col(t).isNotNull()).select(
            "ticket_id", "product", F.col(t).alias("label"))
        rows = P.stratified_split(rows)
        train = rows.filter(~F.col("is_test"))
        per = train.filter(F.col("product").isNotNull()).groupBy("product", "label").agg(
            F.count(F.lit(1)).alias("n"))
        best = per.groupBy("product").agg(F.min(F.struct(-F.col("n"), F.col("label"))).alias("b")).select(
            "product", F.col("b.label").alias("_pl"))
        overall = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(
            F.desc("n"), F.asc("label")).limit(1).collect()
        fallback = overall[0]["label"] if overall else None
        test = rows.filter(F.col("is_test"))
        pred = P.join_small(test, best, on="product", how="left").select(
            F.lit("product_majority").alias("model"), "ticket_id", F.lit(t).alias("target"),
            F.col("label").alias("actual"), F.coalesce(F.col("_pl"), F.lit(fallback)).alias("predicted"))
        parts.append(pred)
    return parts[0].unionByName(parts[1])


def score_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per model and target of the baseline learner's predictions."""
    return MT.accuracy(product_majority_predictions(spark, tables_dir))


def score_macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro F1 per model and target of the baseline learner's predictions."""
    return MT.macro_f1(product_majority_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label precision, recall, F1, support and averages for the baseline."""
    return MT.classification_report(product_majority_predictions(spark, tables_dir))


_PREDICTIONS_SQL = f"""WITH cleaned AS ({CLEAN_TICKETS_SQL}),
l AS (SELECT ticket_id, 'category' AS target, category AS label, product FROM cleaned
      WHERE issue_description IS NOT NULL AND category IS NOT NULL
      UNION ALL
      SELECT ticket_id, 'priority' AS target, priority AS label, product FROM cleaned
      WHERE issue_description IS NOT NULL AND priority IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY target, label ORDER BY {SQL_HASH}, ticket_id)
                <= round(0.2 * count(*) OVER (PARTITION BY target, label)) AS is_test FROM l),
tr AS (SELECT * FROM s WHERE NOT is_test),
pp AS (SELECT target, product, label, count(*) AS n FROM tr WHERE product IS NOT NULL GROUP BY ALL),
best AS (SELECT target, product, arg_min(label, (-n, label)) AS pl FROM pp GROUP BY target, product),
ov AS (SELECT target, arg_min(label, (-n, label)) AS fl
       FROM (SELECT target, label, count(*) AS n FROM tr GROUP BY ALL) GROUP BY target),
preds AS (SELECT 'product_majority' AS model, s.ticket_id, s.target, s.label AS actual,
                 coalesce(best.pl, ov.fl) AS predicted
          FROM s LEFT JOIN best ON best.target = s.target AND best.product = s.product
          LEFT JOIN ov ON ov.target = s.target WHERE s.is_test),
a AS (SELECT model, target, actual AS label, count(*) AS n_actual,
             count(*) FILTER (WHERE predicted = actual) AS tp FROM preds GROUP BY ALL),
pr AS (SELECT model, target, predicted AS label, count(*) AS n_pred FROM preds
       WHERE predicted IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.model, pr.model) AS model, coalesce(a.target, pr.target) AS target,
             coalesce(a.label, pr.label) AS label, coalesce(tp, 0) AS tp, coalesce(n_actual, 0) AS na,
             coalesce(n_pred, 0) AS np
      FROM a FULL JOIN pr ON a.model = pr.model AND a.target = pr.target AND a.label = pr.label),
m AS (SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS prec,
             CASE WHEN na > 0 THEN tp / na ELSE 0.0 END AS rec FROM j),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM m)
"""

SCORE_ACCURACY_SQL = f"""{_PREDICTIONS_SQL}
SELECT model, target, count(*) AS rows, avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM preds GROUP BY model, target
"""

SCORE_MACRO_F1_SQL = f"""{_PREDICTIONS_SQL}
SELECT model, target, CAST(count(*) AS INTEGER) AS labels, avg(f1) AS macro_f1 FROM f GROUP BY model, target
"""

CLASSIFICATION_REPORT_SQL = f"""{_PREDICTIONS_SQL},
t AS (SELECT model, target, count(*) AS n FROM preds GROUP BY ALL)
SELECT model, target, label, prec AS precision, rec AS recall, f1, na AS support FROM f
UNION ALL
SELECT f.model, f.target, 'macro avg', avg(prec), avg(rec), avg(f1), any_value(t.n) FROM f
JOIN t USING (model, target) GROUP BY f.model, f.target
UNION ALL
SELECT f.model, f.target, 'weighted avg', sum(prec * na) / sum(na), sum(rec * na) / sum(na), sum(f1 * na) / sum(na),
  any_value(t.n) FROM f JOIN t USING (model, target) GROUP BY f.model, f.target
"""


# --- two-target triage models -------------------------------------------------------

@dataclass
class TriageModels:
    """Fitted triage service: vocabulary with idf, and per target boosted trees
    with their sorted label order."""

    tfidf: X.TfidfModel
    models: dict
    labels: dict


def triage_rows(cleaned: DataFrame, seed: int = 42) -> DataFrame:
    """Tickets with description, category and priority, with one hold-out
    stratified by category."""
    rows = cleaned.filter(F.col("issue_description").isNotNull() & F.col("category").isNotNull()
                          & F.col("priority").isNotNull()).select(
        "ticket_id", "issue_description", "category", "priority")
    return P.stratified_split(rows.withColumn("label", F.col("category")), label="label", seed=seed).drop("label")


def fit_triage(cleaned: DataFrame, preset: B.BoostingPreset = B.SERVING_BOOSTING) -> tuple[TriageModels, DataFrame]:
    """Fit the vocabulary and weights on training rows only, then one boosted
    model per target on the shared TF-IDF features. Returns the models and the
    persisted feature frame (ticket_id, is_test, category, priority, features)."""
    serving = X.serving_preset()
    rows = cut_lineage(X.with_terms(triage_rows(cleaned), "issue_description", serving))
    tfidf = X.fit_tfidf(rows.filter(~F.col("is_test")), "ticket_id", "terms", serving.min_df, serving.max_terms)
    feats = cut_lineage(tfidf.transform(rows, "terms", "features").select(
        "ticket_id", "is_test", "category", "priority", "features"))

    def fit(target: str) -> tuple[list, B.BoostedTreesModel]:
        labels, coded = _label_codes(feats.withColumn("label", F.col(target)))
        return labels, B.BoostedTrees(preset).fit(coded.filter(~F.col("is_test")))

    fitted = for_targets(fit)
    return TriageModels(tfidf, {t: m for t, (_, m) in fitted.items()}, {t: labels for t, (labels, _) in fitted.items()}), feats


def predict_triage(tm: TriageModels, df: DataFrame, text_col: str, key: str) -> DataFrame:
    """(key, category, priority) predicted for each row of `df`."""
    feats = tm.tfidf.transform(X.with_terms(df.select(key, text_col), text_col, X.serving_preset()).select(
        key, "terms"), "terms", "features")
    out = feats.select(key, "features")
    for t in TARGETS:
        mapping = F.create_map(*[x for i, lab in enumerate(tm.labels[t]) for x in (F.lit(float(i)), F.lit(lab))])
        out = tm.models[t].transform(out).withColumn(t, F.element_at(mapping, F.col("prediction"))).drop(
            "prediction")
    return out.select(key, *TARGETS)


_TRIAGE: dict = {}


def triage_models(spark: SparkSession, tables_dir: str) -> tuple[TriageModels, DataFrame]:
    memo = (spark.sparkContext.applicationId, input_version(spark, tables_dir))
    if memo not in _TRIAGE:
        _TRIAGE[memo] = fit_triage(cleaned_tickets(spark, tables_dir))
    return _TRIAGE[memo]


def triage_predictions(tm: TriageModels, feats: DataFrame) -> DataFrame:
    """Prediction rows (model, ticket_id, target, actual, predicted) on the test rows."""
    test = feats.filter(F.col("is_test"))
    parts = []
    for t in TARGETS:
        mapping = F.create_map(*[x for i, lab in enumerate(tm.labels[t]) for x in (F.lit(float(i)), F.lit(lab))])
        pred = tm.models[t].transform(test.select("ticket_id", "features", F.col(t).alias("actual")))
        parts.append(pred.select(F.lit("triage_boosted_trees").alias("model"), "ticket_id", F.lit(t).alias("target"),
                                 "actual", F.element_at(mapping, F.col("prediction")).alias("predicted")))
    return parts[0].unionByName(parts[1])


def save_triage(spark: SparkSession, tm: TriageModels, path: str) -> None:
    """Both models, the vocabulary with idf and the label orders."""
    for t in TARGETS:
        tm.models[t].save(spark, os.path.join(path, f"{t}_model"))
        spark.createDataFrame([(lab, i) for i, lab in enumerate(tm.labels[t])], "label string, code int") \
            .write.mode("overwrite").parquet(os.path.join(path, f"{t}_labels"))
    tm.tfidf.vocabulary_frame(spark).write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    spark.createDataFrame([(tm.tfidf.n_docs,)], "n_docs bigint").write.mode("overwrite").parquet(
        os.path.join(path, "vocabulary_docs"))


TRIAGE_COMPONENTS = ("category_model", "priority_model", "vocabulary", "category_labels", "priority_labels")


def triage_components_present(spark: SparkSession, path: str) -> dict:
    """Whether each saved component can be read."""
    def readable(component: str) -> bool:
        try:
            return not spark.read.parquet(os.path.join(path, component)).isEmpty()
        except AnalysisException:
            return False

    return {component: readable(component) for component in TRIAGE_COMPONENTS}


def load_triage(spark: SparkSession, path: str) -> TriageModels:
    """Reload saved triage models; fails naming every missing component."""
    present = triage_components_present(spark, path)
    missing = [c for c, ok in present.items() if not ok]
    if missing:
        raise FileNotFoundError(f"missing triage model component(s): {', '.join(missing)}")
    vocab = spark.read.parquet(os.path.join(path, "vocabulary")).orderBy("term_index").collect()
    n_docs = spark.read.parquet(os.path.join(path, "vocabulary_docs")).first()["n_docs"]
    tfidf = X.TfidfModel([r["term"] for r in vocab], [r["idf"] for r in vocab], n_docs)
    models, labels = {}, {}
    for t in TARGETS:
        labs = spark.read.parquet(os.path.join(path, f"{t}_labels")).orderBy("code").collect()
        labels[t] = [r["label"] for r in labs]
        models[t] = B.BoostedTreesModel.load(spark, os.path.join(path, f"{t}_model"))
    return TriageModels(tfidf, models, labels)


def train_triage_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: training and test rows, accuracy and macro F1 on the test
    rows. The models, vocabulary, label orders and per-class report are saved."""
    tm, feats = triage_models(spark, tables_dir)
    path = job_path(spark, "triage_models", input_version(spark, tables_dir))
    save_triage(spark, tm, path)
    preds = cut_lineage(triage_predictions(tm, feats))
    MT.classification_report(preds).write.mode("overwrite").parquet(os.path.join(path, "classification_report"))
    counts = feats.groupBy().agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                                 F.count_if(F.col("is_test")).alias("test_rows")).first()
    acc = MT.accuracy(preds).join(MT.macro_f1(preds), ["model", "target"])
    return acc.select("target", F.lit(counts["train_rows"]).cast("long").alias("train_rows"),
                      F.lit(counts["test_rows"]).cast("long").alias("test_rows"), "accuracy", "macro_f1")


def reload_triage_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the triage models, reload them and compare test predictions."""
    tm, feats = triage_models(spark, tables_dir)
    path = job_path(spark, "triage_models_reload", input_version(spark, tables_dir))
    save_triage(spark, tm, path)
    present = triage_components_present(spark, path)
    reloaded = load_triage(spark, path)
    before = triage_predictions(tm, feats).select("ticket_id", "target", F.col("predicted").alias("a"))
    after = triage_predictions(reloaded, feats).select("ticket_id", "target", F.col("predicted").alias("b"))
    diff = before.join(after, ["ticket_id", "target"], "full_outer").filter(~F.col("a").eqNullSafe(F.col("b")))
    per_target = {r["target"]: r["n"] for r in diff.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for c in TRIAGE_COMPONENTS:
        t = c.split("_")[0]
        rows.append((c, present[c], int(per_target.get(t, 0)) if c.endswith("_model") else 0))
    return spark.createDataFrame(rows, "component string, present boolean, mismatches bigint")


def triage_help_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per distinct request; category and priority for accepted ones."""
    tm, _ = triage_models(spark, tables_dir)
    req = distinct_requests(spark, tables_dir).select("request_id", "text")
    verdict = G.verdicts(req, read_table(spark, tables_dir, "lexicon"))
    accepted = req.join(verdict.filter(F.col("verdict") == "accepted"), "request_id", "left_semi")
    preds = predict_triage(tm, accepted, "text", "request_id")
    return verdict.join(preds, "request_id", "left").select("request_id", "verdict", *TARGETS)


def boosted_training_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy and macro F1 of the triage models after each boosting round, from one fit per target.

    `is_best` marks the first round with the highest accuracy of its target."""
    tm, feats = triage_models(spark, tables_dir)
    counts = feats.agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test")).first()
    tallies = []
    for t in TARGETS:
        code = F.array_position(F.array(*map(F.lit, tm.labels[t])), F.col(t)) - 1
        staged = tm.models[t].transform_by_round(feats.where("is_test").select(code.alias("actual"), "features"))
        each = staged.select("actual", F.posexplode("predictions").alias("round", "predicted"))
        tallies.append(each.groupBy(F.lit(t).alias("target"), (F.col("round") + 1).alias("round"), "actual", "predicted").agg(
            F.count(F.lit(1)).alias("n")))
    tally = cut_lineage(tallies[0].union(tallies[1]), "tally")

    # F1 of a label is 2 * hits / (rows with it + predictions of it); labels with neither don't count.
    hits = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    sides = tally.select("target", "round", F.explode(F.array(
        F.struct(F.col("actual").cast("int").alias("label"), hits.alias("hits"), "n"),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("hits"), "n"))).alias("side"))
    per_label = sides.groupBy("target", "round", "side.label").agg((2 * F.sum("side.hits") / F.sum("side.n")).alias("f1"), F.sum("side.hits").alias("hits"))
    scores = per_label.groupBy("target", "round").agg((F.sum("hits") / counts["test"]).alias("accuracy"), F.avg("f1").alias("macro_f1"))
    best = F.min(F.struct(-F.col("accuracy"), "round")).over(Window.partitionBy("target"))["round"]
    return scores.select("target", "round", F.lit(counts["train"]).cast("long").alias("train_rows"),
                         F.lit(counts["test"]).cast("long").alias("test_rows"), "accuracy", "macro_f1",
                         (F.col("round") == best).alias("is_best"))


def triage_scoring_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the triage models give the label that support staff gave, per request channel and target.

    A request that the junk gate rejects counts as wrong; requests without a label don't count."""
    found = triage_help_requests(spark, tables_dir)
    channels = distinct_requests(spark, tables_dir).select("request_id", "channel")
    given = read_table(spark, tables_dir, "request_labels").select("request_id", *[F.col(t).alias(f"given_{t}") for t in TARGETS])

    def plain(column: Column) -> Column:
        return F.lower(strip_ws(column))

    rows = found.join(channels, "request_id").join(given, "request_id").select("channel", "verdict", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), plain(F.col(t)).alias("predicted"), plain(F.col(f"given_{t}")).alias("given"))
        for t in TARGETS])).alias("p")).select("channel", "verdict", "p.*").where("given <> ''")
    counted = rows.groupBy("channel", "target").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("verdict") != "accepted").alias("rejected"),
        F.count_if((F.col("verdict") == "accepted") & (F.col("predicted") == F.col("given"))).alias("correct"))
    return counted.withColumn("accuracy", F.col("correct") / F.col("labelled"))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learners' input per ticket and target: one sparse vector holding the
    TF-IDF weights followed by the encoded metadata, given as its length and
    the indices and values of its non-zero entries."""
    parts = []
    for t in TARGETS:
        tf = shared_features(spark, tables_dir, t)
        indices, values = B.sparse_entries()
        filled = F.filter(F.arrays_zip(indices.alias("i"), values.alias("v")), lambda entry: entry["v"] != 0)
        parts.append(tf.frame.select(
            "ticket_id", F.lit(t).alias("target"), "is_test", F.lit(tf.n_features).alias("n_features"),
            filled["i"].alias("indices"), filled["v"].alias("values")))
    return parts[0].unionByName(parts[1])
