"""Recipes that predict category and priority from a ticket's other fields, saved and loaded as one unit.

A recipe holds everything between a cleaned ticket and a label: the values that fill gaps, the
encoder, the model and the label order. Loading one fits nothing again."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import boosting as B
from caseflow.operators import metrics as MT
from caseflow.operators import models as M
from caseflow.operators import prep as P
from caseflow.plans.cleaning import cleaned_tickets, input_version
from caseflow.rules import DATE_FIELDS, IDENTIFIER_FIELDS, MEASURE_FIELDS
from caseflow.session import cut_lineage, job_path

TARGETS = ("category", "priority")
RECIPES = ("decision_tree", "boosted_trees")

#: Category-like fields of the tree recipe. The boosted recipe takes all columns but these others.
TREE_CATEGORICAL = ("product", "status", "channel", "region", "customer_gender", "subscription_type",
                    "escalated", "sla_breached", "operating_system", "browser", "payment_method", "language",
                    "preferred_contact_time", "customer_segment")
NOT_FEATURES = {*IDENTIFIER_FIELDS, *DATE_FIELDS, *TARGETS, "issue_description", "resolution_notes", "is_test", "label"}

#: Least gain of a split in the tree recipe. Ticket metadata tells little, and smaller gains come about by chance.
MIN_GAIN = 0.01

PARTS = ("fills", "encoder", "model", "labels")


@dataclass
class TabularRecipe:
    """A fitted recipe: fills by column, (mean, deviation) of scaled columns, encoder, model and labels in code order."""

    name: str
    fills: dict[str, float | str]
    scales: dict[str, tuple[float, float]]
    encoder: PipelineModel
    model: DecisionTreeClassificationModel | B.BoostedTreesModel
    labels: list[str]

    def features(self, tickets: DataFrame) -> DataFrame:
        """`tickets` with the model's input; unseen values count as none of the known ones."""
        return self.encoder.transform(P.apply_scaler(P.fill_values(tickets, self.fills), self.scales))

    def predict(self, tickets: DataFrame) -> DataFrame:
        """(ticket_id, predicted) for each cleaned ticket."""
        names = F.array(*map(F.lit, self.labels))
        found = self.model.transform(self.features(tickets).select("ticket_id", "features"))
        return found.select("ticket_id", F.get(names, F.col("prediction").cast("int")).alias("predicted"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the parts under `path`, each in a folder of its own name."""
        rows = [(name, None, value, None, None) if isinstance(value, str) else (name, value, None, None, None)
                for name, value in self.fills.items()]
        rows += [(name, None, None, *scale) for name, scale in self.scales.items()]
        fills = spark.createDataFrame(rows, "name string, number double, text string, mean double, deviation double")
        fills.withColumn("recipe", F.lit(self.name)).write.mode("overwrite").parquet(os.path.join(path, "fills"))
        self.encoder.write().overwrite().save(os.path.join(path, "encoder"))
        if isinstance(self.model, B.BoostedTreesModel):
            self.model.save(spark, os.path.join(path, "model"))
        else:
            self.model.write().overwrite().save(os.path.join(path, "model"))
        labels = spark.createDataFrame(list(enumerate(self.labels)), "code int, label string")
        labels.write.mode("overwrite").parquet(os.path.join(path, "labels"))


def missing_parts(spark: SparkSession, path: str) -> list[str]:
    """The parts of a saved recipe that aren't there."""
    def written(part: str) -> bool:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        try:
            return not files.load(os.path.join(path, part)).select("path").isEmpty()
        except AnalysisException:
            return False

    return [part for part in PARTS if not written(part)]


def load_recipe(spark: SparkSession, path: str) -> TabularRecipe:
    """Loads a saved recipe; fails with an error that names every missing part."""
    missing = missing_parts(spark, path)
    if missing:
        raise FileNotFoundError(f"the recipe in {path} lacks: {', '.join(missing)}")
    rows = spark.read.parquet(os.path.join(path, "fills")).collect()
    fills = {row["name"]: row["number"] if row["text"] is None else row["text"] for row in rows if row["mean"] is None}
    scales = {row["name"]: (row["mean"], row["deviation"]) for row in rows if row["mean"] is not None}
    name, folder = rows[0]["recipe"], os.path.join(path, "model")
    model = B.BoostedTreesModel.load(spark, folder) if name == "boosted_trees" else DecisionTreeClassificationModel.load(folder)
    labels = [row["label"] for row in spark.read.parquet(os.path.join(path, "labels")).orderBy("code").collect()]
    return TabularRecipe(name, fills, scales, PipelineModel.load(os.path.join(path, "encoder")), model, labels)


def encoder_of(categorical: list[str], numeric: list[str]) -> Pipeline:
    """One-hot codes of the text columns (none for an unseen value), then the numbers."""
    codes, vectors = [f"_code_{name}" for name in categorical], [f"_vector_{name}" for name in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=vectors, dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, *numeric], outputCol="features", handleInvalid="keep")])


def fit_recipe(train: DataFrame, name: str, boosting: B.BoostingPreset = B.TABULAR_BOOSTING) -> TabularRecipe:
    """Fits every part on the training rows (cleaned tickets with their `label`)."""
    if name == "decision_tree":
        categorical, numeric = list(TREE_CATEGORICAL), list(MEASURE_FIELDS)
        fills = dict.fromkeys(categorical, "missing")
    else:
        kinds = {field.name: field.dataType for field in train.schema.fields if field.name not in NOT_FEATURES}
        categorical = [column for column, kind in kinds.items() if isinstance(kind, T.StringType)]
        numeric = [column for column, kind in kinds.items() if isinstance(kind, T.NumericType)]
        # A column without any value gets one constant.
        fills = {column: mode or "missing" for column, mode in P.fit_modes(train, categorical).items()}
    fills |= {column: median or 0.0 for column, median in P.fit_medians(train, numeric).items()}
    filled = P.fill_values(train, fills)
    scales = P.fit_scaler(filled, numeric) if name == "decision_tree" else {}
    encoder = encoder_of(categorical, numeric).fit(filled)
    labels = sorted(row["label"] for row in train.select("label").distinct().collect())
    recipe = TabularRecipe(name, fills, scales, encoder, None, labels)
    code = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    ready = cut_lineage(recipe.features(train).select("ticket_id", code.cast("double").alias("label_index"), "features"), "features")
    recipe.model = (M.decision_tree(depth=15, min_gain=MIN_GAIN) if name == "decision_tree" else B.BoostedTrees(boosting)).fit(ready)
    return recipe


_SAVED: dict = {}


def saved_recipe(spark: SparkSession, tables_dir: str, name: str, target: str) -> tuple[str, DataFrame]:
    """Folder of a recipe fitted on the tickets with both labels, and its test rows with `label` and `is_test`.

    It is fitted and saved once per session."""
    memo = (spark.sparkContext.applicationId, input_version(spark, tables_dir), name, target)
    if memo not in _SAVED:
        labelled = cleaned_tickets(spark, tables_dir).where("category IS NOT NULL AND priority IS NOT NULL")
        labelled = labelled.withColumn("label", F.col(target))
        rows = cut_lineage(P.hash_split(labelled) if name == "decision_tree" else P.stratified_split(labelled), "split")
        path = job_path(spark, "tabular_models", input_version(spark, tables_dir), name, target)
        fit_recipe(rows.where("NOT is_test"), name).save(spark, path)
        _SAVED[memo] = path, rows.where("is_test")
    return _SAVED[memo]


def train_tabular_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy and macro F1 of the tree and boosted recipes per target.

    Each recipe is saved with its preprocessing, and a report per label beside them."""
    cleaned_tickets(spark, tables_dir)

    def score(recipe: str, target: str) -> DataFrame:
        path, test = saved_recipe(spark, tables_dir, recipe, target)
        found = load_recipe(spark, path).predict(test).join(test.select("ticket_id", "label"), "ticket_id")
        return cut_lineage(found.select(F.lit(recipe).alias("model"), "ticket_id", F.lit(target).alias("target"),
                                        F.col("label").alias("actual"), "predicted"), "predictions")

    with ThreadPoolExecutor(len(RECIPES) * len(TARGETS)) as pool:
        first, *others = [job.result() for job in [pool.submit(score, r, t) for r in RECIPES for t in TARGETS]]
    for other in others:
        first = first.union(other)
    report = job_path(spark, "tabular_models", input_version(spark, tables_dir), "classification_report")
    MT.classification_report(first).write.mode("overwrite").parquet(report)
    scores = MT.accuracy(first).join(MT.macro_f1(first), ["model", "target"])
    return scores.select(F.col("model").alias("recipe"), "target", "accuracy", "macro_f1")


def predict_missing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved boosted recipe's label for each cleaned ticket and target that has none."""
    cleaned = cleaned_tickets(spark, tables_dir)
    with ThreadPoolExecutor(len(TARGETS)) as pool:
        paths = [path for path, _ in pool.map(lambda t: saved_recipe(spark, tables_dir, "boosted_trees", t), TARGETS)]
    found = [load_recipe(spark, path).predict(cleaned.where(F.col(target).isNull())).select(
        "ticket_id", F.lit(target).alias("target"), "predicted") for path, target in zip(paths, TARGETS)]
    return found[0].union(found[1])
