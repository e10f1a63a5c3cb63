"""Language identification in two steps: the family first, then the language within it.

Both steps let linear support vector machines vote, one for each pair of classes. They see
the shares of hashed three-byte sequences in the lower-cased text, so scoring a text is a
table lookup for each byte, and whole texts of any length are cheap."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import packed

#: Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

UNDETERMINED = "und"
BUCKETS = 1 << 12
#: About so many labelled documents of each language are learned from, chosen by hash.
SAMPLE_PER_LANGUAGE = 2_000
PENALTY, STEPS = 1e-4, 300


def _letters() -> np.ndarray:
    """Each byte as it is in a word, or as a space: digits and marks say nothing of the language."""
    table = np.arange(256, dtype=np.uint8)
    table[[byte for byte in range(128) if not chr(byte).isalpha()]] = ord(" ")
    return table


LETTERS = _letters()


def buckets(text: str) -> np.ndarray:
    """Bucket of each three-byte sequence in the words of a text, single spaces between them."""
    data = LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    space = data == ord(" ")
    data = data[np.append(True, ~(space[1:] & space[:-1]))]
    data = np.append(data, np.uint8(ord(" "))).astype(np.uint32)
    mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(20)


@dataclass(frozen=True)
class PairwiseModel:
    """Classes and, for each pair of them, a column of weights; a positive margin favours the first."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    bias: np.ndarray

    def choose(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes for each row of margins, and how surely it beat its closest rival."""
        votes = np.zeros((len(margins), len(self.classes)))
        weakest = np.ones_like(votes)
        for (a, b), margin in zip(self.pairs, margins.T):
            sure = 1 / (1 + np.exp(-2 * np.clip(margin, -30, 30)))
            # The sureness settles equal numbers of votes.
            votes[:, a] += (margin > 0) + sure / 1000
            votes[:, b] += (margin <= 0) + (1 - sure) / 1000
            weakest[:, a] = np.minimum(weakest[:, a], sure)
            weakest[:, b] = np.minimum(weakest[:, b], 1 - sure)
        best = votes.argmax(axis=1)
        return best, weakest[np.arange(len(best)), best]


@dataclass(frozen=True)
class LanguageModel:
    families: PairwiseModel
    languages: tuple[PairwiseModel, ...]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        models = [self.families, *self.languages]
        weights = np.ascontiguousarray(np.concatenate([model.weights for model in models], axis=1))
        ends = np.cumsum([len(model.pairs) for model in models])[:-1]
        known = [bool(t) and any(map(str.isalpha, t)) for t in texts]
        means = np.array([weights[buckets(t)].mean(axis=0, dtype=np.float64) if ok else np.zeros(weights.shape[1])
                          for t, ok in zip(texts, known)]).reshape(len(texts), -1)
        margins = [part + model.bias for part, model in zip(np.split(means, ends, axis=1), models)]
        family, score = self.families.choose(margins[0])
        label = np.full(len(texts), UNDETERMINED, object)
        for i, model in enumerate(self.languages):
            best, sure = model.choose(margins[i + 1])
            own = (family == i) & np.array(known, bool)
            label[own] = np.array(model.classes, object)[best[own]]
            score[own] = np.minimum(score, sure)[own]
        return pd.DataFrame({"lang_pred": label, "score": np.where(known, score, 0.0)})


def fit_machine(shares: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Accelerated gradient descent over all rows; each bucket is scaled by the root of its mean
    share, so that frequent sequences don't drown the others."""
    scale = np.sqrt(shares.mean(axis=0) + 0.01 / BUCKETS)
    x = np.column_stack([shares / scale, np.ones(len(shares))]).astype(np.float32)
    y = np.where(first, 1, -1).astype(np.float32)
    balance = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(np.float32)
    top = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        top = x.T @ (balance * (x @ top))
        bound = float(np.linalg.norm(top))
        top /= bound
    w, ahead, t = np.zeros_like(top), np.zeros_like(top), 1.0
    for _ in range(STEPS):
        short = np.maximum(0, 1 - y * (x @ ahead))
        slope = PENALTY * ahead - 2 * (x.T @ (balance * y * short))
        stepped = ahead - slope / (2 * bound + PENALTY)
        grown = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = stepped + (t - 1) / grown * (stepped - w), stepped, grown
    return w[:-1] / scale, float(w[-1])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, text: str = "text",
                  lang: str = "lang") -> LanguageModel | None:
    """Learns from the texts and languages of `labelled`; None if no row has both.

    The number of texts learned from is bounded; which ones depends on their hash, and equal
    texts count once. Each machine is fitted by a task of its own, from about `per_language`
    texts of either class."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.rlike("text", F.lit("\\p{L}")))
    counts = {row["lang"]: max(1, row["texts"]) for row in labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return None
    members: dict[str, list[str]] = {}
    for name in sorted(counts):
        members.setdefault(FAMILY_OF.get(name, name), []).append(name)
    families = list(members)

    # One row for each use of a language: the pair of classes, the side it is on, the share of its texts to take.
    uses: list[tuple[str, int, int, bool, str, float]] = []

    def use(step: str, classes: list[list[str]]) -> None:
        for a, b in combinations(range(len(classes)), 2):
            for side in (a, b):
                uses.extend((step, a, b, side == a, name, per_language / len(classes[side]) / counts[name])
                            for name in classes[side])

    use("", [members[family] for family in families])
    for family in families:
        use(family, [[name] for name in members[family]])

    @F.pandas_udf("at array<int>, share array<float>")
    def shares(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            at, times = np.unique(buckets(t), return_counts=True)
            rows.append((at.astype(np.int32), (times / times.sum()).astype(np.float32)))
        return pd.DataFrame(rows, columns=["at", "share"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, (at, share) in enumerate(zip(rows["at"], rows["share"])):
            x[i, at] = share
        weights, bias = fit_machine(x, rows["first"].to_numpy(bool))
        return pd.DataFrame({"step": rows["step"][:1], "a": rows["a"][:1], "b": rows["b"][:1],
                             "weights": [weights.astype(np.float32)], "bias": bias})

    fitted = {}
    if uses:
        place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
        table = labelled.sparkSession.createDataFrame(
            uses, "step string, a int, b int, first boolean, lang string, part double")
        most = table.groupBy("lang").agg(F.max("part").alias("most"))
        texts = labelled.withColumn("place", place).join(F.broadcast(most), "lang").where("place < most").select(
            "lang", "place", "text").distinct()
        picked = texts.select("lang", "place", shares("text").alias("counts")).join(F.broadcast(table), "lang").where(
            "place < part").select("step", "a", "b", "first", "counts.at", "counts.share")
        machines = picked.groupBy("step", "a", "b").applyInPandas(
            fit, "step string, a int, b int, weights array<float>, bias double")
        fitted = {(row["step"], row["a"], row["b"]): row for row in machines.toLocalIterator()}

    def pairwise(step: str, classes: list[str]) -> PairwiseModel:
        pairs = tuple(pair for pair in combinations(range(len(classes)), 2) if (step, *pair) in fitted)
        own = [fitted[step, a, b] for a, b in pairs]
        weights = np.array([row["weights"] for row in own], np.float32).reshape(len(own), BUCKETS).T
        return PairwiseModel(tuple(classes), pairs, weights, np.array([row["bias"] for row in own]))

    return LanguageModel(pairwise("", families), tuple(pairwise(family, members[family]) for family in families))


def held_out(key: Column) -> Column:
    """A third of the documents, by the checksum of their id, is never learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 3 == 1


def identify_languages(docs: DataFrame, model: LanguageModel | None = None, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document.

    Without `model`, one is fitted to the documents that are not held out. Only the text is
    used to predict. A NULL text or one without a letter is `und` with score 0, as is every
    text if nothing was learned. Repeated rows each get a row; an empty table gives an empty
    result; other columns are ignored."""
    if model is None:
        model = fit_languages(docs.where(~held_out(F.col(key))), text=text, lang=lang)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        return shared.value.predict(texts)

    row = F.col("row")
    rows = packed(docs, key, text).select(
        row[key].alias("doc_id"), held_out(row[key]).alias("held_out"), predict(row[text]).alias("found"))
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")
