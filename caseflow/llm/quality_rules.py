"""Quality rules: a threshold table compiled into one projection of text ratios.

Every measure is a built-in Spark expression, so the rules run inside the scan
stage, with no shuffle and no Python worker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import NOT_SPACE, packed, unpacked, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words by language. A text in a language without a list is not judged by them.
STOP_WORDS = {language: words.split() for language, words in {
    "en": "the of and to in is that it for was on are as with be at by this or an a from which have not",
    "de": "der die und das den von zu mit ist nicht ein eine auf für des dem im sich auch",
    "fr": "de la le et les un une en que qui est du pour dans sur pas au ce il",
    "es": "el los las y por con para no del se lo su al como más",
    "nl": "het een van niet dat zijn voor met ook maar naar wordt",
    "sv": "och att det som på är av för inte den har till",
    "da": "og at det som på er af for ikke den har til",
    "no": "og å det som på er av for ikke den har til",
    "is": "og að það sem er af fyrir ekki hann við til um",
    "af": "die en van nie het wat vir met aan hulle ook",
    "it": "il di che è per non sono della con una gli anche",
    "pt": "o os que não uma com para do da em mais foi",
    "ro": "și în nu este care pentru din cu mai pe sunt",
    "ca": "els amb una per que és del dels són més però",
    "gl": "unha non do da que para máis é dos pero",
    "oc": "lo los dels amb una que per dins es son mai",
    "hr": "je se na da su za koji nije kao ali od",
    "sl": "je se na da so za ki ni kot tudi pri",
    "cs": "je se na že jsou pro který není jako ale",
    "sk": "je sa na že sú pre ktorý nie ako ale",
    "pl": "jest się na że są nie który dla jako ale",
}.items()}
STOP_WORDS |= {"nb": STOP_WORDS["no"], "nn": STOP_WORDS["no"] + ["ikkje", "eit"], "bs": STOP_WORDS["hr"]}
#: Names that a language column gives to texts of unknown language.
UNKNOWN_LANGUAGE = ("", "und")

#: The shared minimum: fewer words, or a larger percentage of words in repeated windows, fails.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Threshold:
    """A ratio of two measures and the closed range that a kept document's ratio lies in.

    With `listed_only`, texts in a language without a list of stop words needn't keep to it."""

    name: str
    part: str
    whole: str
    low: float
    high: float
    listed_only: bool = False


THRESHOLDS = (
    Threshold("mean_word_length", "word_chars", "n_words", 2.5, 12.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Threshold("exclamations_per_word", "n_exclamations", "n_words", 0.0, 0.5),
    Threshold("stop_word_share", "n_stop_words", "n_words", 0.02, 1.0, listed_only=True),
    Threshold("duplicate_line_share", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` packed in `row`, with the counts that the rules use, all longs.

    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_stop_words,
    n_lines (lines with a word), n_dup_lines (lines with a word equal to an earlier one) and
    n_repeat_words (words inside a three-word window that occurs more than once in the text).
    Each step is its own projection: an array used inside a lambda must be a column already,
    or it would be evaluated again for every element."""
    body = F.coalesce(F.col("row")[text], F.lit(""))
    stop_words = sorted({form for words in STOP_WORDS.values() for word in words for form in (word, word.capitalize())})
    step = packed(docs, text).select(
        "row",
        words_of(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(NOT_SPACE))).alias("lines"),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    counts = ["row", "n_symbols", "n_exclamations"]
    step = step.select(
        *counts,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda word: word.isin(stop_words))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", lambda word, at: F.xxhash64(
            word, F.get("words", at + 1), F.get("words", at + 2))),
            F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    counts += ["n_words", "word_chars", "n_stop_words", "n_lines", "n_dup_lines"]
    # Most texts repeat no window; only the others sort theirs to find which. The row id is never
    # negative: it keeps a filter on the results from being moved below this step, where the
    # sorting would be written into the lambdas after it and run for every element.
    repeats = (F.monotonically_increasing_id() >= 0) & (F.size(F.array_distinct("windows")) < F.size("windows"))
    step = step.select(*counts, F.when(repeats, F.sort_array(
        F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))).alias("windows"))
    repeated = F.filter("windows", lambda w, at: F.coalesce(
        w["window"] == F.get("windows", at - 1)["window"], F.lit(False)
    ) | F.coalesce(w["window"] == F.get("windows", at + 1)["window"], F.lit(False)))
    inside = F.array_distinct(F.flatten(F.transform(
        repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return step.select(*counts, F.coalesce(F.size(inside), F.lit(0)).cast("long").alias("n_repeat_words"))


def has_stop_words(docs: DataFrame, text: str, lang: str = "lang") -> Column:
    """Whether there is a list of stop words for the language of a text in `row`.

    The column `lang` names the language, if `docs` has it; of a text that it doesn't name, the
    letters tell: all lists are of languages in Latin script."""
    body = F.coalesce(F.col("row")[text], F.lit(""))
    letters = F.length(F.regexp_replace(body, "\\P{L}+", ""))
    latin = 2 * F.length(F.regexp_replace(body, "\\P{IsLatin}+", "")) >= letters
    if lang not in docs.columns:
        return latin
    named = F.lower(F.substring_index(F.col("row")[lang].cast("string"), "-", 1))
    return latin & F.coalesce(named.isin(*STOP_WORDS, *UNKNOWN_LANGUAGE), F.lit(True))


def verdict(thresholds: tuple[Threshold, ...] = THRESHOLDS, listed: Column | None = None) -> Column:
    """True where every ratio lies in its range; a ratio over nothing counts as 0.

    `listed` tells which texts have a list of stop words; without it, all count as having one."""
    kept = F.lit(True)
    for rule in thresholds:
        ratio = F.coalesce(F.try_divide(F.col(rule.part), F.col(rule.whole)), F.lit(0.0))
        inside = ratio.between(rule.low, rule.high)
        kept = kept & (inside | ~listed if rule.listed_only and listed is not None else inside)
    return kept


def judged(docs: DataFrame, text: str, thresholds: tuple[Threshold, ...]) -> DataFrame:
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = measured(docs, text).withColumn("base_failed", base_failed)
    return rows.withColumn("kept", ~F.col("base_failed") & verdict(thresholds, has_stop_words(docs, text)))


def quality_rules(docs: DataFrame, text: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of `docs` with their counts, `base_failed` and `kept`.

    A NULL or empty text has no words, so it fails the base rule. Repeated rows are judged
    alike, an empty table gives an empty result, and input columns that carry the name of an
    added column are replaced by it."""
    return unpacked(judged(docs, text, thresholds), docs, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept")


def keep_by_rules(docs: DataFrame, text: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of `docs` that the rules keep, with their own columns only."""
    return judged(docs, text, thresholds).where("kept").select("row.*")
