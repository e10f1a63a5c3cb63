"""Runs of repeated words, against a search that tries every period. All texts are made up for the tests."""

import random
from itertools import count

import numpy as np

from caseflow.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, N_WORDS int"


def all_runs(words, repeats=2, min_length=2):
    """Every run, by trying all periods from the smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at - start >= period:
                    found.setdefault((start, at + period - start), period)
                start = at + 1
    rows = sorted((start, length, period) for (start, length), period in found.items())
    return [run for run in rows if run[1] >= max(min_length, repeats * run[2])]


def texts():
    random.seed(3)
    for _ in range(400):
        words = [random.choice("abcde"[:random.randint(1, 5)]) for _ in range(random.randint(0, 70))]
        for _ in range(random.randint(0, 2)):
            at, period = random.randint(0, len(words)), random.randint(1, 12)
            words[at:at] = (words[at:at + period] or ["z"]) * random.randint(2, 6)
        yield words


def test_runs_equal_those_of_all_periods():
    for words in texts():
        assert periodic_runs.runs_of(words) == all_runs(words)
        assert periodic_runs.runs_of(words, 4, 6) == all_runs(words, 4, 6)


def test_words_can_be_appended_in_any_portions():
    for words in texts():
        codes = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
        search = periodic_runs.SquareSearch()
        while len(codes):
            portion = random.randint(1, 20)
            search.append(codes[:portion])
            codes = codes[portion:]
        assert search.runs() == all_runs(words)


def test_long_loops_leave_one_round(spark):
    odd = [None, "", " \n\t ", "one", "a " * 50_000, "x y z " * 7 + "x y end", "é ü ü é ü ü é ü ü é ü ü", "go go go go go"]
    docs = spark.createDataFrame([*enumerate(odd), (None, odd[5])], "doc_id long, text string").selectExpr("*", "'own' AS runs", "1 AS N_WORDS")
    rows = periodic_runs.periodic_runs(docs).collect()
    assert [row.doc_id for row in rows] == [*range(len(odd)), None]
    assert [row.collapsed_text for row in rows] == ["", "", "", "one", "a", "x y z end", "é ü ü", "go go go go go", "x y z end"]
    assert [tuple(run) for run in rows[5].runs] == [(0, 23, 3)] and [tuple(run) for run in rows[4].runs] == [(0, 50_000, 1)]
    assert rows[3].runs == [] and periodic_runs.periodic_runs(docs.limit(0)).count() == 0
