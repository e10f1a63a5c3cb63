"""Spelling variants, against a comparison of all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pandas as pd

from caseflow.llm import spelling_variants as V


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def some_words():
    random.seed(9)
    rows = [None, "", "a"]
    for _ in range(60):
        word = "".join(random.choice("abcé") for _ in range(random.randint(5, 8)))
        for n in (1, 3, 9, 30):
            at = random.randrange(len(word))
            rows += [word] * (n * random.randint(1, 2))
            word = random.choice([word[:at] + word[at + 1:], word[:at] + random.choice("abcü𝄞") + word[at + random.randint(0, 1):]])
    return rows


def test_variants_equal_those_of_all_pairs(spark):
    words = some_words()
    table = spark.createDataFrame([(w, 1, "own") for w in words], "word string, n int, form string")
    rows = V.spelling_variants(table, min_length=3, min_count=2, ratio=3).collect()
    found = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in rows}
    assert len(rows) == len(found) and found == expected(words, 3, 2, 3)
    assert any(root != form for form, root, *_ in found.values() if form)


def test_filters_in_parts_and_passes_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(V, "SLICE_BLOCKS", 4)
    monkeypatch.setattr(V, "PASS_BYTES", 4 * 4 * 32)
    words = some_words()
    rows = V.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), min_length=3, ratio=3).collect()
    assert {row.word: tuple(row)[1:] for row in rows} == expected(words, 3, 2, 3)


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("rare",)], "word string")
    assert V.spelling_variants(empty, min_length=2).count() == V.spelling_variants(empty.limit(0)).count() == 0


def test_filters_hold_their_words_and_few_others():
    hashes = V.word_hashes(V.letters_of(pd.Series([f"{i:06}" for i in range(100_000)])))
    blocks, own = V.blocks_for(50_000), hashes[:50_000]
    places = V._places(own, blocks) // V.SLICE_BLOCKS
    slices = [V.build_slice(own[places == i], blocks, i * V.SLICE_BLOCKS) for i in range(-(-blocks // V.SLICE_BLOCKS))]
    held = V.Filter(blocks, 0, np.concatenate(slices)).may_hold(hashes)
    assert np.array_equal(held[:50_000], np.arange(50_000)) and len(held) < 50_200


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "CafÉ ÉTÉ don't x2Y"), (2, None), (3, "")], "doc_id long, text string")
    assert [row.word for row in V.letter_runs(docs).collect()] == ["cafÉ", "ÉtÉ", "don", "t", "x", "y"]
