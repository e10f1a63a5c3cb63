"""Quality rules, token counts, URL filters, licence scans and languages on small rows. All texts are made up for the tests."""

import random
import re
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

from caseflow.llm import language_id, license_scan, quality_rules, token_counts, url_filter
from caseflow.llm.license_notices import NOTICES

SCHEMA = "doc_id long, text string, kept string, N_WORDS int, source string"
ODD_TEXTS = [None, "", " \t\n", "a", "a b c a b c a b c", "é ñ 梦 #$\n\nx y\nx y", "word " * 30_000]


def odd_docs(spark):
    rows = [(i, text, "own", 1, None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "the end", None, None, "s")], SCHEMA)


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_match_brute_force(spark):
    random.seed(1)
    texts = ["".join(random.choice(["a ", "b ", "c\n", "the ", "x# ", "é\t"]) for _ in range(random.randint(0, 60))) for _ in range(300)]
    docs = odd_docs(spark).union(spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)], SCHEMA))
    rows = quality_rules.quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counts(row.text)
        assert row.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (row.base_failed and row.kept)


def test_quality_keeps_prose_and_drops_junk(spark):
    prose = " ".join(f"the w{i} of x{i}." for i in range(40))
    docs = spark.createDataFrame([(1, prose), (2, prose.replace(" ", "### ")), (3, "the end of it. " * 50)], "doc_id long, text string")
    assert [row.doc_id for row in quality_rules.keep_by_rules(docs).collect()] == [1]
    assert quality_rules.keep_by_rules(docs).columns == docs.columns
    assert quality_rules.quality_rules(docs.limit(0)).count() == 0


def test_prose_of_every_language_can_be_kept(spark):
    words = {"ru": "и в не на дом река", "el": "και το να είναι σπίτι", "ar": "في من على البيت", "pl": "jest się na domu", "fi": "talo joki metsä"}
    rows = [(lang, " ".join(f"{word}{i if at > 2 else ''}" for i in range(30) for at, word in enumerate([f"{own.split()[-1]}{i}", *own.split()])))
            for lang, own in words.items()]
    docs = spark.createDataFrame([*rows, ("en", rows[-1][1]), (None, rows[-1][1])], "lang string, text string")
    assert [row.lang for row in quality_rules.keep_by_rules(docs).collect()] == list(words)
    assert {row.text for row in quality_rules.keep_by_rules(docs.drop("lang")).collect()} == {text for lang, text in rows if lang != "fi"}


def test_prefix_counts_match_the_library_at_every_prefix():
    model = token_counts.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.prefix_counter(model)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "梦", "😀", "<s>", "12", "aaaa", "\t", "́", "▁"]
    random.seed(2)
    for _ in range(3000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 12)))
        changes = counter.changes(text).tobytes()
        for end in range(len(text) + 1):
            assert token_counts.tokens_in_prefix(changes, end) == len(library.encode(text[:end]))


def test_token_counts_of_odd_documents(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=token_counts.model_bytes())
    rows = token_counts.count_tokens(odd_docs(spark), limit=100).collect()
    for row in rows:
        text = "the end" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (len(library.encode(text)), len(text.encode()))
        assert row.over_limit == (row.n_tokens > 100)
        assert len(library.encode(text[:row.limit_chars])) <= 100
    assert len(rows) == len(ODD_TEXTS) + 2
    stored = token_counts.prefix_token_counts(odd_docs(spark)).where("doc_id = 4").first().prefix_changes
    assert token_counts.longest_prefix(stored, 3) == max(i for i in range(18) if len(library.encode(ODD_TEXTS[4][:i])) <= 3)


def test_url_rules_and_exact_host_list(spark):
    urls = {
        "https://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://spam-farm.example.org?q": ("spam-farm.example.org", "", None, "block"),
        "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, 0) for i, url in enumerate(urls)], "page_id long, url string, host int")
    rows = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.filter_urls(pages).collect()}
    assert rows == dict(enumerate(urls.values()))
    many = spark.range(20_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".org/")).alias("url"))
    listed = spark.range(0, 40_000, 7).select(F.concat(F.lit("h"), "id", F.lit(".org")).alias("host"))
    for max_bytes in (url_filter.MAX_CASCADE_BYTES, 8):
        wrong = url_filter.filter_urls(many, listed, rules=(), max_bytes=max_bytes).where("listed <> (page_id % 7 = 0)")
        assert wrong.count() == 0
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_license_notices_are_found_where_they_are(spark):
    mit = NOTICES["mit"][2]
    worn = mit.replace("copies", "prints").replace(", ", "\n  ").upper()
    texts = [f"x y. {mit} z {worn} q", "Licensed under CC BY-NC 4.0.", "The license of a car.", None, "", "mit " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs).orderBy("doc_id", "start").collect()
    assert [(row.doc_id, row.license) for row in found] == [(0, "mit"), (0, "mit"), (1, "cc-by-nc-4.0")]
    assert texts[0][found[0].start:found[0].end] == mit.rstrip(".")
    assert found[0].coverage == 1 and 0.8 <= found[1].coverage < 1


def test_licenses_that_differ_in_a_word_are_told_apart():
    scanner = license_scan.Scanner([license_scan.Notice.of(name, wording, license_scan.MIN_COVERAGE)
                                    for name, wordings in NOTICES.items() for wording in wordings])
    for name, wordings in NOTICES.items():
        for wording in wordings:
            assert [one["license"] for one in scanner.scan(f"x. {wording} y")] == [name], wording
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    assert [scanner.scan(header.format(version))[0]["license"] for version in (2, 3)] == ["gpl-2.0", "gpl-3.0"]


def test_a_notice_needs_the_name_of_its_license():
    scanner = license_scan.Scanner([license_scan.Notice.of(name, wording, license_scan.MIN_COVERAGE)
                                    for name, wordings in NOTICES.items() for wording in wordings])
    for text in ("Released under the Apache License.", "It was released under the old license of the city."):
        assert "mit" not in [one["license"] for one in scanner.scan(text)]
    assert [one["license"] for one in scanner.scan("Released under MIT License")] == ["mit"]


def test_patience_alignment_is_in_order():
    assert license_scan.patience("a b c d x e f".split(), "a c b d e g f".split()) in (
        [(0, 0), (1, 2), (3, 3), (5, 4), (6, 6)], [(0, 0), (2, 1), (3, 3), (5, 4), (6, 6)])
    assert license_scan.patience([], ["a"]) == []


SYLLABLES = {"en": "th er ing wh ow", "de": "sch ung ei ch tz", "fr": "eau oi eux qu é", "es": "ción ñ rr os lla", "xx": "kwa zu mb hl ngo"}


def test_languages_are_told_apart_on_held_out_texts(spark):
    random.seed(3)
    rows = []
    for i in range(600):
        lang = random.choice(list(SYLLABLES))
        parts = SYLLABLES[lang].split()
        text = " ".join("".join(random.choices(parts, k=random.randint(1, 3))) for _ in range(random.randint(5, 60)))
        rows.append((i, text, lang if i % 5 else None, lang))
    rows += [(900, None, "en", "und"), (901, "12 !", "de", "und"), (902, "", None, "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    found = language_id.identify_languages(docs)
    right = found.join(docs, "doc_id").where("held_out or doc_id >= 900").agg(F.avg((F.col("truth") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97
    assert found.where("score not between 0 and 1").count() == 0
    assert {row.lang_pred for row in language_id.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
