"""Near duplicates, repeated lines, leaks, mixing and sharding on small rows. All texts are made up for the tests."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from caseflow.llm import decontamination, line_dedup, mixing, near_duplicates, shards
from caseflow.llm.components import connected_components
from caseflow.llm.edits import similarity

SCHEMA = "doc_id long, text string, source string, copy string, shard string"


def made_docs(spark, n=300):
    random.seed(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(random.choices(words, k=120)) for _ in range(n)]
    rows = [(i, text, random.choice("aab"), "own", "own") for i, text in enumerate(texts)]
    rows += [(1000 + i, texts[i], "c", None, None) for i in range(40)]
    rows += [(2000, None, None, None, None), (2001, "", "a", None, None), (None, texts[0], "a", None, None), rows[7]]
    return spark.createDataFrame(rows, SCHEMA)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (5, 4)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_tree_search_finds_every_near_pair(spark):
    random.seed(6)
    points = {random.getrandbits(64) for _ in range(6000)}
    points |= {p ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) for p in list(points)[:1500]}
    values = np.array(sorted(points), np.uint64)
    links = near_duplicates.near_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long"))
    forest, brute = near_duplicates.Forest(len(values)), near_duplicates.Forest(len(values))
    for row in links.collect():
        ends = np.searchsorted(values, np.array([row.a, row.b], np.int64).view(np.uint64))
        forest.link(ends[:1], ends[1:])
    for i, value in enumerate(values):
        near = np.nonzero(np.bitwise_count(values ^ value) <= 3)[0]
        brute.link(near, np.full(len(near), i))
    assert np.array_equal(forest.roots(), brute.roots())


def test_fingerprint_bits_are_majorities():
    text = "The A b\tc É the a B"
    words = ["the", "a", "b", "c", "É", "the", "a", "b"]
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), seed=42).intdigest() for i in range(6)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3)
    assert near_duplicates.simhash(text) & (2**64 - 1) == expected
    assert near_duplicates.simhash(None) == near_duplicates.simhash(" \n") == 0


def test_one_document_of_each_group_stays(spark):
    docs = made_docs(spark)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [*range(300), 2000]
    groups = near_duplicates.near_duplicates(docs)
    assert groups.count() == docs.count()
    assert groups.where("doc_id = 1003").first().component_id == 3
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_documents_that_share_an_id_all_stay(spark):
    texts = [" ".join(f"{own}{i}" for i in range(80)) for own in "abc"]
    docs = spark.createDataFrame([(1, text) for text in [*texts, texts[0]]], "doc_id long, text string")
    assert sorted(row.text for row in near_duplicates.keep_one_per_group(docs).collect()) == texts


def test_leaks_are_found_despite_edits(spark):
    random.seed(7)
    common = [f"c{i}" for i in range(30)]
    items = [[random.choice(common) if random.random() < 0.5 else f"r{random.randrange(9000)}" for _ in range(random.randint(14, 60))] for _ in range(150)]
    docs = []
    for i, item in enumerate(items):
        edited = list(item)
        for at in random.sample(range(len(item)), len(item) // 5):
            edited[at] = random.choice(["", "new", edited[at] + " more"])
        docs.append((i, " ".join([*random.choices(common, k=90), *edited, *random.choices(common, k=90)]).upper()))
        docs.append((1000 + i, " ".join(random.choices(common, k=300))))
    docs += [(5000, None), (5001, ""), (5002, "c1 " * 50_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, ", ".join(item)) for i, item in enumerate(items)), (None, "x"), (900, None), (901, "c1 c2")],
                                      "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.find_leaks(table, benchmark).collect()}
    assert len(found & {(i, i) for i in range(150)}) >= 0.97 * 150
    assert all(doc < 1000 for doc, _ in found)
    clean = decontamination.drop_leaked(table, benchmark)
    assert clean.count() == table.count() - len({doc for doc, _ in found})
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


def test_short_items_are_all_found(spark):
    random.seed(8)
    items = [[f"r{random.randrange(400)}" for _ in range(3 + i % 18)] for i in range(360)]
    docs = []
    for i, item in enumerate(items):
        edited = list(item)
        for at in random.sample(range(len(item)), len(item) // 5):
            edited[at] = "new"
        docs += [(i, " ".join(["so", *item, "then"])), (1000 + i, " ".join(["so", *edited, "then"]))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.edits for row in decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert all(found[i, i] == 0 and found[1000 + i, i] == len(item) // 5 for i, item in enumerate(items))


def test_items_without_spaces_and_many_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 1)
    benchmark = spark.createDataFrame([(1, "一年有多少个月份呢"), (2, "which of the two rivers is longer")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "问题:一年有多少个月份呢?十二", 0), (2, "一年很长", 0), (3, "Which of the two rivers is longer?", 0), (3, None, 1)],
                                 "doc_id long, text string, edits int")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.edits) for row in found) == [(1, 1, 0), (3, 2, 0)]
    assert decontamination.drop_leaked(docs, benchmark).count() == 2


def test_nearly_equal_lines_stay_once(spark):
    line = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(2, f"{line} 17.\nshort one\n{line}"), (1, f"own line of five words\n{line.upper()} 99!"), (3, f"short one\nown line, of five words"),
            (4, None), (5, ""), (None, line)]
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (rows[1][1], 0)
    assert found[2][0].startswith("short one") and found[3] == ("", 2)
    assert found[4] == (None, 0) and found[5] == ("", 0)
    assert similarity("abcd", "abxd") == 0.75 and similarity("", "") == 1 and similarity("abc", "") == 0


def test_repeated_short_lines_stay_once(spark):
    rows = [(1, "Menu\n...\n第一行没有空格\nread more"), (2, "menu\n...\n第一行没有空格\nread less\nRead more!")]
    found = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row.text, row.n_removed) for row in found] == [(rows[0][1], 0), ("...\nread less", 3)]


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("large").alias("source"))
    mixed = mixing.mix_sources(docs, {"small": 6.0, "large": 3.0, None: 1.0})
    shares = {row.source: row["count"] / 40_000 for row in mixed.groupBy("source").count().collect()}
    assert abs(shares["small"] - 0.6) < 0.02 and abs(shares["large"] - 0.3) < 0.02 and abs(shares[None] - 0.1) < 0.02
    many = mixing.mix_sources(docs, {None: 1.0}).groupBy("source").count().collect()
    assert [row.source for row in many] == [None]
    rare = docs.where("doc_id % 1000 < 1 or source = 'large'")
    assert abs(mixing.mix_sources(rare, {"small": 1.0}).count() / rare.count() - 1) < 0.05
    assert mixing.mix_sources(made_docs(spark).limit(0)).count() == 0


def test_shards_are_even_and_places_have_no_gaps(spark):
    docs = made_docs(spark, 3000)
    rows = shards.shard_documents(docs, 7).collect()
    assert len(rows) == docs.count()
    sizes = [sum(row["size"] for row in rows if row.shard == shard) for shard in range(7)]
    assert max(sizes) < 1.02 * min(sizes)
    for shard in range(7):
        places = sorted(row.slot for row in rows if row.shard == shard)
        assert places == list(range(len(places)))
    assert shards.shard_documents(docs.limit(0), 7).count() == 0


def test_rebalancing_moves_few_slots(spark):
    slots = spark.range(1000).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 13 + 5).alias("bytes")).cache()
    first = shards.place_slots(slots, 10).cache()
    second = shards.place_slots(slots, 11, first)
    both = first.join(second.withColumnRenamed("shard", "later").drop("version"), "virtual_slot")
    assert both.count() == 1000 and both.where("shard <> later").count() <= 110
    assert both.where("shard <> later and later <> 10").count() <= 10
    assert {row.version for row in second.select("version").distinct().collect()} == {2}


def test_pipeline_stages_hand_on_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns, name
    result = corpus_pipeline.run(spark, odd)
    assert result.columns[:len(docs.columns)] == docs.columns and result.count() > 0


def test_a_reused_slot_map_keeps_every_document(spark):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    sizes = shards.shard_documents(docs.where("doc_id < 200"), 4).groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slot_map = shards.place_slots(sizes, 4)
    first, again = (shards.shard_documents(docs, 4, slot_map).select("doc_id", "shard", "slot").collect() for _ in range(2))
    assert len(first) == 1_000 and sorted(first) == sorted(again)
    for shard in range(4):
        own = sorted(row.slot for row in first if row.shard == shard)
        assert own == list(range(len(own))) and len(own) > 150


def test_lines_of_a_large_component_are_copied_a_fixed_number_of_times(spark, monkeypatch):
    """The lines are made up: marks form a chain whose neighbours differ in one bit."""
    rows = [(1, i, 2**i - 1, f"the same nine words and then one more {i % 3}") for i in range(60)]
    lines = spark.createDataFrame(rows, "component long, line_hash long, mark long, line string")

    def groups():
        return {(row.node, row.component) for row in connected_components(line_dedup.verified_links(lines, 2)).collect()}

    whole = groups()
    monkeypatch.setattr(line_dedup, "PART_LINES", 4)
    for blocks in (line_dedup.SIDE_BY_SIDE, line_dedup.IN_TURN):
        assert line_dedup.meeting_places(lines, blocks).count() == line_dedup.BLOCKS * len(rows)
    assert groups() == whole and len(whole) == len(rows)
