"""Streams resume after a stop and ignore replays."""

import os

from pyspark.sql import functions as F

from caseflow.plans import cleaning
from caseflow.session import read_table
from caseflow.streaming import request_stream as RS
from caseflow.streaming import ticket_stream as TS
from caseflow.streaming.tables import parquet_stream


def _write_parts(df, folder, column, bounds):
    for i, (lo, hi) in enumerate(bounds):
        part = df.filter((F.col(column) >= lo) & (F.col(column) < hi)).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"batch_{i:03d}.parquet"))


def test_incremental_clean_survives_restart_and_replay(spark, odd, scratch):
    raw = read_table(spark, odd, "tickets_raw")
    result = cleaning.clean_ticket_load(raw)
    expected = cleaning.output_frame(result.cleaned)
    feed = os.path.join(scratch, "feed")
    _write_parts(raw, feed, "batch_no", [(-1, 300), (300, 700), (700, 100000)])
    first = [f for f in sorted(os.listdir(feed)) if f.startswith("batch_")]
    target, rejected, ckpt = (os.path.join(scratch, n) for n in ("cleaned", "rejected", "ckpt"))
    # first run sees the first two files only
    stream = parquet_stream(spark, feed, raw.schema, "batch_00[01].parquet")
    TS.start_incremental_clean(stream, target, rejected, ckpt, result.fences).awaitTermination()
    partial = spark.read.parquet(target).count()
    # restart over all files: the checkpoint skips what was done
    stream = parquet_stream(spark, feed, raw.schema, "batch_*.parquet")
    TS.start_incremental_clean(stream, target, rejected, ckpt, result.fences).awaitTermination()
    # replaying an already processed batch adds nothing
    TS.clean_batch(spark.read.parquet(os.path.join(feed, first[0])), target, rejected, result.fences)
    got = TS.cleaned_from_target(spark, target)
    assert 0 < partial < got.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    removed = spark.read.parquet(rejected)
    assert removed.count() == raw.count() - got.count()
    assert removed.select("line_no").distinct().count() == removed.count()


def test_request_landing_is_exactly_once(spark, odd, scratch):
    req = read_table(spark, odd, "help_requests")
    target = os.path.join(scratch, "requests")
    RS.land_requests(req, target)
    RS.land_requests(req, target)
    got = spark.read.parquet(target)
    assert got.count() == req.select("request_id").distinct().count()
    assert got.exceptAll(req.dropDuplicates()).count() == 0


def test_screen_replay_adds_nothing(spark, odd, scratch):
    req = read_table(spark, odd, "help_requests")
    lex = read_table(spark, odd, "lexicon")
    verdicts, queue = os.path.join(scratch, "v"), os.path.join(scratch, "q")
    RS.screen_batch(req, lex, verdicts, queue)
    RS.screen_batch(req, lex, verdicts, queue)
    v = spark.read.parquet(verdicts)
    assert v.count() == req.select("request_id").distinct().count()
    accepted = v.filter(F.col("verdict") == "accepted").count()
    assert spark.read.parquet(queue).count() == accepted
