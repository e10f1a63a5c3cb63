"""Help-request streams: exactly-once landing of the feed, and the junk screen
that routes accepted requests to a triage queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import gate as G
from caseflow.streaming.tables import append_new, read_or_empty

REQUEST_SCHEMA = ("request_id bigint, submitted_at timestamp_ntz, customer_email string, channel string, "
                  "text string")
VERDICT_SCHEMA = "request_id bigint, submitted_at timestamp_ntz, verdict string"


def land_requests(batch: DataFrame, target: str) -> None:
    """Append each request id once: copies within the batch collapse, ids
    already landed are skipped."""
    append_new(batch.dropDuplicates(["request_id"]), target, "request_id", REQUEST_SCHEMA)


def start_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: land_requests(df, target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def screen_batch(batch: DataFrame, lexicon: DataFrame, verdicts: str, queue: str) -> None:
    """Verdicts for the batch's new request ids; accepted requests are appended
    to the triage queue first, then the verdicts, both keyed by request id."""
    spark = batch.sparkSession
    seen = read_or_empty(spark, verdicts, VERDICT_SCHEMA).select("request_id")
    new = batch.dropDuplicates(["request_id"]).join(seen, "request_id", "left_anti")
    judged = new.join(G.verdicts(new, lexicon), "request_id").persist()
    append_new(judged.filter(F.col("verdict") == "accepted").drop("verdict"), queue, "request_id", REQUEST_SCHEMA)
    append_new(judged.select("request_id", "submitted_at", "verdict"), verdicts, "request_id", VERDICT_SCHEMA)
    judged.unpersist()


def start_screen(stream: DataFrame, lexicon: DataFrame, verdicts: str, queue: str, checkpoint: str,
                 available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: screen_batch(df, lexicon, verdicts, queue))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
