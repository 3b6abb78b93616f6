"""Answering search requests as they arrive on a request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.requests import keyed_requests, replay_requests, validate_each_body_once
from chirpflow.streaming.batches import staged_batch, start, write_batch


def live_request_answers(requests: DataFrame, tweets: DataFrame, answers_path: str, quarantine_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate each new request and answer the valid ones over the (static) stored tweets.

    Refused requests go to a quarantine with their reason.  Outputs are
    keyed by the micro-batch id, and the checkpoint holds the position, so
    each request is answered once across restarts.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        with staged_batch(validate_each_body_once(batch, keep=["received_at", "client"]), checkpoint) as checked:
            write_batch(checked.where("NOT valid").select("request_id", "received_at", "client", "body", "reason"),
                        quarantine_path, batch_id)
            replay_requests(keyed_requests(checked), tweets, lambda answers, block: write_batch(
                answers.withColumn("block", F.lit(block)), answers_path, batch_id, ["block"]))

    writer = requests.writeStream.foreachBatch(publish)
    return start(writer, checkpoint, trigger)
