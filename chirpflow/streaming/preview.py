"""A quick look at a stream: the first rows of every micro-batch on the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chirpflow.streaming.batches import start


def console_preview(stream: DataFrame, checkpoint: str, rows: int = 20, trigger: dict | None = None,
                    complete: bool = False) -> StreamingQuery:
    """Print up to ``rows`` rows of each micro-batch (aggregations need ``complete=True``)."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .outputMode("complete" if complete else "append")
    )
    return start(writer, checkpoint, trigger)
