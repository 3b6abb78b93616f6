"""Following the leaderboard topic and keeping the latest readable snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.leaderboard import parsed_snapshots
from chirpflow.streaming.batches import read_batches, start, write_batch


def snapshot_relay(snapshots: DataFrame, current_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest readable snapshot as one-row stream state and publish it per batch.

    Latest is the greatest timestamp, then partition, then offset.  The
    checkpoint holds the position and the current snapshot, so a restart
    does not replay old snapshots.
    """
    latest = parsed_snapshots(snapshots).agg(
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("current")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("current").isNotNull()).select("current.*"), current_dir, batch_id)

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def relayed_snapshot(spark: SparkSession, current_dir: str) -> DataFrame:
    """The snapshot a viewer connecting now receives (one row, or none)."""
    return (
        read_batches(spark, current_dir, "timestamp timestamp, partition int, offset bigint, value string")
        .orderBy(F.desc("batch_id"))
        .limit(1)
        .select("partition", "offset", "timestamp", "value")
    )
