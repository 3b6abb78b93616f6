"""A search's daily counts kept current over history plus the tweet stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.search import day_parts, search_condition
from chirpflow.streaming.batches import latest_counts, start, write_batch

REFRESH = {"processingTime": "5 seconds"}


def live_search_trend(tweets: DataFrame, by, query, counts_dir: str, checkpoint: str, start_at=None,
                      end_at=None, trigger: dict | None = None) -> StreamingQuery:
    """Count a search's matches per UTC day as rows arrive; each batch writes the days it changed.

    The pattern is validated before the query starts.  In production pass
    ``trigger=REFRESH`` so published counts are at most five seconds old.
    """
    cond = search_condition(tweets.sparkSession, by, query, start_at, end_at)
    counts = tweets.where(cond).groupBy(*day_parts()).agg(F.count(F.lit(1)).alias("count"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, counts_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def current_trend(spark: SparkSession, counts_dir: str, compacted_root: str | None = None) -> DataFrame:
    """The latest count of every day, in time order with the null-date row first."""
    schema = "year int, month int, day int, count bigint"
    latest = latest_counts(spark, counts_dir, schema, ["year", "month", "day"], compacted_root)
    return latest.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"), F.asc_nulls_first("day"))
