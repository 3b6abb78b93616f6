"""Message topics: publishing values and reading them as batches or streams.

Production topics are Kafka (``format="kafka"``, which needs the Spark
Kafka connector on the classpath); a folder of text or Parquet files is the
same shape for tests and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.schemas import MESSAGE


def publish(values: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Publish one unkeyed message per row of a ``value`` string column.

    ``fmt="kafka"`` writes to topic ``target``; ``fmt="text"`` appends text
    lines to folder ``target``.
    """
    out = values.select("value")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).option("topic", target).save()
    elif fmt == "text":
        out.write.mode("append").text(target)
    else:
        raise ValueError(f"unsupported topic format: {fmt!r}")


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A message topic as a stream with ``topic, partition, offset, timestamp, value``.

    For Kafka, ``source`` is the topic and reading starts at the earliest
    offsets so that a new query misses nothing; the checkpoint then owns
    the position.  For ``parquet``, ``source`` is a folder (or file) of
    topic exports in the Kafka source's schema.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        df = reader.options(**(options or {})).load()
    elif fmt == "parquet":
        reader = spark.readStream.schema(MESSAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.options(**(options or {})).parquet(source)
    else:
        raise ValueError(f"unsupported topic format: {fmt!r}")
    return df.select("topic", "partition", "offset", df["timestamp"].cast("timestamp").alias("timestamp"), "value")
