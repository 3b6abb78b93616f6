"""Schemas of the tweet data model."""

from pyspark.sql import types as T

# The five fields of a tweet, in wire order.
TWEET_FIELDS = ["id", "date", "user", "text", "retweets"]

# A decoded tweet: wall-clock UTC time, case-sensitive handle, raw text.
TWEET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
    ]
)

# A tweet as stored in the day-partitioned layout.
STORED_TWEET = T.StructType(TWEET.fields + [T.StructField("event_day", T.DateType())])

# One record of a message topic, as a Kafka source or its export gives it.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The six positional fields of an archive CSV record.
RAW_FIELDS = ["c0", "id", "date", "c3", "user", "text"]

# One leaderboard snapshot: the top users with their counts.
SNAPSHOT = T.ArrayType(
    T.StructType([T.StructField("user", T.StringType()), T.StructField("count", T.LongType())])
)

# Daily trend rows.
TREND = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)

# The stored collection as exported by the document store.
STORE_EXPORT = T.StructType([T.StructField("_id", T.StringType())] + TWEET.fields)

# Raw archive records with their place in their file.
ARCHIVE_RECORD = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

# The search request log.
SEARCH_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Files as the binary-file source gives them.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
