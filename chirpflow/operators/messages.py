"""Tweet messages: decoding JSON wire values, auditing them and finding late ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions import json as J
from chirpflow.functions.dates import event_day, format_wire_date, parse_wire_date
from chirpflow.functions.text import utf8_text
from chirpflow.operators.sequence import prior_max
from chirpflow.operators.stages import computed_once
from chirpflow.schemas import TWEET_FIELDS

# Decoding problems, in the order a message is tested for them.
NOT_OBJECT, NO_ID, NO_DATE, NO_USER, NO_TEXT, NO_RETWEETS, OK = (
    "not_object", "no_id", "no_date", "no_user", "no_text", "no_retweets", "ok",
)


def decode_messages(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                    with_class: bool = False) -> DataFrame:
    """Decode each message into the five tweet fields; every message gives one row.

    The value is read as UTF-8 (invalid bytes become U+FFFD).  From a JSON
    object the case-sensitive keys id (JSON integer within 64 bits), date,
    user, text (JSON strings) and retweets (JSON integer within 32 bits) are
    taken; a missing key, a null or another JSON type gives null and extra
    keys are ignored.  Anything but an object gives all nulls.  The date is
    kept only in the exact form yyyy-MM-ddTHH:mm:ss.  ``keep`` names input
    columns to carry along; ``with_class`` adds the decoding ``class`` and
    the decoded text as ``value_text``.
    """
    keep = list(keep or [])
    staged = messages.select(*keep, utf8_text(F.col(value_col)).alias("_text")).withColumn(
        "_fields", J.object_fields(J.parse(F.col("_text")), TWEET_FIELDS)
    )
    obj = F.col("_fields").isNotNull() & J.is_complete(F.col("_text"))

    def key(name: str) -> Column:
        return F.when(obj, F.col("_fields")[name])

    fields = {
        "id": J.as_long(key("id")),
        "date": parse_wire_date(J.as_string(key("date"))),
        "user": J.as_string(key("user")),
        "text": J.as_string(key("text")),
        "retweets": J.as_int(key("retweets")),
    }
    decoded = staged.select(*keep, "_text", obj.alias("_object"), *[c.alias(n) for n, c in fields.items()])
    out = [*keep, *TWEET_FIELDS]
    if with_class:
        # The class is what callers filter on; computing it once keeps the
        # decode from being repeated inside a pushed-down filter.
        classified = computed_once(decoded, {"class": decode_class(F.col("_object"))})
        return classified.select(*out, "class", F.col("_text").alias("value_text"))
    return decoded.select(*out)


def decode_class(is_obj: Column) -> Column:
    """The first decoding problem of a decoded message, or ``ok``."""
    return (
        F.when(~is_obj, F.lit(NOT_OBJECT))
        .when(F.col("id").isNull(), F.lit(NO_ID))
        .when(F.col("date").isNull(), F.lit(NO_DATE))
        .when(F.col("user").isNull(), F.lit(NO_USER))
        .when(F.col("text").isNull(), F.lit(NO_TEXT))
        .when(F.col("retweets").isNull(), F.lit(NO_RETWEETS))
        .otherwise(F.lit(OK))
    )


def with_event_day(tweets: DataFrame) -> DataFrame:
    """Add the UTC day of each tweet, the store's partition column."""
    return tweets.withColumn("event_day", event_day(F.col("date")))


def decode_audit(messages: DataFrame) -> DataFrame:
    """Messages per topic partition and decoding class."""
    classified = decode_messages(messages, keep=["partition"], with_class=True)
    return classified.groupBy("partition", "class").agg(F.count(F.lit(1)).alias("messages"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not decode fully, with their text and decoding class."""
    classified = decode_messages(messages, keep=["partition", "offset"], with_class=True)
    return classified.where(F.col("class") != OK).select(
        "partition", "offset", F.col("value_text").alias("value"), "class"
    )


def encode_value() -> Column:
    """The JSON wire value of each tweet: id, date (ISO, UTC, no offset), user, text, retweets.

    Null fields are written as JSON null rather than dropped.
    """
    payload = F.struct(
        F.col("id"),
        format_wire_date(F.col("date")).alias("date"),
        F.col("user"),
        F.col("text"),
        F.col("retweets"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def message_times(messages: DataFrame) -> DataFrame:
    """The position, id and decoded date of each message: what lateness needs."""
    return decode_messages(messages, keep=["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "id", "date"
    )


def late_messages(messages: DataFrame, lag_seconds: int = 86400, times: DataFrame | None = None) -> DataFrame:
    """Messages dated more than ``lag_seconds`` before the newest date seen earlier in their partition.

    ``times`` may give ``message_times(messages)`` already materialised, so
    the two passes of the blocked scan do not decode every message twice.
    """
    decoded = (times if times is not None else message_times(messages)).withColumn(
        "_micros", F.unix_micros("date")
    )
    seen = prior_max(decoded, ["topic", "partition"], "offset", "_micros", "_newest")
    behind = F.col("_newest") - F.col("_micros")
    return seen.where(behind > F.lit(lag_seconds * 1_000_000)).select(
        "partition", "offset", "id", "date", F.floor(behind / F.lit(1_000_000)).cast("bigint").alias("behind_seconds")
    )
