"""Archive records: CSV fields, date reading, validation and shaping into tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.csv import field_values
from chirpflow.functions.dates import (
    ARCHIVE_DATE_PATTERN,
    archive_date_from_parts,
    archive_date_parts,
    collapse_whitespace,
    event_day,
)
from chirpflow.functions.hashing import synthetic_retweets
from chirpflow.functions.text import strip_ws
from chirpflow.operators.stages import computed_once
from chirpflow.schemas import RAW_FIELDS

# Reasons a record is refused, in the order they are tested.
SHORT_ROW, BAD_DATE, BAD_ID = "short_row", "bad_date", "bad_id"


def parse_fields(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add the six positional fields ``c0, id, date, c3, user, text`` and ``n_fields``.

    Absent fields are null, a quoted empty field is the empty string and
    fields after the sixth are dropped.
    """
    with_fields = computed_once(records, {"_fields": field_values(F.col(record_col))})
    fields = {name: F.get(F.col("_fields"), i) for i, name in enumerate(RAW_FIELDS)}
    fields["n_fields"] = F.size("_fields").cast("int")
    return with_fields.withColumns(fields).drop("_fields")


def parse_tweet_id(raw: Column) -> Column:
    """The id field, trimmed, as a 64-bit signed integer; null when it is not one."""
    trimmed = strip_ws(raw)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def reject_reason(n_fields: Column, date: Column, tweet_id: Column) -> Column:
    """The first rule a parsed record breaks, or null when it is accepted."""
    return (
        F.when(n_fields < 3, F.lit(SHORT_ROW))
        .when(date.isNull(), F.lit(BAD_DATE))
        .when(n_fields < 6, F.lit(SHORT_ROW))
        .when(tweet_id.isNull(), F.lit(BAD_ID))
    )


def with_archive_date(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Add the parsed archive date of ``raw_col``, computing each step once per row."""
    collapsed = computed_once(df, {"_collapsed": collapse_whitespace(F.col(raw_col))})
    parts = computed_once(
        collapsed,
        {
            "_date_ok": F.col("_collapsed").rlike(ARCHIVE_DATE_PATTERN),
            "_date_parts": archive_date_parts(F.col("_collapsed")),
        },
    )
    dated = parts.withColumn(out_col, archive_date_from_parts(F.col("_date_ok"), F.col("_date_parts")))
    return dated.drop("_collapsed", "_date_ok", "_date_parts")


def validate_records(parsed: DataFrame) -> DataFrame:
    """Add ``tweet_date``, ``tweet_id`` and ``reason`` to parsed records."""
    dated = with_archive_date(parsed, "date", "_parsed_date")
    checked = computed_once(
        dated,
        {
            "tweet_date": F.when(F.col("n_fields") >= 3, F.col("_parsed_date")),
            "tweet_id": parse_tweet_id(F.col("id")),
        },
    ).drop("_parsed_date")
    return checked.withColumn("reason", reject_reason(F.col("n_fields"), F.col("tweet_date"), F.col("tweet_id")))


def shape_tweets(validated: DataFrame) -> DataFrame:
    """Accepted records as stored tweets, with a synthetic retweet count and the day."""
    return validated.where(F.col("reason").isNull()).select(
        F.col("tweet_id").alias("id"),
        F.col("tweet_date").alias("date"),
        "user",
        "text",
        synthetic_retweets(F.col("tweet_id")).alias("retweets"),
        event_day(F.col("tweet_date")).alias("event_day"),
    )


def rejects(validated: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Refused records with where they came from and why."""
    return validated.where(F.col("reason").isNotNull()).select(
        source_col, "record_no", "reason", "record"
    )


def reject_summary(validated: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Rejects per source file and reason, with the file's record count and share."""
    per_reason = validated.groupBy(source_col, "reason").count()
    totals = per_reason.groupBy(source_col).agg(F.sum("count").alias("records"))
    return (
        per_reason.where(F.col("reason").isNotNull())
        .join(totals, source_col)
        .select(
            source_col,
            "reason",
            F.col("count").alias("rejected"),
            "records",
            (F.col("count") / F.col("records")).alias("share"),
        )
    )


def normalize_dates(parsed: DataFrame) -> DataFrame:
    """The date field of every record with at least three fields, read as a timestamp."""
    dated = with_archive_date(parsed.where(F.col("n_fields") >= 3), "date", "_parsed_date")
    return dated.select("source_file", "record_no", F.col("date").alias("raw_date"), F.col("_parsed_date").alias("date"))
