"""Inputs that look valid at first sight: made up here for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chirpflow.functions import json
from chirpflow.functions.dates import parse_archive_date, parse_wire_date
from chirpflow.operators.activity import approx_top_users
from chirpflow.operators.requests import search_key
from chirpflow.schemas import TWEET_FIELDS
from chirpflow.sources.store import append_store, read_store_layout
from chirpflow.sources.tables import read_store
from chirpflow.streaming.batches import run_to_end
from chirpflow.streaming.leaderboard import live_leaderboard
from tests.helpers import rows


def test_second_sixty_is_no_time(spark):
    row = spark.range(1).select(
        parse_archive_date(F.lit("Sun Mar 20 03:51:60 PDT 2011")), parse_archive_date(F.lit("Sun Mar 20 03:51:59 PDT 2011")),
        parse_wire_date(F.lit("2011-03-20T10:00:60")), parse_wire_date(F.lit("2011-03-20T10:00:59"))).first()
    assert [v is None for v in row] == [True, False, True, False]


@pytest.mark.parametrize("text,complete", [
    ('{"id":2}', True), (' {"id":2} \n', True), ('{"id":2} junk}', False), ('{"a":1},{"b":2}', False), ('{"a":1}]', False)])
def test_a_value_must_be_all_of_the_text(spark, text, complete):
    assert spark.range(1).select(json.is_object(F.lit(text), json.parse(F.lit(text)))).first()[0] is complete


def test_large_counts_stay_exact(spark):
    assert spark.range(1).select(json.leading_integer(json.parse(F.lit("9007199254740993")))).first()[0] == 9007199254740993


def test_searches_a_microsecond_apart_have_their_own_key(spark):
    rows = spark.sql("""SELECT 'text' AS by, 'a' AS query, TIMESTAMP '2011-03-20 00:00:00.000001' AS start, CAST(null AS TIMESTAMP) AS end
                        UNION ALL SELECT 'text', 'a', TIMESTAMP '2011-03-20 00:00:00.000002', null""")
    assert rows.select(search_key()).distinct().count() == 2


def test_many_approximate_top_users(spark):
    users = spark.range(12_000).selectExpr("concat('u', id % 6000) AS user")
    assert approx_top_users(users, 5000).count() == 5000


def test_an_empty_store_reads_as_no_rows(spark, scratch):
    none = spark.createDataFrame([], "id long, date timestamp, user string, text string, retweets int")
    assert read_store_layout(spark, f"{scratch}/none").count() == 0
    append_store(none, f"{scratch}/store")
    assert read_store_layout(spark, f"{scratch}/store").count() == 0


def test_stores_in_other_formats(spark, sf001, scratch):
    tweets = read_store(spark, sf001)
    append_store(tweets, f"{scratch}/orc", fmt="orc", options={"compression": "zlib"})
    append_store(tweets, None, fmt="orc", options={"path": f"{scratch}/named"})
    expected = rows(tweets.select(*TWEET_FIELDS))
    assert rows(read_store_layout(spark, f"{scratch}/orc", fmt="orc").select(*TWEET_FIELDS)) == expected
    assert rows(read_store_layout(spark, None, fmt="orc", options={"path": f"{scratch}/named"})) == expected


def test_a_leaderboard_does_not_grow_on_its_checkpoint(spark, scratch):
    spark.sql("SELECT 'u' AS user").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("user string").parquet(f"{scratch}/in")
    run_to_end(live_leaderboard(stream, f"{scratch}/out", f"{scratch}/state", 3))
    with pytest.raises(ValueError, match="holds 3 users"):
        live_leaderboard(stream, f"{scratch}/out", f"{scratch}/state", 6)
