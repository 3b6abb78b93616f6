"""Search semantics on small hand-made tweets: case, Unicode, regex, nulls, ranges."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.text import folded, matches, plain_words
from chirpflow.operators import leaderboard, search
from chirpflow.plans import store as plans
from chirpflow.schemas import TWEET
from tests.helpers import ordered_rows, ts

# Made-up tweets; id 7 is repeated on purpose, id 8 has no date, id 9 is empty.
TWEETS = [
    (1, ts("2009-04-06 22:19:45"), "ann", "Good morning", 3),
    (2, ts("2009-04-06 23:59:59"), "bob", "so GOOD", 0),
    (3, ts("2009-04-07 00:00:00"), "ann", "goodbye", 3),
    (4, ts("2009-04-07 12:00:00"), "Ann", "CAFÉ time", 9),
    (5, ts("2009-04-10 08:00:00"), "mary jane", "a.b", 3),
    (6, ts("2009-04-10 09:00:00"), "mary lou", "axb", 1),
    (7, ts("2009-10-01 00:00:00"), "bob", "good night", 3),
    (7, ts("2009-10-01 00:00:00"), "bob", "good night", 3),
    (8, None, "ann", "good but undated", 5),
    (9, ts("2009-04-07 01:00:00"), None, None, None),
]


@pytest.fixture()
def tweets(spark):
    return spark.createDataFrame(TWEETS, TWEET)


def trend(df):
    return [(r.year, r.month, r.day, r["count"]) for r in df.collect()]


@pytest.mark.parametrize(
    "by,query,expected",
    [
        ("text", "good", [(None, None, None, 1), (2009, 4, 6, 2), (2009, 4, 7, 1), (2009, 10, 1, 2)]),
        ("text", "café", [(2009, 4, 7, 1)]),
        ("text", "a.b", [(2009, 4, 10, 2)]),
        ("text", r"a\.b", [(2009, 4, 10, 1)]),
        ("text", "zzz", []),
        ("user", "^ann$", [(None, None, None, 1), (2009, 4, 6, 1), (2009, 4, 7, 2)]),
        ("retweets", "3", [(2009, 4, 6, 1), (2009, 4, 7, 1), (2009, 4, 10, 1), (2009, 10, 1, 2)]),
        (3, 3, [(2009, 4, 6, 1), (2009, 4, 7, 1), (2009, 4, 10, 1), (2009, 10, 1, 2)]),
        ("1", "GOOD", [(None, None, None, 1), (2009, 4, 6, 2), (2009, 4, 7, 1), (2009, 10, 1, 2)]),
    ],
)
def test_trend_cases(tweets, by, query, expected):
    assert trend(search.search_trend(tweets, by, query)) == expected


def test_range_is_inclusive_and_bare_date_is_midnight(tweets):
    got = search.search_combined(tweets, start="2009-04-06 23:59:59", end="2009-04-07")
    assert trend(got) == [(2009, 4, 6, 1), (2009, 4, 7, 1)]


def test_range_with_search(tweets):
    got = search.search_trend(tweets, "text", "good", start="2009-04-06", end="2009-04-07T00:00:00")
    assert trend(got) == [(2009, 4, 6, 2), (2009, 4, 7, 1)]
    assert trend(search.search_trend(tweets, "text", "good", start="2009-05-01", end="2009-04-01")) == []


def test_dot_does_not_match_newline(spark):
    df = spark.createDataFrame([(1, ts("2020-01-01 00:00:00"), "u", "a\nb", 1), (2, ts("2020-01-01 00:00:00"), "u", "a\rb", 1)], TWEET)
    assert [r.id for r in search.filter_text(df, "a.b").collect()] == [2]


def test_empty_pattern_matches_every_non_null_text(tweets):
    assert search.filter_text(tweets, "").count() == 9


@pytest.mark.parametrize("by,query", [("text", "("), ("user", "[a-"), ("retweets", "3abc"), ("retweets", "abc"), ("likes", "3"), (4, "3")])
def test_bad_arguments_raise(tweets, by, query):
    with pytest.raises(ValueError):
        search.search_trend(tweets, by, query).collect()


def test_trend_page_labels_are_unpadded_and_numeric_order(tweets):
    page = search.trend_page(search.search_trend(tweets, "text", "good"))
    assert [r.label for r in page.collect()] == [None, "2009/4/6", "2009/4/7", "2009/10/1"]
    assert sum(r["count"] for r in page.collect()) == search.filter_text(tweets, "good").count()


def test_trend_reply_is_one_json_array(tweets):
    reply = search.trend_reply(search.search_trend(tweets, "text", "good")).collect()
    assert len(reply) == 1
    value = json.loads(reply[0].value)
    assert value[0] == {"_id": {"year": None, "month": None, "day": None}, "count": 1}
    assert value[-1] == {"_id": {"year": 2009, "month": 10, "day": 1}, "count": 2}
    empty = search.trend_reply(search.search_trend(tweets, "text", "zzz")).collect()
    assert json.loads(empty[0].value) == []


def test_leaderboard_snapshot_and_shares(tweets):
    top = leaderboard.top_users(tweets, 20)
    assert ordered_rows(top) == [
        (1, "ann", 3), (2, "bob", 3), (3, "Ann", 1), (4, "mary jane", 1), (5, "mary lou", 1), (6, None, 1)
    ]
    snapshot = leaderboard.pack_snapshot(top).collect()
    assert json.loads(snapshot[0].value) == [
        {"user": "ann", "count": 3}, {"user": "bob", "count": 3}, {"user": "Ann", "count": 1},
        {"user": "mary jane", "count": 1}, {"user": "mary lou", "count": 1}, {"user": None, "count": 1},
    ]
    shares = leaderboard.with_share(leaderboard.top_users(tweets, 2)).collect()
    assert [r.share for r in shares] == [0.5, 0.5]


def test_empty_leaderboard_publishes_nothing(spark):
    empty = spark.createDataFrame([], TWEET)
    assert leaderboard.pack_snapshot(leaderboard.top_users(empty)).count() == 0


def test_pattern_that_needs_a_deep_stack(spark, sf01):
    # An ambiguous repeated group recurses once per character; the session's thread stack is sized for it.
    deep = plans.filter_text(spark, sf01, "(?:good|bad|.)*!!!!").count()
    assert deep == plans.filter_text(spark, sf01, "!!!!").count()


def test_hours_add_up_to_days(spark, odd_dir):
    for arguments in ({}, {"by": "retweets", "query": 3, "start": "2011-04-01T05:30:00"}):
        days = {}
        for hour, count in plans.hourly_trend(spark, odd_dir, **arguments).collect():
            day = (hour.year, hour.month, hour.day) if hour else (None, None, None)
            days[day] = days.get(day, 0) + count
        expected = plans.search_trend(spark, odd_dir, **({"query": "good"} | arguments)).collect()
        assert days == {(r.year, r.month, r.day): r["count"] for r in expected}


def test_plain_words_match_like_their_pattern(spark):
    # Made-up texts with characters that equal an ASCII letter when case is ignored.
    texts = ["a \u212aISS", "mi\u017fs", "\u0130ce", "\u0131ce", "THAT", "w\u0130th", "\u00c5 \u03a3", "", None, "kis s", "I\u0307ce"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for pattern in ("kiss", "miss", "ICE", "that|with", " ", "s", "i", "k|zz"):
        contains = F.lit(False)
        for word in plain_words(pattern):
            contains = contains | F.contains(folded("text"), F.lit(word))
        assert df.where(contains != matches("text", pattern)).collect() == [], pattern
    assert plain_words("a.b") == plain_words("") == plain_words("a|") == plain_words("caf\u00e9") == []
