"""Message decoding, auditing and late messages against plain-Python references."""

from __future__ import annotations

import collections
import datetime as dt

from chirpflow.operators import messages
from chirpflow.plans import ingest
from chirpflow.sources.tables import read_messages
from tests import bruteforce

# Made-up wire values covering every decoding rule.
VALUES = [
    b'{"id":1,"date":"2009-04-07T23:30:00","user":"ann","text":"hi","retweets":3}',
    b'{"id":2,"user":"bo","extra":1}',
    b'{"id":"3","user":"cy","retweets":"4"}',
    b'{"id":4,"date":"junk","user":"di"}',
    b'{"id":5,"date":"2009-04-07T23:30:00-0700"}',
    b'{"ID":6,"User":"ed"}',
    b"not json",
    b"[1,2]",
    b"null",
    b'{"id":7,"user":5,"text":{"a":1},"retweets":2147483648}',
    b'{"id":8,"text":"caf\xe9 latin1","date":"2009-02-30T00:00:00"}',
    b'{"id":9.0,"user":" spaced \\t","text":" keep \\n "}',
    b'{"id":92233720368547758070,"retweets":-1}',
    b"",
    b'{"id":10,"user":"x"} trailing',
    b' \n{"id":11,"user":"y"}\r\n',
]


def _messages(spark):
    data = [("t", 0, i, dt.datetime(2026, 1, 1), v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def test_decode_matches_python_on_made_up_values(spark):
    got = {r.offset: (r.id, r.date, r.user, r.text, r.retweets) for r in
           messages.decode_messages(_messages(spark), keep=["offset"]).collect()}
    for i, v in enumerate(VALUES):
        assert got[i] == bruteforce.decode(v)[1:], v


def test_decode_matches_python_on_tables(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        raw = {(r.partition, r.offset): r.value for r in read_messages(spark, folder).collect()}
        decoded = ingest.decode_messages(spark, folder).collect()
        assert len(decoded) == len(raw)
        for r in decoded:
            assert (r.id, r.date, r.user, r.text, r.retweets) == bruteforce.decode(raw[(r.partition, r.offset)])[1:]


def test_audit_counts_match_python(spark, odd_dir):
    raw = read_messages(spark, odd_dir).collect()
    expected = collections.Counter((r.partition, bruteforce.decode_class(bruteforce.decode(r.value))) for r in raw)
    got = {(r.partition, r["class"]): r.messages for r in ingest.message_decode_audit(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_encode_then_decode_round_trips(spark, odd_dir):
    from chirpflow.sources.tables import read_store

    store = read_store(spark, odd_dir)
    encoded = store.select("_id", messages.encode_value().cast("binary").alias("value"))
    decoded = messages.decode_messages(encoded, keep=["_id"])
    back = {r._id: tuple(r)[1:] for r in decoded.collect()}
    for r in store.collect():
        assert back[r._id] == (r.id, r.date, r.user, r.text, r.retweets)


def test_late_messages_match_python(spark, odd_dir):
    raw = read_messages(spark, odd_dir).collect()
    newest = {}
    expected = set()
    for r in sorted(raw, key=lambda r: (r.topic, r.partition, r.offset)):
        when = bruteforce.decode(r.value)[2]
        if when is None:
            continue
        key = (r.topic, r.partition)
        if key in newest and newest[key] - when > dt.timedelta(days=1):
            expected.add((r.partition, r.offset, int((newest[key] - when).total_seconds())))
        newest[key] = max(newest.get(key, when), when)
    got = {(r.partition, r.offset, r.behind_seconds) for r in ingest.late_messages(spark, odd_dir).collect()}
    assert got == expected
    assert expected


def test_late_messages_across_blocks(spark):
    from chirpflow.operators.sequence import prior_max

    data = [("t", 0, o, None if v is None else float(v)) for o, v in enumerate([5, 1, 9, None, 2, 10, 3, 3, 11, 0])]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, v double")
    got = {r.offset: r.m for r in prior_max(df, ["topic", "partition"], "offset", "v", "m", block=3).collect()}
    assert got == {0: None, 1: 5, 2: 5, 3: 9, 4: 9, 5: 9, 6: 10, 7: 10, 8: 10, 9: 11}


def test_random_values_decode_like_python(spark):
    import json
    import random

    rng = random.Random(11)
    keys = ["id", "date", "user", "text", "retweets", "ID", "extra"]
    samples = [
        5, -3, 2**31, 2**63, -(2**63), 1.5, 3.0, 1e3, "7", "2011-03-20T08:55:17", "2011-02-30T00:00:00",
        "2011-03-20T08:55:17Z", " x ", "", None, True, [1], {"a": 1}, "é\\u0000",
    ]
    values = []
    for _ in range(1500):
        obj = {k: rng.choice(samples) for k in rng.sample(keys, rng.randint(0, len(keys)))}
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.1:
            text = text[: rng.randint(0, len(text))]
        if rng.random() < 0.05:
            text = json.dumps(list(obj.values()))
        values.append(text.encode())
    data = [("t", 0, i, dt.datetime(2026, 1, 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.offset: (r.id, r.date, r.user, r.text, r.retweets) for r in
           messages.decode_messages(df, keep=["offset"]).collect()}
    for i, v in enumerate(values):
        assert got[i] == bruteforce.decode(v)[1:], v
