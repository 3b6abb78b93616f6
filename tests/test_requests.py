"""Search request validation, popular searches and answering the request log."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import requests as req
from chirpflow.operators import search
from chirpflow.plans import requests as plans
from chirpflow.sources.tables import read_search_requests, read_store
from chirpflow.streaming.batches import run_to_end
from chirpflow.streaming.requests import live_request_answers
from tests.helpers import rows

# Made-up request bodies, one per rule, in the order the rules are tested.
BODIES = [
    ('{"queryType": 1, "queryText": "good"}', None, "text", "good", None, None),
    ('{"queryType": " 2 ", "queryText": "^ann$"}', None, "user", "^ann$", None, None),
    ('{"queryType": "3", "queryText": " 5 "}', None, "retweets", "5", None, None),
    ('{"queryType": 3.0, "queryText": "-1"}', None, "retweets", "-1", None, None),
    ('[1]', "bad_body", None, None, None, None),
    ('{"queryType": 1, "queryText": "x"', "bad_body", None, None, None, None),
    ('{"queryType": 4, "queryText": "good"}', "bad_type", None, None, None, None),
    ('{"queryType": null, "queryText": "good"}', "bad_type", None, None, None, None),
    ('{"queryType": "x", "queryText": "good"}', "bad_type", None, None, None, None),
    ('{"queryType": 1}', "bad_text", None, None, None, None),
    ('{"queryType": 1, "queryText": 5}', "bad_text", None, None, None, None),
    ('{"queryType": 3, "queryText": "3abc"}', "bad_retweets", None, None, None, None),
    ('{"queryType": 3, "queryText": "99999999999"}', "bad_retweets", None, None, None, None),
    ('{"queryType": 1, "queryText": "("}', "bad_pattern", None, None, None, None),
    ('{"queryType": 1, "queryText": "a", "dateRange": {"startDate": "2011-04-01"}}', "bad_range", None, None, None, None),
    ('{"queryType": 1, "queryText": "a", "dateRange": "2011"}', "bad_range", None, None, None, None),
    ('{"queryType": 1, "queryText": "a", "dateRange": {"startDate": "2011-04-01", "endDate": "2011-04-02T12:00:00"}}',
     None, "text", "a", dt.datetime(2011, 4, 1), dt.datetime(2011, 4, 2, 12)),
    ('{"queryType": 2, "queryText": "", "dateRange": null}', None, "user", "", None, None),
]


def test_validation_rules(spark):
    data = [(i, dt.datetime(2026, 1, 1), "c", b[0]) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(data, "request_id bigint, received_at timestamp, client string, body string")
    got = {r.request_id: r for r in req.validate_requests(df).collect()}
    for i, (_, reason, by, query, start, end) in enumerate(BODIES):
        r = got[i]
        assert (r.valid, r.reason, r.by, r.query, r.start, r.end) == (reason is None, reason, by, query, start, end), BODIES[i][0]


def test_popular_searches_match_python(spark, sf01):
    requests = read_search_requests(spark, sf01)
    validated = {r.request_id: r for r in req.validate_requests(requests).collect()}
    expected = {}
    for r in requests.collect():
        v = validated[r.request_id]
        if not v.valid:
            continue
        e = expected.setdefault((v.by, v.query), [0, set(), r.received_at, r.received_at])
        e[0] += 1
        e[1].add(r.client)
        e[2], e[3] = min(e[2], r.received_at), max(e[3], r.received_at)
    got = plans.popular_searches(spark, sf01).collect()
    assert {(r.by, r.query): (r.requests, r.clients, r.first_seen, r.last_seen) for r in got} == {
        k: (v[0], len(v[1]), v[2], v[3]) for k, v in expected.items()
    }
    order = [(-r.requests, r.by, r.query) for r in got]
    assert order == sorted(order)


def test_replay_equals_one_search_per_request(spark, sf001):
    validated = req.validate_requests(read_search_requests(spark, sf001)).where("valid").collect()
    store = read_store(spark, sf001)
    got = rows(plans.search_log_replay(spark, sf001))
    expected = []
    cache = {}
    for v in validated:
        key = (v.by, v.query, v.start, v.end)
        if key not in cache:
            cache[key] = [tuple(r) for r in search.search_trend(store, v.by, v.query, v.start, v.end).collect()]
        expected += [(v.request_id, *r) for r in cache[key]]
    assert got == sorted(expected, key=repr)
    assert len(cache) > 3


def test_validation_on_table_agrees_with_python_rules(spark, odd_dir):
    import re

    got = {r.request_id: r for r in plans.search_request_validation(spark, odd_dir).collect()}
    for r in read_search_requests(spark, odd_dir).collect():
        v = got[r.request_id]
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            assert v.reason == "bad_body"
            continue
        if v.reason == "bad_pattern":
            try:
                re.compile(body["queryText"])
                compiled = True
            except re.error:
                compiled = False
            assert not compiled, body
        if v.valid and v.by != "retweets":
            assert v.query == body["queryText"]


def test_many_searches_read_the_store_as_often_as_few(spark, sf001):
    store = read_store(spark, sf001)

    def answered(n):
        # Ranges that begin and end within a day, on one day, on a day's edge, or are open.
        ranges = [(None, None), (dt.datetime(2011, 4, 1, 7, 30), dt.datetime(2011, 5, 2, 18)),
                  (dt.datetime(2011, 4, 9, 1), dt.datetime(2011, 4, 9, 20)), (dt.datetime(2011, 4, 3), None)]
        data = [(str(i), by, q, *ranges[i % 4]) for i, (by, q) in enumerate(
            [("text", f"a{{1}}{chr(98 + i % 24)}|x{{{i + 1}}}") for i in range(n)] + [("user", "^a"), ("user", "o"), ("retweets", "3"), ("retweets", "5")])]
        df = spark.createDataFrame(data, "search_key string, by string, query string, start timestamp, end timestamp")
        micros = [F.unix_micros(F.col(bound)).alias(bound) for bound in ("start", "end")]
        return data, req.answer_searches(store, df.select("search_key", "by", "query", *micros).collect())

    few, many = answered(12), answered(240)
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for _, df in (few, many)]
    assert scans[0] == scans[1] > 0
    data, df = few
    expected = sorted(((key, *r) for key, *search_ in data for r in search.search_trend(store, *search_).collect()), key=repr)
    assert rows(df) == expected


def test_blocks_of_searches_give_the_same_answers(spark, sf001):
    store = read_store(spark, sf001)
    keyed = req.keyed_requests(req.validate_requests(read_search_requests(spark, sf001))).persist()
    patterns = keyed.select("by", "query").distinct().count()

    def answered(at_once):
        blocks = []
        req.replay_requests(keyed, store, lambda answers, block: blocks.append((block, rows(answers))), at_once)
        assert [block for block, _ in blocks] == list(range(-(-patterns // at_once)))
        return sorted((r for _, answers in blocks for r in answers), key=repr)

    assert answered(patterns) == answered(patterns // 3) != []
    keyed.unpersist()


def test_many_ranges_of_one_pattern_share_a_pass(spark, sf001):
    # Made-up requests: one pattern, a range per request, some not from midnight to midnight.
    store = read_store(spark, sf001)
    first = dt.datetime(2011, 4, 1)
    ranges = [(first + dt.timedelta(days=i % 20, hours=i % 3), first + dt.timedelta(days=i % 20 + i // 20, hours=i % 5)) for i in range(400)]
    requests = spark.createDataFrame([(i, True, "user", "a", *r) for i, r in enumerate(ranges)],
                                     "request_id long, valid boolean, by string, query string, start timestamp, end timestamp")
    blocks = []
    req.replay_requests(req.keyed_requests(requests), store, lambda answers, block: blocks.append(answers.collect()))
    assert len(blocks) == 1
    dates = [r.date for r in search.filter_user(store, "a").select("date").collect() if r.date]
    expected = Counter((i, d.year, d.month, d.day) for i, (start, end) in enumerate(ranges) for d in dates if start <= d <= end)
    assert {tuple(r)[:4]: r["count"] for r in blocks[0]} == expected and len(blocks[0]) == len(expected)


def test_live_answers_read_the_tweets_once_for_many_ranges(spark, sf001, scratch):
    # Made-up requests: 300 ranges of one pattern, and one that is refused.
    store = read_store(spark, sf001)
    body = '{"queryType": 2, "queryText": "a", "dateRange": {"startDate": "2011-04-01T00:%02d:00", "endDate": "2011-05-%02d"}}'
    data = [(i, dt.datetime(2026, 1, 1), "c", body % (i // 10, 1 + i % 10)) for i in range(300)] + [(300, dt.datetime(2026, 1, 1), "c", "[1]")]
    requests = spark.createDataFrame(data, "request_id bigint, received_at timestamp, client string, body string")
    requests.write.parquet(f"{scratch}/requests")
    stream = spark.readStream.schema(requests.schema).parquet(f"{scratch}/requests")
    run_to_end(live_request_answers(stream, store, f"{scratch}/answers", f"{scratch}/refused", f"{scratch}/checkpoint"))
    answers = spark.read.parquet(f"{scratch}/answers")
    assert [r.block for r in answers.select("block").distinct().collect()] == [0]
    assert answers.select("request_id").distinct().count() == 300
    assert [r.reason for r in spark.read.parquet(f"{scratch}/refused").collect()] == ["bad_body"]


def test_equal_bodies_are_checked_alike(spark):
    data = [(i, f"c{i}", b[0]) for i, b in enumerate([*BODIES, *BODIES, (None,)])]
    requests = spark.createDataFrame(data, "request_id bigint, client string, body string")
    columns = ["request_id", "client", "body", "valid", "reason", "by", "query", "start", "end"]
    once = req.validate_each_body_once(requests, keep=["client"]).select(columns)
    assert rows(once) == rows(req.validate_requests(requests, keep=["client", "body"]).select(columns))


def test_no_valid_request_gives_no_answers(spark, sf001, scratch):
    read_store(spark, sf001).write.parquet(f"{scratch}/tweet_store.parquet")
    read_search_requests(spark, sf001).limit(0).write.parquet(f"{scratch}/search_requests.parquet")
    assert plans.search_log_replay(spark, scratch).collect() == []


def test_a_pattern_too_deep_for_a_long_text_is_an_error(spark):
    # Made-up texts: short, at the border of direct matching, and long.
    tweets = spark.createDataFrame([("so good!!!!",), ("a" * 1000,), ("b" * 1001 + "É$1\\",), ("a" * 3_000_000,), (None,)], "text string")
    assert search.filter_text(tweets, "a{20}").count() == 2
    assert search.filter_text(tweets, "é\\$1").count() == 1
    assert search.filter_text(tweets, "").count() == 4
    with pytest.raises(Exception, match="needs too much stack for a text of 3000000 characters"):
        search.filter_text(tweets, "(?:good|bad|.)*!!!!").count()
    assert search.filter_text(tweets, "good").count() == 1
