"""Daily standings, waiting messages and daily mood; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pytest

from chirpflow.operators.backlog import ingest_backlog
from chirpflow.operators.classifier import daily_mood, train_polarity
from chirpflow.operators.standings import leaderboard_history
from chirpflow.plans import ingest, store
from chirpflow.sources.store import staged
from tests.helpers import ordered_rows, rows

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("k,users,per_day", [(1, 4, 3), (3, 40, 2), (3, 30, 25), (5, 3, 2)])
def test_standings_of_every_day(spark, scratch, k, users, per_day):
    rng = random.Random(k * users)
    names = [None, "a", "A", "a ", *(f"u{n}" for n in range(users))]
    tweets = [(START + timedelta(days=d, hours=rng.randrange(24)), names[int(len(names) * rng.random() ** 2)])
              for d in range(60) if d % 7 for _ in range(rng.randint(1, per_day))]
    wanted, totals = [], Counter()
    for day in sorted({t.date() for t, _ in tweets}):
        totals.update(u for t, u in tweets if t.date() == day)
        best = sorted(totals.items(), key=lambda e: (-e[1], e[0] is None, e[0] or ""))[:k]
        wanted += [(day, rank, *entry) for rank, entry in enumerate(best, 1)]
    steps = count()
    table = spark.createDataFrame([*tweets, (None, "a")], "date timestamp, user string")
    got = leaderboard_history(table, lambda df: staged(df, f"{scratch}/{next(steps)}"), k)
    assert rows(got) == sorted(wanted, key=repr)
    assert leaderboard_history(table.limit(0), lambda df: staged(df, f"{scratch}/{next(steps)}"), k).collect() == []


def test_waiting_messages(spark):
    rng = random.Random(3)

    def moment():
        return START + timedelta(minutes=rng.choice([0, 30, 60, 61, 119, 120, 300, 301, 480]), microseconds=rng.randrange(2))

    writes = [(rng.randrange(3), rng.randrange(25), moment(), moment()) for _ in range(90)]
    first: dict = {}
    for p, o, a, s in writes:
        seen = first.get((p, o), (a, s))
        first[p, o] = (min(a, seen[0]), min(s, seen[1]))
    wanted = []
    for p in range(3):
        spans = [span for (q, _), span in first.items() if q == p]
        for hour in sorted({t.replace(minute=0, second=0, microsecond=0) for span in spans for t in span}):
            end = hour + timedelta(hours=1)
            instants = {hour, *(t for span in spans for t in span if hour <= t < end)}
            peak = max(sum(a <= t < s for a, s in spans) for t in instants)
            wanted.append((p, hour, sum(hour <= a < end for a, _ in spans), sum(hour <= s < end for _, s in spans), peak))
    table = spark.createDataFrame(writes, "partition int, offset long, arrived_at timestamp, stored_at timestamp")
    for block in ("second", "minute", "hour"):
        assert rows(ingest_backlog(table, block)) == sorted(wanted, key=repr)
    assert ingest_backlog(table.limit(0)).collect() == []


def test_mood_of_a_day(spark):
    labelled = spark.createDataFrame([(4, "good fun"), (4, "good day"), (0, "bad day"), (0, "bad luck")], "label int, text string")
    tweets = spark.createDataFrame([(START, "good"), (START, "bad"), (START, "Good fun"), (START, None), (None, "bad luck")], "date timestamp, text string")
    undated, dated = daily_mood(tweets, train_polarity(labelled)).collect()
    assert undated[:4] == (None, 1, 0, 1) and undated.mood < 0.5
    assert dated[:4] == (START.date(), 4, 2, 1) and dated.mood > 0.5
    assert ordered_rows(daily_mood(tweets, None)) == [(None, 1, 0, 0, None), (START.date(), 4, 0, 0, None)]


def test_mood_covers_every_match(spark, sf001):
    moods = ingest.mood_trend(spark, sf001).collect()
    assert [m.tweets for m in moods] == [r["count"] for r in store.search_trend(spark, sf001).collect()]
    assert all(0 <= m.mood <= 1 for m in moods if m.positive + m.negative)
