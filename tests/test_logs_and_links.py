"""Delivery runs, viewing sessions, search latency and mention influence against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from math import ceil

import numpy as np
import pytest

from chirpflow.operators.delivery import delivery_problems
from chirpflow.operators.search_log import search_latency
from chirpflow.operators.sequence import gap_runs
from chirpflow.plans import store
from chirpflow.sources.tables import read_store
from tests.helpers import rows

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("gap,block", [(1, 2), (1, 7), (5, 6), (5, 1000)])
def test_runs_do_not_depend_on_blocks(spark, gap, block):
    rng = random.Random(gap * block)
    data = [(g, rng.randrange(300), rng.randrange(5)) for g in (None, "a", "b") for _ in range(90)]
    wanted = []
    for group in (None, "a", "b"):
        run: list = []
        for at, n in [*sorted((at, n) for g, at, n in data if g == group), (10**6, 0)]:
            if run and at - run[-1][0] > gap:
                wanted.append((group, run[0][0], run[-1][0], len(run), sum(n for _, n in run)))
                run = []
            run.append((at, n))
    got = gap_runs(spark.createDataFrame(data, "g string, at long, n long"), ["g"], "at", gap, block, ["n"])
    assert rows(got) == sorted(wanted, key=repr)


def test_delivery_runs_cross_blocks(spark):
    writes = [(0, o) for o in (3, 4, 4, 5, 5, 5, 6, 6, 7, 40, 41, 41)] + [(1, 9)]
    got = delivery_problems(spark.createDataFrame(writes, "partition int, offset long"), block=4)
    assert rows(got) == sorted([(0, 4, 6, "repeated", 3, 4), (0, 8, 39, "missed", 32, 0), (0, 41, 41, "repeated", 1, 1)], key=repr)


def test_latency_sees_the_newest_arrival(spark):
    rng = random.Random(5)

    def moment():
        return START + timedelta(seconds=rng.randrange(4000), microseconds=rng.randrange(3))

    writes = [(a, max(a, moment())) for a in (moment() for _ in range(200))]
    writes = [w for w in writes if w[1] > START + timedelta(seconds=700)]
    requests = [(rng.choice(["text", "user"]), moment()) for _ in range(300)] + [("retweets", START), ("text", writes[0][1])]
    wanted = []
    for kind in ("text", "user", "retweets"):
        times = [t for k, t in requests if k == kind]
        ages = sorted((t - max(a for a, s in writes if s <= t)).total_seconds() for t in times if any(s <= t for _, s in writes))
        shown = [ages[ceil(len(ages) * p) - 1] for p in (0.5, 0.95, 1)] if ages else [None] * 3
        wanted.append((kind, len(times), len(times) - len(ages), *shown))
    got = search_latency(spark.createDataFrame(requests, "kind string, received_at timestamp"),
                         spark.createDataFrame(writes, "arrived_at timestamp, stored_at timestamp"))
    assert rows(got.select("kind", "requests", "blind", "median_age", "p95_age", "max_age")) == sorted(wanted, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_influence_solves_its_equation(spark, request, folder):
    tables = request.getfixturevalue(folder)
    links, names = set(), set()
    for row in read_store(spark, tables).select("user", "text").collect():
        mentioned = {m.lower() for m in re.findall("@([A-Za-z0-9_]+)", row.text or "")}
        names |= mentioned
        if row.user is not None:
            names.add(row.user.lower())
            links |= {(row.user.lower(), m) for m in mentioned if m != row.user.lower()}
    order = {name: i for i, name in enumerate(sorted(names))}
    passed = np.zeros((len(order), len(order)))
    for source, target in links:
        passed[order[target], order[source]] = 1
    into, out = passed.sum(axis=1), passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / len(order))
    exact = np.linalg.solve(np.eye(len(order)) - 0.85 * passed, np.full(len(order), 0.15 / len(order)))
    got = {r.user: r for r in store.mention_influence(spark, tables).collect()}
    assert got.keys() == order.keys() and sum(r.influence for r in got.values()) == pytest.approx(1)
    assert all(got[name].mentioned_by == into[i] and got[name].influence == pytest.approx(exact[i], rel=1e-4) for name, i in order.items())
