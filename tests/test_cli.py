"""The command-line runner."""

from __future__ import annotations

from chirpflow.__main__ import jobs, main
from chirpflow.plans import store
from tests.helpers import rows


def test_every_job_is_listed():
    names = set(jobs())
    assert {"search_trend", "top_users", "archive_ingest", "live_leaderboard", "search_log_replay"} <= names
    assert len(names) >= 55


def test_runs_a_job_with_parameters(spark, sf001, scratch):
    assert main(["search_trend", sf001, "by=retweets", "query=3", "--output", f"{scratch}/out"]) == 0
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(store.search_trend(spark, sf001, "retweets", 3))
    assert main(["search_trend", sf001, "by=text", "query=2011"]) == 0
    assert main(["top_users", sf001, "k=3", "--rows", "3"]) == 0
