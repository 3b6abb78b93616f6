"""Jobs whose result SQL can state are compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chirpflow.plans import ingest, requests, store
from tests.helpers import duck, duck_rows, rows

CASES = [
    (store.search_trend, store.SEARCH_TREND_SQL),
    (store.search_in_range, store.SEARCH_IN_RANGE_SQL),
    (store.search_combined, store.SEARCH_COMBINED_SQL),
    (store.filter_text, store.FILTER_TEXT_SQL),
    (store.filter_user, store.FILTER_USER_SQL),
    (store.filter_retweets, store.FILTER_RETWEETS_SQL),
    (store.filter_date_range, store.FILTER_DATE_RANGE_SQL),
    (store.hourly_trend, store.HOURLY_TREND_SQL),
    (store.count_by_day, store.COUNT_BY_DAY_SQL),
    (store.count_by_user, store.COUNT_BY_USER_SQL),
    (store.trend_page, store.TREND_PAGE_SQL),
    (store.store_preview, store.STORE_PREVIEW_SQL),
    (store.duplicate_ids, store.DUPLICATE_IDS_SQL),
    (store.store_quality_report, store.STORE_QUALITY_REPORT_SQL),
    (store.distinct_users_by_day, store.DISTINCT_USERS_BY_DAY_SQL),
    (store.user_daily_counts, store.USER_DAILY_COUNTS_SQL),
    (store.retweet_histogram, store.RETWEET_HISTOGRAM_SQL),
    (store.top_users_by_day, store.TOP_USERS_BY_DAY_SQL),
    (store.top_users_in_range, store.TOP_USERS_IN_RANGE_SQL),
    (store.dedup_rows, store.DEDUP_STORE_SQL),
    (store.backfill_retweets, store.BACKFILL_RETWEETS_SQL),
    (store.case_variant_users, store.CASE_VARIANT_USERS_SQL),
    (store.trending_terms, store.TRENDING_TERMS_SQL),
    (store.leaderboard_history, store.LEADERBOARD_HISTORY_SQL),
    (requests.ingest_backlog, requests.INGEST_BACKLOG_SQL),
    (requests.search_sessions, requests.SEARCH_SESSIONS_SQL),
    (requests.delivery_audit, requests.DELIVERY_AUDIT_SQL),
    (ingest.store_day_layout, ingest.STORE_DAY_LAYOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert rows(job(spark, tables)) == duck_rows(duck(tables), sql)


def test_ordered_jobs_keep_order(spark, sf01):
    con = duck(sf01)
    got = [tuple(r) for r in store.count_by_day(spark, sf01).collect()]
    assert got == [tuple(r) for r in con.sql(store.COUNT_BY_DAY_SQL).fetchall()]
    assert got[0][0] is None
