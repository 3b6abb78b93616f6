"""Jobs over the stored tweet collection."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import activity, leaderboard, mentions, quality, search, standings, trending
from chirpflow.session import configure_session, new_run_dir
from chirpflow.sources.store import staged
from chirpflow.sources.tables import read_store

# Default arguments of the example searches.
DEFAULT_TEXT_PATTERN = "that|with"
DEFAULT_USER_PATTERN = "^marla_k$"
DEFAULT_RETWEETS = 3
DEFAULT_START = "2011-04-01"
DEFAULT_END = "2011-04-15T12:00:00"

STORE_COLUMNS = "_id, id, date, \"user\", text, retweets"


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_store(spark, tables_dir)


def search_trend(spark: SparkSession, tables_dir: str, by="text", query=DEFAULT_TEXT_PATTERN,
                 start=None, end=None) -> DataFrame:
    """Daily counts of the stored tweets a text, user or retweet search matches."""
    return search.search_trend(_store(spark, tables_dir), by, query, start, end)


SEARCH_TREND_SQL = """
SELECT year(date) AS year, month(date) AS month, day(date) AS day, count(*) AS count
FROM tweet_store WHERE regexp_matches(text, 'that|with', 'i')
GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST
"""


def hourly_trend(spark: SparkSession, tables_dir: str, by="text", query="good", start=None, end=None) -> DataFrame:
    """Hourly counts of the stored tweets a search matches, for charts of a few days."""
    return search.hourly_trend(_store(spark, tables_dir), by, query, start, end)


HOURLY_TREND_SQL = """
SELECT date_trunc('hour', date) AS hour, count(*) AS count
FROM tweet_store WHERE regexp_matches(text, 'good', 'i')
GROUP BY ALL ORDER BY hour NULLS FIRST
"""


def search_in_range(spark: SparkSession, tables_dir: str, by="user", query="^[a-f]",
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """A search restricted to an inclusive date range (a bare date is its midnight)."""
    if start is None or end is None:
        raise ValueError("a range search needs both start and end")
    return search.search_trend(_store(spark, tables_dir), by, query, start, end)


SEARCH_IN_RANGE_SQL = """
SELECT year(date) AS year, month(date) AS month, day(date) AS day, count(*) AS count
FROM tweet_store WHERE regexp_matches("user", '^[a-f]', 'i')
  AND date BETWEEN TIMESTAMP '2011-04-01 00:00:00' AND TIMESTAMP '2011-04-15 12:00:00'
GROUP BY ALL ORDER BY year, month, day
"""


def search_combined(spark: SparkSession, tables_dir: str, text_pattern="good", user_pattern="a",
                    retweets=None, start=None, end=DEFAULT_END) -> DataFrame:
    """Daily counts of the tweets matching a text and a user pattern together."""
    return search.search_combined(_store(spark, tables_dir), text_pattern, user_pattern, retweets, start, end)


SEARCH_COMBINED_SQL = """
SELECT year(date) AS year, month(date) AS month, day(date) AS day, count(*) AS count
FROM tweet_store WHERE regexp_matches(text, 'good', 'i') AND regexp_matches("user", 'a', 'i')
  AND date <= TIMESTAMP '2011-04-15 12:00:00'
GROUP BY ALL ORDER BY year, month, day
"""


def filter_text(spark: SparkSession, tables_dir: str, pattern=DEFAULT_TEXT_PATTERN) -> DataFrame:
    """Stored tweets whose text matches a pattern."""
    return search.filter_text(_store(spark, tables_dir), pattern)


FILTER_TEXT_SQL = f"SELECT {STORE_COLUMNS} FROM tweet_store WHERE regexp_matches(text, 'that|with', 'i')"


def filter_user(spark: SparkSession, tables_dir: str, pattern=DEFAULT_USER_PATTERN) -> DataFrame:
    """Stored tweets whose user name matches a pattern."""
    return search.filter_user(_store(spark, tables_dir), pattern)


FILTER_USER_SQL = f"SELECT {STORE_COLUMNS} FROM tweet_store WHERE regexp_matches(\"user\", '^marla_k$', 'i')"


def filter_retweets(spark: SparkSession, tables_dir: str, n=DEFAULT_RETWEETS) -> DataFrame:
    """Stored tweets with exactly ``n`` retweets."""
    return search.filter_retweets(_store(spark, tables_dir), n)


FILTER_RETWEETS_SQL = f"SELECT {STORE_COLUMNS} FROM tweet_store WHERE retweets = 3"


def filter_date_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end="2011-04-07") -> DataFrame:
    """Stored tweets dated within an inclusive range."""
    return search.filter_date_range(_store(spark, tables_dir), start, end)


FILTER_DATE_RANGE_SQL = f"""SELECT {STORE_COLUMNS} FROM tweet_store
WHERE date BETWEEN TIMESTAMP '2011-04-01 00:00:00' AND TIMESTAMP '2011-04-07 00:00:00'"""


def count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored tweets per UTC day, in time order, null dates first."""
    return search.count_by_day(_store(spark, tables_dir))


COUNT_BY_DAY_SQL = """
SELECT year(date) AS year, month(date) AS month, day(date) AS day, count(*) AS count
FROM tweet_store GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST
"""


def count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tweets per exact user name, null users as one group."""
    return leaderboard.count_by_user(_store(spark, tables_dir))


COUNT_BY_USER_SQL = 'SELECT "user", count(*) AS count FROM tweet_store GROUP BY "user"'


def trend_page(spark: SparkSession, tables_dir: str, by="retweets", query=DEFAULT_RETWEETS,
               start=None, end=None) -> DataFrame:
    """A search's daily counts as labelled line-chart rows."""
    return search.trend_page(search.search_trend(_store(spark, tables_dir), by, query, start, end))


TREND_PAGE_SQL = """
SELECT year(date) AS year, month(date) AS month, day(date) AS day,
       CASE WHEN year(date) IS NOT NULL THEN concat_ws('/', year(date), month(date), day(date)) END AS label,
       count(*) AS count
FROM tweet_store WHERE retweets = 3
GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST
"""


def trend_reply(spark: SparkSession, tables_dir: str, by="user", query="^(tovi|marla)", start=None,
                end=None) -> DataFrame:
    """A search's daily counts as the single JSON reply of the web server."""
    return search.trend_reply(search.search_trend(_store(spark, tables_dir), by, query, start, end))


def store_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored tweets by date, id and storage key (nulls last)."""
    store = _store(spark, tables_dir)
    return store.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("id"), F.asc("_id")).limit(n)


STORE_PREVIEW_SQL = f"""SELECT {STORE_COLUMNS} FROM tweet_store
ORDER BY date NULLS LAST, id NULLS LAST, _id LIMIT 20"""


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with copies and distinct versions."""
    return quality.duplicate_ids(_store(spark, tables_dir))


DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (date, "user", text, retweets)) AS variants
FROM tweet_store WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def store_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per tweet column of the store."""
    return quality.quality_report(_store(spark, tables_dir))


STORE_QUALITY_REPORT_SQL = """
SELECT 'id' AS "column", count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM tweet_store
UNION ALL SELECT 'date', count(*), count(*) FILTER (WHERE date IS NULL) FROM tweet_store
UNION ALL SELECT 'user', count(*), count(*) FILTER (WHERE "user" IS NULL) FROM tweet_store
UNION ALL SELECT 'text', count(*), count(*) FILTER (WHERE text IS NULL) FROM tweet_store
UNION ALL SELECT 'retweets', count(*), count(*) FILTER (WHERE retweets IS NULL) FROM tweet_store
UNION ALL SELECT 'all_null', count(*), count(*) FILTER (WHERE id IS NULL AND date IS NULL AND "user" IS NULL
    AND text IS NULL AND retweets IS NULL) FROM tweet_store
"""


def case_variant_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names that differ only in letter case."""
    return quality.case_variant_users(_store(spark, tables_dir))


CASE_VARIANT_USERS_SQL = """
SELECT lower("user") AS folded, count(DISTINCT "user") AS variants, count(*) AS tweets,
       list_sort(list(DISTINCT "user")) AS spellings
FROM tweet_store WHERE "user" IS NOT NULL
GROUP BY lower("user") HAVING count(DISTINCT "user") >= 2
"""


def backfill_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with missing retweet counts supplied from the id."""
    return quality.backfill_retweets(_store(spark, tables_dir))


BACKFILL_RETWEETS_SQL = """
SELECT _id, id, date, "user", text,
       COALESCE(retweets, CASE WHEN id IS NOT NULL THEN
           CAST((('0x' || substr(md5('retweets-v1:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT) % 10 AS INTEGER) END)
           AS retweets,
       (retweets IS NULL AND id IS NOT NULL) AS filled
FROM tweet_store
"""


def distinct_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and rows per UTC day."""
    return activity.distinct_users_by_day(_store(spark, tables_dir))


DISTINCT_USERS_BY_DAY_SQL = """
SELECT CAST(date AS DATE) AS day, count(DISTINCT "user") AS users, count(*) AS tweets
FROM tweet_store WHERE date IS NOT NULL GROUP BY ALL
"""


def approx_distinct_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users and exact rows per UTC day."""
    return activity.approx_distinct_users_by_day(_store(spark, tables_dir))


def user_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per user and UTC day."""
    return activity.user_daily_counts(_store(spark, tables_dir))


USER_DAILY_COUNTS_SQL = 'SELECT "user", CAST(date AS DATE) AS day, count(*) AS count FROM tweet_store GROUP BY ALL'


def retweet_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per UTC day and retweet value."""
    return activity.retweet_histogram(_store(spark, tables_dir))


RETWEET_HISTOGRAM_SQL = "SELECT CAST(date AS DATE) AS day, retweets, count(*) AS count FROM tweet_store GROUP BY ALL"


def top_users_by_day(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each UTC day's top ``k`` users."""
    return activity.top_users_by_day(_store(spark, tables_dir), k)


TOP_USERS_BY_DAY_SQL = """
SELECT day, rank, "user", count FROM (
  SELECT day, "user", count, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, "user" ASC NULLS LAST) AS INT) AS rank
  FROM (SELECT CAST(date AS DATE) AS day, "user", count(*) AS count FROM tweet_store
        WHERE date IS NOT NULL GROUP BY ALL)
) WHERE rank <= 20
"""


def leaderboard_history(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The all-time top ``k`` users as they stood at the end of each UTC day."""
    tweets, run = _store(spark, tables_dir), new_run_dir(spark, "leaderboard_history")
    tables = (f"{run}/step-{n}" for n in count())
    return standings.leaderboard_history(tweets, lambda df: staged(df, next(tables)), k)


LEADERBOARD_HISTORY_SQL = """
WITH daily AS (SELECT CAST(date AS DATE) AS day, "user", count(*) AS n FROM tweet_store WHERE date IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT day FROM daily)
SELECT days.day, CAST(row_number() OVER (PARTITION BY days.day ORDER BY sum(n) DESC, "user" ASC NULLS LAST) AS INT) AS rank,
       "user", CAST(sum(n) AS BIGINT) AS count
FROM days JOIN daily ON daily.day <= days.day GROUP BY days.day, "user" QUALIFY rank <= 20
"""


def top_users_in_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                       k: int = 20) -> DataFrame:
    """The top ``k`` users among tweets dated within an inclusive range."""
    return activity.top_users_in_range(_store(spark, tables_dir), start, end, k)


TOP_USERS_IN_RANGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, "user" ASC NULLS LAST) AS INT) AS rank, "user", count
FROM (SELECT "user", count(*) AS count FROM tweet_store
      WHERE date BETWEEN TIMESTAMP '2011-04-01 00:00:00' AND TIMESTAMP '2011-04-15 12:00:00' GROUP BY ALL)
ORDER BY count DESC, "user" ASC NULLS LAST LIMIT 20
"""


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store without exact copies (not written; see the ingest jobs for the rewrite)."""
    return quality.dedup_store(_store(spark, tables_dir))


DEDUP_STORE_SQL = f"""SELECT min(_id) AS _id, id, date, "user", text, retweets FROM tweet_store
GROUP BY id, date, "user", text, retweets"""


def user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of tweets per user."""
    return activity.user_activity_quantiles(_store(spark, tables_dir))


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each day's terms that stand out most from the week before."""
    return trending.trending_terms(_store(spark, tables_dir), k)


# Lower-casing a dotted capital I leaves its dot as a mark of its own; DuckDB's lower() would drop it.
TRENDING_TERMS_SQL = r"""
WITH posts AS (
  SELECT day, term, count(*) AS posts
  FROM (SELECT CAST(date AS DATE) AS day, unnest(list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'), lambda t: lower(replace(t, 'İ', 'i̇'))))) AS term
        FROM tweet_store WHERE date IS NOT NULL AND text IS NOT NULL) GROUP BY ALL),
usual AS (
  SELECT *, coalesce(sum(posts) OVER (PARTITION BY term ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7 AS usual
  FROM posts),
scored AS (SELECT *, (posts - usual) / sqrt(usual + 1) AS score FROM usual)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, posts DESC, term) AS INT) AS rank, term, posts, usual, score
FROM scored WHERE day >= (SELECT CAST(min(date) AS DATE) + 7 FROM tweet_store WHERE text IS NOT NULL)
QUALIFY rank <= 20
"""


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every account, by who mentions it."""
    tweets = _store(spark, tables_dir)
    return mentions.mention_influence(tweets, lambda df: staged(df, new_run_dir(spark, "mention_influence")))
