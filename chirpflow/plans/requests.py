"""Jobs over the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import backlog, delivery, search_log
from chirpflow.operators import requests as req
from chirpflow.session import configure_session, new_run_dir
from chirpflow.sources.store import staged, write_table
from chirpflow.sources.tables import read_search_requests, read_store, read_store_writes, spread
from chirpflow.streaming.batches import read_batches, write_batch


def search_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request checked: typed arguments, or the reason it is refused.

    Refused requests are also written to a quarantine table.
    """
    configure_session(spark)
    run = new_run_dir(spark, "search_request_validation")
    requests = read_search_requests(spark, tables_dir)
    write_table(req.validate_requests(requests, keep=["received_at", "client", "body"]), f"{run}/checked")
    checked = spark.read.parquet(f"{run}/checked")
    write_table(checked.where("NOT valid").select("request_id", "received_at", "client", "body", "reason"),
                f"{run}/quarantine")
    return checked.select("request_id", "valid", "reason", "by", "query", "start", "end")


def popular_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches asked for most, with distinct clients and first/last time."""
    configure_session(spark)
    return req.popular_searches(read_search_requests(spark, tables_dir))


def search_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid logged request answered with its daily match counts.

    The valid requests are written once to a narrow table, so the JSON
    parse and pattern check of each body run once although every block of
    patterns reads them.  The counts are written per search; they are joined
    to the requests when the result is read.
    """
    configure_session(spark)
    run = new_run_dir(spark, "search_log_replay")
    validated = req.validate_each_body_once(read_search_requests(spark, tables_dir), keep=[])
    keyed = staged(req.keyed_requests(validated), f"{run}/valid")
    for block, (_, answers) in enumerate(req.answer_blocks(keyed, read_store(spark, tables_dir))):
        write_batch(answers, f"{run}/answers", block)
    answers = read_batches(spark, f"{run}/answers", req.SEARCH_ANSWER)
    return keyed.select("request_id", "search_key").join(answers, "search_key").select(*req.ANSWER_COLUMNS)


def search_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Viewing sessions of open search pages, from their repeated polls."""
    configure_session(spark)
    return search_log.search_sessions(read_search_requests(spark, tables_dir), gap_seconds)


SEARCH_SESSIONS_SQL = """
SELECT client, body, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS polls
FROM (SELECT *, sum(CASE WHEN pause <= INTERVAL 10 SECOND THEN 0 ELSE 1 END) OVER w AS session
      FROM (SELECT *, received_at - lag(received_at) OVER w AS pause FROM search_requests
            WINDOW w AS (PARTITION BY client, body ORDER BY received_at, request_id))
      WINDOW w AS (PARTITION BY client, body ORDER BY received_at, request_id))
GROUP BY client, body, session
"""


def search_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest tweet that valid search requests could see, per search kind."""
    configure_session(spark)
    valid = req.validate_requests(read_search_requests(spark, tables_dir), keep=["received_at"]).where("valid")
    return search_log.search_latency(valid.select(F.col("by").alias("kind"), "received_at"), read_store_writes(spark, tables_dir))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of topic messages that were never stored or were stored more than once."""
    configure_session(spark)
    return delivery.delivery_problems(read_store_writes(spark, tables_dir))


DELIVERY_AUDIT_SQL = """
WITH written AS (SELECT partition, "offset" AS o, count(*) AS n FROM store_writes GROUP BY ALL),
every AS (SELECT partition, unnest(range(min(o), max(o) + 1)) AS o FROM written GROUP BY partition),
bad AS (SELECT partition, o, coalesce(n, 0) AS n, CASE WHEN n IS NULL THEN 'missed' ELSE 'repeated' END AS problem
        FROM every LEFT JOIN written USING (partition, o) WHERE n IS NULL OR n > 1)
SELECT partition, min(o) AS first_offset, max(o) AS last_offset, problem, count(*) AS messages,
       CAST(sum(greatest(n - 1, 0)) AS BIGINT) AS extra_writes
FROM (SELECT *, o - row_number() OVER (PARTITION BY partition, problem ORDER BY o) AS run FROM bad)
GROUP BY partition, problem, run
"""


def ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that arrived, were stored and waited, per partition and hour."""
    configure_session(spark)
    return backlog.ingest_backlog(read_store_writes(spark, tables_dir))


INGEST_BACKLOG_SQL = """
WITH messages AS (SELECT partition, min(arrived_at) AS a, min(stored_at) AS s FROM store_writes GROUP BY partition, "offset"),
steps AS (SELECT partition, a AS t, 1 AS arrived, 0 AS stored, CAST(s > a AS INT) AS change FROM messages
          UNION ALL SELECT partition, s, 0, 1, -CAST(s > a AS INT) FROM messages),
instants AS (SELECT partition, t, sum(arrived) AS arrived, sum(stored) AS stored, sum(change) AS change FROM steps GROUP BY ALL),
waiting AS (SELECT *, date_trunc('hour', t) AS hour, sum(change) OVER (PARTITION BY partition ORDER BY t) AS n FROM instants)
SELECT partition, hour, CAST(sum(arrived) AS BIGINT) AS arrived, CAST(sum(stored) AS BIGINT) AS stored,
       CAST(greatest(max(n), CASE WHEN min(t) > hour THEN arg_min(n - change, t) ELSE 0 END) AS BIGINT) AS peak
FROM waiting GROUP BY partition, hour
"""
