"""chirpflow: Spark-native analytics for short posts (tweets).

The library loads tweet archives and JSON message streams into a
day-partitioned store, keeps a live leaderboard of the most active users,
and answers daily search trends over the stored posts.  Every job is
expressed with the DataFrame API so that Catalyst plans it and Spark
executors run it; the same transforms serve batch jobs and Structured
Streaming queries.
"""

from chirpflow.session import configure_session, work_root

__all__ = ["configure_session", "work_root"]
