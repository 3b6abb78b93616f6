"""Structured Streaming jobs: ingest, live leaderboard, live trends and relays.

Every query keeps a checkpoint, so a restart resumes where the last one
stopped.  Results that must be replaced rather than appended are written
from ``foreachBatch`` into a folder keyed by the micro-batch id with
dynamic partition overwrite: a retried batch rewrites its own folder and
nothing else, so retries never double-count.
"""
