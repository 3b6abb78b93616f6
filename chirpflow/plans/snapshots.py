"""Jobs over the published leaderboard snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import leaderboard
from chirpflow.session import configure_session
from chirpflow.sources.tables import read_snapshots


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_snapshots(spark, tables_dir)


def unpack_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable snapshot expanded to one row per listed user."""
    return leaderboard.snapshot_rows(_snapshots(spark, tables_dir))


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest readable snapshot."""
    return leaderboard.current_snapshot(_snapshots(spark, tables_dir))


def leaderboard_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot as labelled pie-chart rows with shares."""
    return leaderboard.leaderboard_page(_snapshots(spark, tables_dir))


def leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots where the first-placed user changed."""
    return leaderboard.leader_changes(_snapshots(spark, tables_dir))
