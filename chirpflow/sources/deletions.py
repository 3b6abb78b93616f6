"""Removing deleted tweets and erased accounts from the day-partitioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.schemas import STORED_TWEET
from chirpflow.sources.compaction import current_rows, read_files, replace_files
from chirpflow.sources.store import balanced_by_day, staged

NOTICE_COLUMNS = ["id", "user"]


def apply_deletions(spark: SparkSession, store: str, notices: DataFrame, work_dir: str, schema: StructType = STORED_TWEET) -> int:
    """Remove every stored row that a notice names; returns the number of files rewritten.

    A notice holds an ``id``, a ``user`` or both: rows with that id go, copies
    included, and so do rows of exactly that user.  A null names nothing.
    The notices are first written to ``work_dir``, a new folder, and may be
    as large as the store.

    Only files with a removed row are rewritten.  The new ones replace them
    in the store's catalog in one step, so readers
    (``chirpflow.sources.compaction.read_compacted_store``) see all of a run
    or nothing, and an interrupted run loses no row.  The old files are no
    longer read but still exist: ``compaction.replaced_files`` lists them,
    and the data is gone from the disk once the owner of the store deletes
    them.  No compaction may run at the same time.
    """
    named = staged(notices.select(*NOTICE_COLUMNS), f"{work_dir}/notices")
    stored = current_rows(spark, store, schema).select(*NOTICE_COLUMNS, "path", "merged")
    hit = [stored.join(named.select(c), c, "left_semi").select("path", "merged") for c in NOTICE_COLUMNS]
    # One entry per file, as in the file index that Spark keeps.
    files = hit[0].union(hit[1]).distinct().collect()
    if not files:
        return 0
    rest = read_files(spark, store, files, schema)
    for column in NOTICE_COLUMNS:
        rest = rest.join(named.where(F.col(column).isNotNull()).select(column), column, "left_anti")
    replace_files(spark, store, files, balanced_by_day(rest.select(*schema.names, F.lit(0).alias("piece"))))
    return len(files)
