"""The day-partitioned store layout and versioned rewrites."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from chirpflow.operators import leaderboard, search
from chirpflow.operators.quality import dedup_store
from chirpflow.plans import ingest
from chirpflow.sources import store as store_io
from chirpflow.sources.tables import read_store
from tests.helpers import rows


def test_layout_keeps_rows_and_counts(spark, odd_dir):
    original = read_store(spark, odd_dir)
    layout = ingest.store_day_layout(spark, odd_dir)
    assert layout.count() == original.count()
    assert rows(leaderboard.count_by_user(layout)) == rows(leaderboard.count_by_user(original))
    assert rows(search.count_by_day(layout)) == rows(search.count_by_day(original))
    nulls = layout.where("event_day IS NULL")
    assert nulls.count() == original.where("date IS NULL").count() > 0


def test_layout_files_store_microsecond_timestamps_and_a_null_day_folder(spark, odd_dir, scratch):
    store_io.append_store(read_store(spark, odd_dir), f"{scratch}/store")
    folders = {p.split("/")[-1] for p in glob.glob(f"{scratch}/store/event_day=*")}
    assert "event_day=__HIVE_DEFAULT_PARTITION__" in folders
    some_file = glob.glob(f"{scratch}/store/event_day=2011-*/*.parquet")[0]
    date_type = pq.ParquetFile(some_file).schema_arrow.field("date").type
    assert str(date_type).startswith("timestamp[us")


def test_new_versions_leave_the_old_one_readable(spark, odd_dir, scratch):
    root = f"{scratch}/tweets"
    with pytest.raises(FileNotFoundError):
        store_io.current_version(spark, root)
    store = read_store(spark, odd_dir)
    first = store_io.write_new_version(store, root)
    assert store_io.current_version(spark, root) == first
    second = store_io.write_new_version(dedup_store(store), root)
    assert store_io.committed_versions(spark, root) == [1, 2]
    assert store_io.current_version(spark, root) == second
    assert spark.read.parquet(first).count() == store.count()
    assert spark.read.parquet(second).count() < store.count()
