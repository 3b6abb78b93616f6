"""Archive records: CSV fields, date reading and reject reasons."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.dates import parse_archive_date
from chirpflow.operators import archive
from chirpflow.plans import ingest
from chirpflow.sources.tables import read_archive_records

# Made-up archive rows covering quoting, short rows, other zones, impossible
# dates and bad ids.
RECORDS = [
    '"0","1","Tue Apr 07 23:30:00 PDT 2009","q","ann","a, ""b"" c\\"',
    '"0","2","Tue Apr 07 23:30:00 PDT 2009","q","bob",""',
    '"0","3","Tue Apr 07 23:30:00 PDT 2009","q","cy","kept","extra"',
    '"0","4","fri APR 7 3:4:5 pdt 2009","q","di","loose date, wrong weekday"',
    '"0","5","Tue Apr 07 23:30:00 PDT 2009","q","ed","two\nlines"',
    '"0","6","Tue Apr 07 23:30:00 PDT 2009","q","fy"',
    '"0","7","Tue Apr 07 23:30:00 PST 2009","q","gu","other zone"',
    '"0","8","Mon Feb 30 10:00:00 PDT 2009","q","hu","no such day"',
    '"0","x9","Tue Apr 07 23:30:00 PDT 2009","q","io","bad id"',
    '"0","10"',
    "",
    '0, 11 ,Tue  Apr 07\t23:30:00 PDT 2009,q,jo,unquoted',
]


@pytest.fixture()
def records(spark):
    data = [("f.csv", i + 1, r) for i, r in enumerate(RECORDS)]
    return spark.createDataFrame(data, "source_file string, record_no bigint, record string")


def test_fields_follow_python_csv(records):
    parsed = archive.parse_fields(records).orderBy("record_no").collect()
    for row, raw in zip(parsed, RECORDS):
        expected = next(csv.reader(io.StringIO(raw)), [])
        assert row.n_fields == len(expected)
        got = [row.c0, row.id, row.date, row.c3, row.user, row.text]
        assert got == (expected + [None] * 6)[:6]


def test_reject_reasons_and_accepted_rows(records):
    validated = archive.validate_records(archive.parse_fields(records))
    reasons = {r.record_no: r.reason for r in validated.collect()}
    assert reasons == {
        1: None, 2: None, 3: None, 4: None, 5: None, 6: "short_row", 7: "bad_date", 8: "bad_date",
        9: "bad_id", 10: "short_row", 11: "short_row", 12: None,
    }
    accepted = {r.id: r for r in archive.shape_tweets(validated).collect()}
    assert sorted(accepted) == [1, 2, 3, 4, 5, 11]
    assert accepted[2].text == ""
    assert accepted[4].date == dt.datetime(2009, 4, 7, 3, 4, 5)
    assert accepted[5].text == "two\nlines"
    assert accepted[11].user == "jo"
    assert accepted[1].event_day == dt.date(2009, 4, 7)
    assert all(0 <= r.retweets <= 9 for r in accepted.values())


def _python_date(raw):
    if raw is None:
        return None
    text = " ".join(raw.split())
    if raw != raw.strip():
        return None
    try:
        return dt.datetime.strptime(text, "%a %b %d %H:%M:%S PDT %Y")
    except ValueError:
        return None


def test_dates_agree_with_strptime(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        parsed = archive.parse_fields(read_archive_records(spark, folder)).where("n_fields >= 3")
        got = parsed.select("date", parse_archive_date(F.col("date")).alias("ts")).collect()
        mismatches = [(r.date, r.ts) for r in got if _python_date(r.date) != r.ts]
        assert mismatches == []


def test_fields_agree_with_python_csv_on_tables(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        parsed = archive.parse_fields(read_archive_records(spark, folder)).collect()
        for row in parsed:
            expected = next(csv.reader(io.StringIO(row.record)), [])
            assert row.n_fields == len(expected), row.record
            assert [row.c0, row.id, row.date, row.c3, row.user, row.text] == (expected + [None] * 6)[:6]


def test_accepted_plus_rejected_equals_records(spark, odd_dir):
    records = read_archive_records(spark, odd_dir).count()
    accepted = ingest.archive_ingest(spark, odd_dir).count()
    rejected = ingest.archive_rejects(spark, odd_dir).count()
    assert accepted + rejected == records


def test_ingest_store_is_day_partitioned_and_prunes(spark, sf001):
    stored = ingest.archive_ingest(spark, sf001)
    plan = stored.where(F.col("event_day") == dt.date(2011, 4, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan
    assert stored.where(F.col("event_day").isNull()).count() == 0


def test_synthetic_retweets_depend_only_on_id(spark, sf001):
    a = ingest.accepted_archive_tweets(spark, sf001).select("id", "retweets")
    b = a.repartition(7).select("id", F.col("retweets").alias("again"))
    assert a.join(b, "id").where("retweets != again").count() == 0
    spread = {r.retweets for r in a.collect()}
    assert spread == set(range(10))


def test_random_records_split_like_python_csv(spark):
    import random

    rng = random.Random(7)
    pieces = ['"', ",", "a", "b", " ", "\n", '""', "é", "\t"]
    records = sorted({"".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(3000)})
    df = spark.createDataFrame([("f", i, r) for i, r in enumerate(records)], "source_file string, record_no bigint, record string")
    got = {r.record_no: r for r in archive.parse_fields(df).collect()}
    compared = 0
    for i, record in enumerate(records):
        rows = list(csv.reader(io.StringIO(record, newline="")))
        # A record never ends in an unquoted line end: the readers cut records there.
        if len(rows) > 1 or record.endswith("\n"):
            continue
        expected = rows[0] if rows else []
        row = got[i]
        assert row.n_fields == len(expected), record
        assert [row.c0, row.id, row.date, row.c3, row.user, row.text] == (expected + [None] * 6)[:6], record
        compared += 1
    assert compared > 1000
