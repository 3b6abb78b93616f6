"""Zip archives: member scan and ingest against Python's zipfile and csv modules."""

from __future__ import annotations

import csv
import io
import time
import zipfile

import pytest

from chirpflow.plans import ingest
from chirpflow.sources.archives import iter_lines, iter_records, scan_zip_members
from chirpflow.sources.tables import read_archive_zips


def _python_records(content: bytes, member: str):
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        if member not in z.namelist():
            return []
        text = z.read(member).decode("utf-8", errors="replace")
    return list(csv.reader(io.StringIO(text, newline="")))


def test_scan_matches_python(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        zips = read_archive_zips(spark, folder).collect()
        got = {(r.path, r.record_no): r for r in ingest.scan_zip_members(spark, folder).collect()}
        expected_count = 0
        for z in zips:
            for no, fields in enumerate(_python_records(z.content, "posts.csv"), 1):
                expected_count += 1
                row = got[(z.path, no)]
                assert row.n_fields == len(fields)
                assert [row.c0, row.id, row.date, row.c3, row.user, row.text] == (fields + [None] * 6)[:6]
        assert len(got) == expected_count


def test_other_members_and_missing_members(spark):
    # A made-up archive without the default member.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("README.txt", "not records\n")
        z.writestr("other.csv", '"a","b"\n')
    data = [("file:/made/up.zip", buf.getvalue())]
    df = spark.createDataFrame(data, "path string, content binary")
    assert scan_zip_members(df).count() == 0
    assert {r.record for r in scan_zip_members(df, "other.csv").collect()} == {'"a","b"'}
    cut = spark.createDataFrame([("file:/made/cut.zip", buf.getvalue()[:-30])], "path string, content binary")
    with pytest.raises(Exception, match="no complete zip archive"):
        scan_zip_members(cut, "other.csv").collect()


def test_record_splitting_rules():
    # Made-up member text: a quoted line end, a blank record, an unterminated quote, invalid UTF-8.
    text = b'"a","x\r\ny"\r\n"b","c"\n\n"d","unterminated\nlast'
    assert list(iter_records(iter_lines(io.BytesIO(text), read_bytes=3))) == [
        '"a","x\r\ny"', '"b","c"', "", '"d","unterminated\nlast'
    ]
    assert list(iter_records(iter_lines(io.BytesIO(b"a\nb\n")))) == ["a", "b"]
    assert list(iter_records(iter_lines(io.BytesIO(b"caf\xc3\xa9 \xe9\n")))) == ["café �"]


def test_zip_ingest_accepts_like_records(spark, sf001):
    stored = ingest.zip_archive_ingest(spark, sf001)
    assert stored.count() > 0
    assert stored.where("event_day IS NULL OR id IS NULL OR retweets NOT BETWEEN 0 AND 9").count() == 0


def test_csv_archive_folder_round_trip(spark, scratch):
    from chirpflow.operators.archive import parse_fields
    from chirpflow.sources.archives import read_csv_archives

    # Made-up records: quoting, an embedded newline, a blank record, a short record.
    records = ['"0","1","Tue Apr 07 23:30:00 PDT 2009","q","ann","a, ""b"""', "", '"4","2","x","q","bo","two\nlines"', '"0","3"']
    with open(f"{scratch}/part.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(records) + "\r\n")
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write("ignored\n")
    got = parse_fields(read_csv_archives(spark, scratch)).orderBy("record_no").collect()
    assert [r.record for r in got] == records
    assert [r.n_fields for r in got] == [6, 0, 6, 2]
    assert got[0].text == 'a, "b"' and got[2].text == "two\nlines"


def test_a_quote_that_never_closes_is_cut_in_linear_time():
    # Made-up records: the second one opens a quote that no later line closes.
    lines = ["a,b", '"c,d', *["e,f"] * 40_000]
    before = time.process_time()
    assert list(iter_records(lines)) == ["a,b", "\n".join(lines[1:])]
    assert time.process_time() - before < 3
