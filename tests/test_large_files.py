"""CSV files read in pieces and zip archives read as streams; all records are made up for the tests."""

from __future__ import annotations

import os
import random
import zipfile

import pytest

from chirpflow.sources.archives import _raw_lines, iter_records, scan_large_csv, scan_large_zips

PARTS = ['"a"', "b", '"c\nd"', '""', '"x""y"', 'st"ray', '"a, b"', "é ☃", '"\n\n\n"', '"', '"open', ""]


def made_up_csv(seed: int, lines: int) -> str:
    rng = random.Random(seed)
    text = "".join(",".join(rng.choices(PARTS, [9, 9, 3, 3, 3, 3, 3, 3, 1, .05, .05, 3], k=rng.randint(1, 5))) + rng.choice(["\n", "\r\n"]) for _ in range(lines))
    return text if seed % 2 else text.rstrip("\n")


def expected(text: str) -> list[tuple]:
    lines = text.split("\n")
    if lines[-1] == "":
        lines.pop()
    rows, at = [], 1
    for n, record in enumerate(iter_records(lines), 1):
        rows.append((n, at, record))
        at += record.count("\n") + 1
    return rows


@pytest.mark.parametrize("piece_bytes", [29, 700, 1 << 20])
def test_piece_size_changes_no_record(spark, scratch, piece_bytes):
    texts = {f"f{i}.csv": made_up_csv(i, n) for i, n in enumerate([0, 1, 5, 60, 200])}
    os.mkdir(f"{scratch}/in")
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    found: dict = {name: [] for name in texts}
    for r in scan_large_csv(spark, f"{scratch}/in", f"{scratch}/out", piece_bytes=piece_bytes).collect():
        found[os.path.basename(r.path)].append((r.record_no, r.first_line, r.record))
    assert {name: sorted(rows) for name, rows in found.items()} == {name: expected(text) for name, text in texts.items()}


def test_several_tasks_read_one_file(spark, scratch):
    with open(f"{scratch}/big.csv", "w") as f:
        f.write("a,b\n" * 50_000)
    assert _raw_lines(spark, scratch, "*.csv", 1 << 14).select("piece").distinct().count() >= 10


class Pipe:
    """A target that cannot seek, so that sizes follow the members' data."""

    def __init__(self, file):
        self.file = file

    def write(self, data):
        return self.file.write(data)

    def flush(self):
        self.file.flush()


def test_zip_members_are_streamed(spark, scratch):
    text = "".join(f'{i},"text {i * 7919 % 1000}\n more"\r\n' for i in range(60_000))
    for name, method, seekable in (("deflated", zipfile.ZIP_DEFLATED, True), ("stored", zipfile.ZIP_STORED, True), ("piped", zipfile.ZIP_DEFLATED, False)):
        with open(f"{scratch}/{name}.zip", "wb") as raw, zipfile.ZipFile(raw if seekable else Pipe(raw), "w", method) as archive:
            archive.writestr("README.txt", "about\n" * 9)
            archive.writestr("posts.csv", text)
    with zipfile.ZipFile(f"{scratch}/other.zip", "w") as archive:
        archive.writestr("else.csv", "x")
    rows = scan_large_zips(spark, scratch, f"{scratch}/out").collect()
    wanted = [(i + 1, f'{i},"text {i * 7919 % 1000}\n more"') for i in range(60_000)]
    for name in ("deflated", "stored", "piped"):
        assert sorted((r.record_no, r.record) for r in rows if r.path.endswith(f"{name}.zip")) == wanted
    assert len(rows) == 180_000
    with open(f"{scratch}/deflated.zip", "rb") as whole, open(f"{scratch}/broken.zip", "wb") as broken:
        broken.write(whole.read()[:5000])
    with pytest.raises(Exception, match="ends inside"):
        scan_large_zips(spark, scratch, f"{scratch}/out2")
