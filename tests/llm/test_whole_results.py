"""Whole results on random texts against plain Python versions; all texts and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from chirpflow.llm import jobs

PARTS = ["a.b@c.de", "x@y", "@", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234567", "+1 2", "+", "٣",
         "5500005555555559", "1", "22", ".", "é", "😀", "word", "Word", "WORD", "\t", "\n", "\x0b", "\xa0", "-", "(", ")", "%", "ñ@a.b", "0" * 20]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def made_up_texts() -> dict:
    rng = random.Random(11)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(40))) for _ in range(250)]
    base = " ".join(f"w{rng.randrange(900)}" for _ in range(300))
    near = [base.replace(f"w{n} ", "v ", 1) for n in range(60)]
    texts += [None, "", " \n", base, base + " ", base.replace(" ", "\t"), *near, *texts[:20]]
    rng.shuffle(texts)
    return dict(enumerate(texts, 100))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_equals_plain_expressions(spark, tables, texts):
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, tables).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(PATTERNS.items())
                 for m in re.finditer(p, text or "") if valid(kind, m.group())]
        assert got[key].base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest(), text
        assert [got[key][f"n_{kind}"] for kind in PATTERNS] == [sum(n == i for _, n, _ in spans) for i in range(4)]


def fingerprint(text: str) -> int:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, tables, texts):
    prints = {key: fingerprint(text or "") for key, text in texts.items()}
    low = {key: key for key in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    assert len(set(low.values())) < len(set(prints.values()))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_groups(spark, tables).collect()}
    assert got == {key: (f"{prints[key]:016x}", low[key]) for key in prints}


def test_exact_duplicates_equal_brute_force(spark, tables, texts):
    plain = {key: re.sub("[ \t-\r]", "", text or "") for key, text in texts.items()}
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[plain[key]].append((-len(text or ""), key))
    wanted = {key: (min(groups[p])[1], len(groups[p]), min(groups[p])[1] == key, hashlib.sha256(p.encode()).hexdigest()) for key, p in plain.items()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_duplicate_groups(spark, tables).collect()}
    assert got == wanted


def test_documents_come_without_their_repeated_passages(spark, tmp_path):
    passage = " ".join(f"passage{n}" for n in range(60))
    # é and è start with the same byte, which is cut with the passage before it.
    texts = {1: f"one {passage}é end", 2: f"two {passage}è", 3: "ñ alone 😀\n", 4: None, 5: passage[:399]}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    left = {1: b"one\xa9 end", 2: b"two\xa8", 3: texts[3].encode(), 4: b"", 5: texts[5].encode()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, r.text) for r in jobs.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {key: (size := len((texts[key] or "").encode()), size - len(kept), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace"))
                   for key, kept in left.items()}


def test_shards_hold_every_text_in_even_parts(spark, tables, texts):
    out = jobs.balanced_shards(spark, tables).collect()
    assert sorted(r.doc_id for r in out) == sorted(texts)
    sizes = defaultdict(int)
    for r in out:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        sizes[r.shard] += r["size"]
    assert sizes.keys() == set(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in out)
