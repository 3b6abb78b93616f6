"""Importance resampling against a plain version; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from chirpflow.llm import importance

TEXTS = [None, "", "!!! --", "One two THREE one", "déjà vu, déjà vu", "x", "one", "two three", *[f"word{i} " * i + "one two three" for i in range(17, 60)]]
TARGET = ["one two three", None, "déjà two", ""]


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % importance.BUCKETS for r in runs]


def drawn(texts, percent):
    raw, target = (Counter(b for t in side for b in features(t)[1]) for side in (texts, TARGET))
    s_all, t_all = sum(raw.values()), sum(target.values())
    rows, pool = {}, []
    for i, text in enumerate(texts):
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000) / ((raw[b] + 1) * (t_all + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[i] = [i, n_words, len(found), weight, score, None]
        if n_words >= 20:
            pool.append((-score, i))
    for place, (_, i) in enumerate(sorted(pool)[:percent * len(pool) // 100], 1):
        rows[i][-1] = place
    return [tuple(r) for r in rows.values()]


@pytest.mark.parametrize("words_at_once", [1, 3, 1 << 18])
def test_draw_equals_the_plain_version(spark, monkeypatch, words_at_once):
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, weight string, n double").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", words_at_once)
    got = importance.resample(importance.importance_weights(docs, target), percent=25).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == drawn(TEXTS, 25)


def test_longer_runs_stay_within_a_text(monkeypatch):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 2)
    found = [(n, int(d), int(b)) for n, docs, buckets in importance.feature_buckets([b"a b c d e", b"", b"f g"], 3) for d, b in zip(docs, buckets)]
    wanted = [(n, d, crc32(" ".join(w[i:i + n]).encode()) % importance.BUCKETS)
              for d, w in ((0, "a b c d e".split()), (2, ["f", "g"])) for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    assert sorted(found) == sorted(wanted)


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([("one two",)], "text string")
    docs = spark.createDataFrame([(1, "one " * 30)] * 8 + [(None, "two " * 30)] * 8, "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(importance.importance_weights(docs, target), 50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 9))
    assert importance.resample(importance.importance_weights(docs.where("false"), target), 50).collect() == []
    assert importance.importance_weights(docs, target.where("false")).count() == 16
