"""Language-model scores against a plain recursive definition; all texts are made up for the tests."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpflow.llm import backoff_model as lm

TEXTS = ["a b a b c", "A b c d", None, "", " \t\n", "a a a", "b c d é", "a b x y", "z", "É b", "a b a b c", "c " * 500]
HELD_OUT = {3, 7, 9}


def words(text):
    return [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").split(" ") if w.strip()] + ["<end>"]


def expected(order, strength):
    trained = [words(t) for i, t in enumerate(TEXTS) if i not in HELD_OUT]
    seen = Counter()
    for text in trained:
        led = ["<end>", *text]
        seen.update(tuple(led[p - n + 1:p + 1]) for n in range(1, order + 1) for p in range(max(n - 1, 1), len(led)))
    total, kinds = sum(map(len, trained)), len({w for t in trained for w in t})

    def chance(history, word):
        if not history:
            return (seen[word,] + 1) / (total + kinds + 1)
        return (seen[*history, word] + strength * chance(history[1:], word)) / (seen[history] + strength)

    for i, text in enumerate(TEXTS):
        led = ("<end>", *words(text))
        score = sum(log10(chance(led[max(p - order + 1, 0):p], led[p])) for p in range(1, len(led)))
        base = sum(log10(chance((), w)) for w in led[1:])
        yield i, i in HELD_OUT, len(led) - 1, sum(seen[w,] > 0 for w in led[1:]), total, base, score


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, batch string, score int")


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_the_recursive_definition(docs, order, monkeypatch):
    # Small batches and key ranges, so that counts of several batches meet.
    monkeypatch.setattr(lm, "BATCH_TOKENS", 100)
    monkeypatch.setattr(lm, "RANGE_KEYS", 150)
    got = sorted(tuple(r) for r in lm.score_texts(docs, F.col("doc_id").isin(*HELD_OUT), order, strength=3.0).collect())
    for row, wanted in zip(got, expected(order, 3.0), strict=True):
        assert row[:5] == wanted[:5] and row[5:] == pytest.approx(wanted[5:])


def test_probabilities_after_a_context_sum_to_one():
    texts = [b"a b c", b"a b d", b"b a", b"c q"]
    trained = np.array([True, True, True, False])
    every = [w + b" " + v for w in (b"a", b"b", b"c", b"d") for v in (b"a", b"b", b"c", b"d", b"q")]
    grams = lm.Ngrams([*texts, *every], 2)
    seen = grams.counts(np.append(trained, [False] * len(every)))
    automaton = lm.Automaton(grams, seen, 11, 5, 2.0)
    codes = [grams.codes[grams.starts[len(texts) + i] + 1:][:2].tolist() for i in range(5)]
    first = automaton.score(codes[0][:1])
    chances = [10 ** (automaton.score(c) - first) for c in codes] + [10 ** (automaton.score([codes[0][0], grams.end]) - first)]
    assert sum(chances) == pytest.approx(1)


def test_nothing_to_learn_from(docs):
    rows = lm.score_texts(docs, F.lit(True)).collect()
    assert len(rows) == len(TEXTS) and all((r.n_known, r.train_tokens, r.base_score, r.score) == (0, 0, 0, 0) for r in rows)
    assert lm.score_texts(docs.where("false"), F.lit(False)).collect() == []
