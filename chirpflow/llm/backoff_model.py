"""Language-model scores of texts from smoothed n-grams, as a weighted backoff automaton.

Every n-gram seen in training is a state.  From the state of the last words
an arc leads over each word seen after them; where there is none, a failure
arc leads to the state without the first word, at a price.  One pass over a
text carries the state from word to word and adds up log probabilities.

The counts grow with the corpus, so no task holds them all.  Texts are dealt
into batches; each batch sends the keys and training counts of its own
n-grams to the tasks that own a range of keys, and gets their totals over
all batches back.  That is all it needs to build the part of the automaton
that its texts can reach.

n-grams are known by 64-bit keys, as is usual for such models; among ten
billion of them about three share a key with another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count
from math import log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import ROWS_PER_BATCH, text_bytes

# Stands for the end of a text, and for what precedes its first word; no word is empty.
END = b""
# How many observations the shorter context is worth when it smooths a longer one.
STRENGTH = 200.0
# Tokens per batch of texts, and n-gram counts per range of keys.
BATCH_TOKENS = 1 << 19
RANGE_KEYS = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(text: bytes) -> list[bytes]:
    """The words of a text with ASCII letters in lower case, then its end."""
    return [*text.lower().split(), END]


class Ngrams:
    """The different n-grams of some texts, shortest first, and how they hang together.

    ``codes`` are the texts' words as numbers, each text led by an end.  For
    every n-gram, ``last`` is its last word, ``prefix`` and ``suffix`` are the
    n-grams without its last and first word (-1 for none), and ``at`` lists
    the places it ends at.
    """

    def __init__(self, texts: Iterable[bytes], order: int):
        number: dict[bytes, int] = defaultdict(count().__next__)
        self.end = number[END]
        words = [[END, *tokens(t)] for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        self.codes = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.starts = np.cumsum(sizes) - sizes
        self.n_words = len(number)
        word_keys = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
        place = np.arange(len(self.codes)) - np.repeat(self.starts, sizes)
        # One number per place: the n-gram of the present length that ends there.
        ending = self.codes
        self.last = np.arange(self.n_words)
        self.prefix = self.suffix = np.full(self.n_words, -1)
        self.keys = word_keys
        self.at = [(np.flatnonzero(place > 0), ending[place > 0])]
        self.first_of_length = [0, self.n_words]
        for n in range(2, order + 1):
            where = np.flatnonzero(place >= n - 1)
            pair = ending[where - 1] * self.n_words + self.codes[where]
            _, sample, which = np.unique(pair, return_index=True, return_inverse=True)
            spot = where[sample]
            prefix, last = ending[spot - 1], self.codes[spot]
            key = self.keys[prefix]
            self.keys = np.append(self.keys, ((key ^ key >> np.uint64(29)) * _MIX + word_keys[last]) * _MIX)
            self.prefix, self.suffix, self.last = np.append(self.prefix, prefix), np.append(self.suffix, ending[spot]), np.append(self.last, last)
            ending = np.full(len(self.codes), -1)
            ending[where] = which + self.first_of_length[-1]
            self.at.append((where, ending[where]))
            self.first_of_length.append(len(self.keys))

    def counts(self, weigh: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts marked in ``weigh``."""
        total = np.zeros(len(self.keys), np.int64)
        for places, grams in self.at:
            total += np.bincount(grams[weigh[self.text[places]]], minlength=len(total))
        return total


class Automaton:
    """States, arcs and failure arcs for the n-grams of some texts, given their training counts.

    A word's own probability is its count plus one over all tokens plus all
    words plus one.  After a context seen ``c`` times it is the n-gram's
    count plus ``strength`` times the shorter context's probability, over
    ``c`` plus ``strength``.  Probabilities after a context sum to one, with
    one share for all unseen words together.
    """

    def __init__(self, grams: Ngrams, seen: np.ndarray, train_tokens: int, train_words: int, strength: float = STRENGTH):
        self.width = grams.n_words
        chance = np.zeros(len(seen))
        chance[:self.width] = (seen[:self.width] + 1) / (train_tokens + train_words + 1)
        for low, high in zip(grams.first_of_length[1:], grams.first_of_length[2:]):
            now = slice(low, high)
            chance[now] = (seen[now] + strength * chance[grams.suffix[now]]) / (seen[grams.prefix[now]] + strength)
        self.unigram = np.log10(chance[:self.width])
        self.gain = np.log10(chance).tolist()
        # State 0 knows nothing; n-gram g is state g + 1, and longest or unseen ones pass on to a shorter one.
        longest = grams.first_of_length[-2] if len(grams.first_of_length) > 2 else 0
        state = np.where((seen > 0) & (np.arange(len(seen)) < longest), np.arange(len(seen)) + 1, 0)
        for low, high in zip(grams.first_of_length[1:], grams.first_of_length[2:]):
            state[low:high] = np.where(state[low:high] > 0, state[low:high], state[grams.suffix[low:high]])
        self.reach = state.tolist()
        self.fail = [0, *np.where(grams.suffix >= 0, state[grams.suffix], 0).tolist()]
        self.price = [0.0, *np.log10(strength / (seen + strength)).tolist()]
        known = np.flatnonzero((seen > 0) | (np.arange(len(seen)) < self.width))
        self.arcs = dict(zip(((grams.prefix[known] + 1) * self.width + grams.last[known]).tolist(), known.tolist()))
        self.start = self.reach[grams.end]

    def score(self, codes: list[int]) -> float:
        """Log probability of a text's words and its end, from left to right."""
        arcs, width, fail, price, gain, reach = self.arcs, self.width, self.fail, self.price, self.gain, self.reach
        state, total = self.start, 0.0
        for word in codes:
            while (arc := arcs.get(state * width + word)) is None:
                total += price[state]
                state = fail[state]
            total += gain[arc]
            state = reach[arc]
        return total


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range of keys that each key lies in; ranges rise with the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with bytes of equal weight side by side: small ones then compress well when exchanged."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def word_counts(docs: DataFrame) -> DataFrame:
    """Training and overall counts per word, from rows of (body, held_out); words are 64-bit keys."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                grams = Ngrams(part.column(0).to_pylist(), 1)
                held_out = np.array(part.column(1).to_pylist(), bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams.keys.view(np.int64)), pa.array(grams.counts(~held_out)), pa.array(grams.counts(held_out | True)),
                ], names=["word", "trained", "n"])

    counted = docs.mapInArrow(count_words, "word long, trained long, n long")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n"))


def score_texts(docs: DataFrame, held_out: Column, order: int = 2, strength: float = STRENGTH,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words) and
    ``score`` (by n-grams up to ``order`` words).  A null text is empty and
    has only its end; a null ``held_out`` means held out.  Without training
    texts every token is unseen and all scores are 0.  Other columns are not
    read, repeated rows count each, and an empty table gives no rows.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_bytes(text_col).alias("body"))
    size = word_counts(source.select("body", "held_out")).agg(
        F.sum("n").alias("tokens"), F.sum("trained").alias("train_tokens"), F.count_if(F.col("trained") > 0).alias("train_words")).first()
    train_tokens, train_words = size.train_tokens or 0, size.train_words
    n_batches = -(-(size.tokens or 1) // BATCH_TOKENS)
    n_ranges = -(-order * (size.tokens or 1) // RANGE_KEYS)
    dealt = source.withColumn("batch", F.pmod(F.xxhash64("doc_id", "body"), F.lit(n_batches))).repartition("batch")

    def ask(texts: pa.Table) -> pa.Table:
        grams = Ngrams(texts["body"].to_pylist(), order)
        counts = grams.counts(~np.array(texts["held_out"].to_pylist(), bool))
        by_key = np.argsort(grams.keys)
        keys, counts = grams.keys[by_key], counts[by_key]
        owner = _ranges(keys, n_ranges)
        owners, cuts = np.unique(owner, return_index=True)
        cuts = [*cuts.tolist(), len(keys)]
        return pa.table({
            "batch": pa.array([texts["batch"][0].as_py()] * len(owners), pa.int64()), "owner": pa.array(owners),
            "keys": [pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])],
            "counts": [pack(counts[a:b]) for a, b in zip(cuts, cuts[1:])],
        })

    def answer(asked: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(k).view(np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
        counts = np.concatenate([unpack(c) for c in asked["counts"].to_pylist()])
        different, which = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(which, weights=counts, minlength=len(different)).astype(np.int64)[which]
        cuts = np.cumsum([0, *map(len, parts)]).tolist()
        return pa.table({"batch": asked["batch"], "owner": asked["owner"], "totals": [pack(total[a:b]) for a, b in zip(cuts, cuts[1:])]})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Ngrams(texts["body"].to_pylist(), order)
        answers = answers.sort_by("owner")
        seen = np.empty(len(grams.keys), np.int64)
        seen[np.argsort(grams.keys)] = np.concatenate([unpack(t) for t in answers["totals"].to_pylist()])
        automaton = Automaton(grams, seen, train_tokens, train_words, strength)
        codes = grams.codes.tolist()
        starts, rows = grams.starts.tolist(), len(grams.starts)
        scores = [automaton.score(codes[a + 1:b]) for a, b in zip(starts, [*starts[1:], len(codes)])]
        places, words = grams.at[0]
        text = grams.text[places]
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.bincount(text, minlength=rows),
            "n_known": np.bincount(text[seen[words] > 0], minlength=rows), "train_tokens": np.full(rows, train_tokens, np.int64),
            "base_score": np.bincount(text, weights=automaton.unigram[words], minlength=rows), "score": scores,
        })

    asked = dealt.groupBy("batch").applyInArrow(ask, "batch long, owner long, keys binary, counts binary")
    answered = asked.groupBy("owner").applyInArrow(answer, "batch long, owner long, totals binary")
    return dealt.groupBy("batch").cogroup(answered.groupBy("batch")).applyInArrow(score, SCORE_SCHEMA)
