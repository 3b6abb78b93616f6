"""Toxicity by a support vector machine on a subsequence string kernel with Nyström landmarks.

The kernel of two words adds up their common subsequences of up to three
characters, each weighted down by the gaps it spans, so an insult with
characters inserted or left out stays close to its plain form.  Landmarks
are words that are typical of toxic training texts.  A text is described by
its closest match with every landmark; dividing by the root of the
landmarks' own kernel matrix (Nyström) makes a linear machine on these
features a kernel machine.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.tables import map_batches, written

DECAY = 0.8
LANDMARKS = 96
# A landmark's toxic texts exceed their expected number by more than this many standard deviations.
SIGNIFICANT = 4.0
# Beginnings of longer words can be landmarks too: compounds and endings vary more than stems.
STEMS = (5, 7)
# Labelled texts the machine is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
# Matches weaker than this count as none.
WEAKEST = 0.6
# So many letters of a landmark are told apart when the words worth comparing are chosen; further ones count as shared.
TOLD_APART = 12
LONGEST = 24
KEPT_WORDS = 300_000
# Small enough for the processor's cache.
PAIRS_AT_ONCE = 1024
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…–—¡¿"
# Marks inside a word are gaps: they match nothing.
GAP = "\x01"
_GAPS = str.maketrans(dict.fromkeys(MARKS, GAP))
# Single characters parted by blanks spell a word.
_SPELLED = re.compile(r"(?<!\S)\w(?:\s\w(?!\S)){2,}")


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Kernel of pairs of words, given as rows of character codes padded with zeros."""

    left, right = left.T[:, None], right.T[None]
    same = ((left == right) & (left > 1)).astype(np.float32) * np.float32(DECAY**2)
    ending, total = same, 0
    for length in (2, 3):
        # Extend every common subsequence by one later character in both words.
        for axis in (0, 1):
            ended, before = np.moveaxis(ending, axis, 0), np.zeros_like(same)
            sums = np.moveaxis(before, axis, 0)
            for i in range(1, len(sums)):
                sums[i] = sums[i - 1] * np.float32(DECAY) + ended[i - 1]
            ending = before
        ending = same * ending
        total = total + ending.sum(axis=(0, 1)) / np.float32(DECAY ** (2 * length))
    return total


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _letters(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(np.where(codes > 1, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0)), axis=1)


def _reachable(landmark: np.ndarray, own: float) -> tuple[list[int], np.ndarray]:
    """Letters of a landmark as bits, and for each set of them whether a word that shares no others can match.

    Only subsequences of shared letters count, so by the Cauchy-Schwarz inequality no match exceeds the root of
    the share that they have in the landmark's own kernel.
    """
    bits = list(dict.fromkeys(int(c) % 64 for c in landmark if c > 1))[:TOLD_APART]
    at = np.array([bits.index(c % 64) if c > 1 and c % 64 in bits else TOLD_APART for c in landmark.tolist()])
    shared = np.arange(1 << len(bits))[:, None] | 1 << TOLD_APART
    left = np.where(shared >> at & 1, landmark, 0 * landmark + (landmark > 0))
    return bits, np.sqrt(subsequence_kernel(left, left) / max(own, 1e-9)) >= WEAKEST - 1e-4


class Matcher:
    """Similarity of words with the landmarks; solved words are remembered."""

    def __init__(self, landmarks: tuple[str, ...]) -> None:
        self.codes = _codes(list(landmarks), max(map(len, landmarks), default=1))
        self.own = subsequence_kernel(self.codes, self.codes)
        found = [_reachable(c, own) for c, own in zip(self.codes, self.own)]
        # What each letter of a word adds to the place where a landmark's answer is looked up.
        self.adds = np.zeros((64, len(found)), np.float32)
        for j, (bits, _) in enumerate(found):
            self.adds[bits, j] = [1 << i for i in range(len(bits))]
        self.starts = np.cumsum([0, *(len(can) for _, can in found)])[:-1]
        self.can_match = np.concatenate([can for _, can in found] or [np.zeros(0, bool)])
        self.recent: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def _solve(self, words: list[str]) -> None:
        """Remember the matches of new words, given in lower case with gaps for marks."""
        self.recent.update(dict.fromkeys(words, ()))
        whole: dict[str, list[str]] = {}
        for word in words:
            for start in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
                whole.setdefault(word[start:start + LONGEST], []).append(word)
        for width, same in groupby(sorted((w for w in whole if len(w) > 1), key=len), key=len):
            parts = list(same)
            codes = _codes(parts, width)
            letters = (_letters(codes)[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
            pairs = np.argwhere(self.can_match[(letters @ self.adds).astype(np.int64) + self.starts])
            for start in range(0, len(pairs), PAIRS_AT_ONCE):
                i, j = pairs[start:start + PAIRS_AT_ONCE].T
                chosen, at = np.unique(i, return_inverse=True)
                size = np.sqrt(subsequence_kernel(codes[chosen], codes[chosen])[at] * self.own[j])
                value = subsequence_kernel(codes[i], self.codes[j]) / np.maximum(size, 1e-9)
                for k in np.flatnonzero(value >= WEAKEST):
                    for word in whole[parts[i[k]]]:
                        self.recent[word] += ((int(j[k]), float(value[k])),)

    def _matches(self, words: set[str]) -> dict[str, tuple]:
        """The given words that match a landmark, with their matches."""
        if len(self.recent) > KEPT_WORDS // 2:
            # Words that come up again are taken over, the others go with the next change.
            self.recent, self.older = {}, self.recent
        bare = {word: word.strip(GAP) for word in words}
        new = set(bare.values()).difference(self.recent)
        self.recent.update((w, self.older[w]) for w in new if w in self.older)
        self._solve([w for w in new if w not in self.older])
        return {word: found for word, plain in bare.items() if (found := self.recent[plain])}

    def features(self, texts: list[str]) -> np.ndarray:
        """Best match of every text with every landmark."""
        split = [set(t.lower().translate(_GAPS).split()).union("".join(m.split()).lower().translate(_GAPS) for m in _SPELLED.findall(t)) for t in texts]
        matches = self._matches(set().union(*split))
        rows = np.zeros((len(texts), len(self.codes)))
        for row, words in zip(rows, split):
            for word in words & matches.keys():
                for j, value in matches[word]:
                    row[j] = max(row[j], value)
        return rows


@lru_cache(maxsize=1)
def _matcher(landmarks: tuple[str, ...]) -> Matcher:
    return Matcher(landmarks)


class Model(NamedTuple):
    landmarks: tuple[str, ...]
    weights: tuple[float, ...]  # on the matches, with the score's slope worked in
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic."""
        if not self.landmarks:
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        return 1 / (1 + np.exp(-np.clip(_matcher(self.landmarks).features(texts) @ np.array(self.weights) + self.bias, -50, 50)))


def _fit_machine(rows: np.ndarray, labels: np.ndarray, strength: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x, y = np.c_[rows, np.ones(len(rows))], np.where(labels > 0, 1.0, -1.0)
    ridge = np.diag([1.0] * rows.shape[1] + [1e-6])
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(50):
        w = np.linalg.solve(ridge + strength * x[active].T @ x[active], strength * x[active].T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _fit_slope(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic slope and offset that turn margins into probabilities."""
    x, w = np.c_[margins, np.ones(len(margins))], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (labels - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def _beginning(length: int):
    return lambda word: F.left(word, F.lit(length))


def fit(docs: DataFrame, labels: DataFrame, landmarks: int = LANDMARKS, texts: int = TRAINING_TEXTS) -> Model:
    """Fit on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``).

    Labels other than 1 and 0 are left out.  At most ``texts`` labels are
    used, chosen by a hash of their id, so they are small enough to
    broadcast.  Without toxic or without other texts, every text gets the
    same score.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(texts)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = written(rows, "toxicity_sample")
    words = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(MARKS)))
    words = F.array_distinct(F.concat(words, *[F.transform(words, _beginning(n)) for n in STEMS]))
    total = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, n = total["toxic"] or 0.0, total["n"]
    if not 0 < toxic < n:
        share = (toxic + 0.5) / (n + 1)
        return Model((), (), float(np.log(share / (1 - share))))
    counts = rows.select("toxic", F.explode(words).alias("word")).where(F.length("word").between(3, LONGEST)).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    # How far the word's toxic rows exceed their expected number, in standard deviations.
    excess = (F.col("toxic") - F.col("n") * toxic / n) / F.sqrt(F.col("n") * toxic / n + 1)
    chosen = tuple(r["word"] for r in counts.where(excess > SIGNIFICANT).orderBy(F.desc(excess), "word").limit(landmarks).collect())
    if not chosen:
        return Model((), (), float(np.log(toxic / (n - toxic))))
    schema = StructType().add("toxic", "double").add("features", "binary")

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = _matcher(chosen).features(batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tobytes() for f in features], pa.binary())], names=schema.names)

    found = map_batches(rows.select("toxic", "text"), described, schema).collect()
    labels = np.array([r["toxic"] for r in found])
    features = np.frombuffer(b"".join(r["features"] for r in found)).reshape(len(found), len(chosen))
    codes = _matcher(chosen)
    i, j = np.indices((len(chosen), len(chosen))).reshape(2, -1)
    kernel = subsequence_kernel(codes.codes[i], codes.codes[j]).reshape(len(chosen), -1) / np.sqrt(np.outer(codes.own, codes.own))
    values, vectors = np.linalg.eigh(kernel)
    root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    machine = _fit_machine(features @ root, labels)
    slope, offset = _fit_slope(features @ root @ machine[:-1] + machine[-1], labels)
    return Model(chosen, tuple((root @ machine[:-1] * slope).tolist()), float(machine[-1] * slope + offset))


def with_score(docs: DataFrame, model: Model, column: str = "score", text_col: str = "text") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; a null text counts as empty.

    ``column`` replaces a column of that name.  Only the text decides the score.
    """
    source = docs.drop(column)
    place = source.columns.index(text_col)
    schema = StructType(list(source.schema.fields)).add(column, "double")

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(place).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts))], names=schema.names)

    return map_batches(source, scored, schema)
