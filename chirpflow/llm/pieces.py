"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces of a vocabulary that occur in a text form a lattice.  A forward
Viterbi pass gives the best score up to every position; a backward A*
search uses these scores as its exact estimate of what remains, so it finds
the segmentations in order of their score.  No piece crosses from a word
into the next blank, so the lattice falls apart into words: each is solved
once per process, and only the words whose second choice costs least can
change the n best segmentations of a text.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.tables import map_batches

BLANK = "▁"
# Stands for a literal BLANK character in a text; no decoded text holds a lone surrogate.
LITERAL = "\udfff"
MODEL = "piece_bpe_32k.model"
# Score of an unknown character below that of the worst piece.
UNKNOWN_PENALTY = 10.0
# Solved words kept per Python process, and the longest word that is kept.
KEPT_WORDS, KEPT_LENGTH = 200_000, 40
# Words whose second choice costs at most this are looked at first for the n best segmentations of a text.
CLOSE_GAP = 0.25
# A piece of rank r in a merged vocabulary is as likely as 1 / (r + RANK_SHIFT), by the law of Zipf and Mandelbrot.
RANK_SHIFT = 100
# Words up to this length are solved many at a time; substrings are looked up by a polynomial of this base.
BATCHED_LENGTH, BASE = 24, 0x9E3779B97F4A7C15
CHANGES = "array<struct<score:double,changes:array<struct<at:int,n:int,ids:array<int>>>>>"


class Vocabulary(NamedTuple):
    """Pieces in order of their id, with scores; byte pieces and control pieces by id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    bytes: tuple[int, ...]
    controls: frozenset[int]


def rank_scores(scores: list[float]) -> list[float]:
    """Log probabilities of pieces whose scores are negative ranks; those of scores with fractions stay as they are.

    Models built by merging pairs score a piece by when it was merged.  Such
    ranks cannot be added up, but frequent pieces are merged early.
    """
    if any(s != int(s) for s in scores):
        return scores
    chances = 1 / (np.maximum(-np.array(scores), 0) + RANK_SHIFT)
    return np.log(chances / chances.sum()).tolist()


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a SentencePiece model, by default MODEL in the folder named by TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    ids = range(model.get_piece_size())
    by_byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    if len(by_byte) != 256:
        raise ValueError("the model has no byte pieces, so unknown characters would be lost")
    controls = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    return Vocabulary(tuple(map(model.id_to_piece, ids)), tuple(rank_scores([model.get_score(i) for i in ids])), tuple(by_byte[b] for b in range(256)), controls)


class Segmenter:
    """Segments texts with one vocabulary and remembers the words it has solved."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        special = vocabulary.controls | set(vocabulary.bytes)
        plain = {p: i for i, p in enumerate(vocabulary.pieces) if i not in special}
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.bytes
        self.unknown = min(self.scores[i] for i in plain.values()) - UNKNOWN_PENALTY
        # Every piece with its id, and every beginning of one with -1 unless it is itself a piece.
        self.begun = {p[:n]: -1 for p in plain for n in range(1, len(p))} | plain
        used = set("".join(p for p in plain if len(p) > 1))
        alone = "".join(c for c in "\n\r\t" if c not in used)
        crossing = any(BLANK in p.lstrip(BLANK) for p in plain)
        self.words = re.compile("(?s).+" if crossing else f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + (f"|[{alone}]" if alone else ""))
        hashes = np.array([self._hash(p) for p in self.begun], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.found = hashes[order], np.array(list(self.begun.values()), dtype=np.int32)[order]
        if len(np.unique(self.hashes)) < len(self.hashes):
            raise ValueError("two pieces share a hash; choose another BASE")
        self.found_scores = np.where(self.found < 0, -np.inf, np.array(self.scores)[self.found])
        # Score of each id in a text; the first byte of an unknown character carries its penalty.
        self.id_scores = np.array(self.scores)
        self.id_scores[list(self.byte_ids)] = [0.0 if 0x80 <= b < 0xC0 else self.unknown for b in range(256)]
        self.ids: dict[str, bytes] = {}
        self.gap: dict[str, float] = {}
        self.close: set[str] = set()
        self.ways: dict[tuple[str, int], list] = {}

    def lattice(self, word: str) -> list[list[tuple[float, int, int]]]:
        """For every position the pieces that end there: best score with the piece, its start, its id (-1: unknown)."""
        ends: list = [[] for _ in range(len(word) + 1)]
        ends[0].append((0.0, 0, -1))
        begun, scores, size = self.begun, self.scores, len(word)
        for start in range(size):
            so_far = max(ends[start])[0]
            end = start + 1
            piece = begun.get(word[start:end])
            if piece is None or piece < 0:
                ends[end].append((so_far + self.unknown, start, -1))
            while piece is not None:
                if piece >= 0:
                    ends[end].append((so_far + scores[piece], start, piece))
                end += 1
                if end > size:
                    break
                piece = begun.get(word[start:end])
        return ends

    def _piece_ids(self, word: str, start: int, end: int, piece: int) -> list[int]:
        if piece >= 0:
            return [piece]
        return [self.byte_ids[b] for b in word[start:end].replace(LITERAL, BLANK).encode()]

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * BASE + ord(char) + 1) % 2**64
        return value

    def solve(self, word: str) -> tuple[bytes, float, float]:
        """Ids of the best segmentation, its score, and what the second best costs more.

        The forward pass is enough: the second best leaves the best path at
        one position, where the next best piece that ends there leads on.
        """
        ends = self.lattice(word)
        path, at, gap = [], len(word), float("inf")
        while at:
            ways = sorted(ends[at])
            total, start, piece = ways[-1]
            if len(ways) > 1:
                gap = min(gap, total - ways[-2][0])
            path.append(self._piece_ids(word, start, at, piece))
            at = start
        return array("i", [i for ids in reversed(path) for i in ids]).tobytes(), max(ends[-1])[0], gap

    def _solve_equally_long(self, words: list[str]) -> None:
        """``solve`` for many words of one length, position by position."""
        size, many = len(words[0]), len(words)
        chars = np.array(words, dtype=f"U{size}").view(np.uint32).reshape(many, size).T.astype(np.uint64) + np.uint64(1)
        best, second = np.full((size + 1, many), -np.inf), np.full((size + 1, many), -np.inf)
        starts, pieces = np.zeros((size + 1, many), np.int32), np.full((size + 1, many), -1, np.int32)
        best[0] = 0
        for start in range(size):
            rows, value = np.arange(many), np.zeros(many, np.uint64)
            for end in range(start + 1, size + 1):
                value = value * np.uint64(BASE) + chars[end - 1, rows]
                place = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                known = self.hashes[place] == value
                score, piece = np.where(known, self.found_scores[place], -np.inf), self.found[place]
                if end == start + 1:
                    lone = score == -np.inf
                    score, piece = np.where(lone, self.unknown, score), np.where(lone, -1, piece)
                score = score + best[start, rows]
                before = best[end, rows]
                wins = (score >= before) & (score > -np.inf)
                second[end, rows] = np.where(wins, before, np.maximum(second[end, rows], score))
                won = rows[wins]
                best[end, won], starts[end, won], pieces[end, won] = score[wins], start, piece[wins]
                rows, value = rows[known], value[known]
                if not len(rows):
                    break
        every, at = np.arange(many), np.full(many, size)
        ids, gap = np.full((many, size), -1, np.int32), np.full(many, np.inf)
        used, unknown = np.zeros(many, np.int64), np.zeros(many, bool)
        while len(every):
            ids[every, size - 1 - used[every]] = chosen = pieces[at, every]
            unknown[every] |= chosen < 0
            gap[every] = np.minimum(gap[every], best[at, every] - second[at, every])
            used[every] += 1
            at = starts[at, every]
            every, at = every[at > 0], at[at > 0]
        packed = ids.tobytes()
        for i, (word, n, odd) in enumerate(zip(words, used.tolist(), unknown.tolist())):
            self.ids[word] = self.solve(word)[0] if odd else packed[4 * ((i + 1) * size - n):4 * (i + 1) * size]
        self.gap.update(zip(words, gap.tolist()))
        self.close.update(words[i] for i in np.flatnonzero(gap <= CLOSE_GAP))

    def learn(self, words: set[str]) -> list[str]:
        """Solve the words that are not known yet, and return them."""
        if len(self.ids) > KEPT_WORDS:
            # Words that came up again stay.
            self.ids = {w: self.ids[w] for w in words if w in self.ids}
            self.gap = {w: self.gap[w] for w in self.ids}
            self.close &= self.ids.keys()
            self.ways = {}
        new = sorted((w for w in words if w not in self.ids), key=len)
        for size, same in groupby(new, key=len):
            if size <= BATCHED_LENGTH:
                self._solve_equally_long(list(same))
            else:
                for word in same:
                    self.ids[word], _, self.gap[word] = self.solve(word)
                    if self.gap[word] <= CLOSE_GAP:
                        self.close.add(word)
        return new

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations by backward A*: the score behind plus the exact best score ahead."""
        ends = self.lattice(word)
        ahead = [max(ways)[0] for ways in ends]
        order = count(0, -1)  # among equal scores the longest path first
        heap: list = [(-ahead[-1], next(order), len(word), 0.0, None)]
        found: list = []
        visits = [0] * len(ends)
        while heap and len(found) < n:
            cost, _, at, behind, path = heapq.heappop(heap)
            visits[at] += 1
            if visits[at] > n:
                continue
            if not at:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((-cost, ids))
                continue
            for total, start, piece in ends[at]:
                score = behind + total - ahead[start]
                heapq.heappush(heap, (-(score + ahead[start]), next(order), start, score, (self._piece_ids(word, start, at, piece), path)))
        return found

    def encode(self, texts: list[str], n: int = 1) -> list[tuple[bytes, float, list]]:
        """For each text packed ids and score of the best segmentation, and the next n - 1 as changes to it.

        A change replaces ``n`` ids from index ``at`` by ``ids``.
        """
        split = [self.words.findall(BLANK + t.replace(BLANK, LITERAL).replace(" ", BLANK)) if t else [] for t in texts]
        new = self.learn(set().union(*split))
        rows = []
        for words in split:
            parts = list(map(self.ids.__getitem__, words))
            ids = b"".join(parts)
            score = float(self.id_scores[np.frombuffer(ids, np.int32)].sum())
            rows.append((ids, score, self._alternatives(words, parts, score, n) if n > 1 else []))
        for word in reversed(new):
            if len(word) <= KEPT_LENGTH:
                break
            del self.ids[word], self.gap[word]
            self.close.discard(word)
        return rows

    def _alternatives(self, words: list[str], parts: list[bytes], score: float, n: int) -> list:
        cheap = self.close.intersection(words)
        if len(cheap) < n - 1:
            cheap = set(words)
        cheap = heapq.nsmallest(n - 1, cheap, key=lambda w: (self.gap[w], w))
        best: list = [(0.0, [])]
        for word in cheap:
            if self.gap[word] == float("inf"):
                continue
            ways = self.ways.get((word, n)) or self.n_best(word, n)
            if len(word) <= KEPT_LENGTH:
                self.ways[word, n] = ways
            index = -1
            for _ in range(n - 1):
                try:
                    index = words.index(word, index + 1)
                except ValueError:
                    break
                at = len(b"".join(parts[:index])) // 4
                kept = len(parts[index]) // 4
                joined = [(loss + ways[0][0] - total, changes + [{"at": at, "n": kept, "ids": ids}] if i else changes)
                          for loss, changes in best for i, (total, ids) in enumerate(ways)]
                best = heapq.nsmallest(n, joined, key=lambda way: way[0])
        return [{"score": score - loss, "changes": sorted(changes, key=lambda c: c["at"])} for loss, changes in best[1:]]


@lru_cache(maxsize=1)
def _segmenter(vocabulary: Vocabulary) -> Segmenter:
    return Segmenter(vocabulary)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, n: int = 1, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode whole texts into piece ids.

    Returns one row per input row: ``doc_id``, the columns named in ``keep``,
    ``ids`` of the segmentation with the highest total score, its ``score``,
    and in ``others`` the next n - 1 segmentations (fewer where there are no
    more) as changes to the best one.  Unknown characters become byte pieces,
    so decoding restores every text.  Null and empty texts have no ids.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), *keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    carried = len(source.columns) - 1
    schema = StructType(source.schema.fields[:-1] + StructType.fromDDL(f"ids array<int>, score double, others {CHANGES}").fields)
    changes = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
        [("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        segmenter = _segmenter(vocabulary)
        rows = segmenter.encode(batch.column(carried).to_pylist(), n)
        ends = array("i", [0])
        for ids, _, _ in rows:
            ends.append(ends[-1] + len(ids) // 4)
        flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(r[0] for r in rows))])
        lists = pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]), flat)
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:carried], lists, pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], changes)], names=schema.names)

    return map_batches(source, encoded, schema)


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each id stands for; control pieces stand for nothing."""
    table = [b"" if i in vocabulary.controls else p.replace(BLANK, " ").encode() for i, p in enumerate(vocabulary.pieces)]
    for value, i in enumerate(vocabulary.bytes):
        table[i] = bytes([value])
    return table


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Turn piece ids back into texts: ``ids_col`` is replaced by ``text``, other columns stay.

    Null ids give an empty text.  Byte pieces that are no valid UTF-8
    together become replacement characters.
    """
    place = encoded.columns.index(ids_col)
    fields = list(encoded.schema.fields)
    schema = StructType(fields[:place] + fields[place + 1:]).add("text", "string")
    table = piece_bytes(vocabulary)
    sizes = np.array([len(b) for b in table])
    starts, joined = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(table), np.uint8)

    def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(place).flatten().to_numpy()
        counts = batch.column(place).value_lengths().fill_null(0).to_numpy()
        length = sizes[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        # Copy every id's bytes behind those of the one before it.
        data = joined[np.repeat(starts[ids] - ends[:-1], length) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        texts = [data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != place), pa.array(texts, pa.string())], names=schema.names)

    return map_batches(encoded, decoded, schema)
