"""Removal of long repeated passages by a distributed merge sort of suffixes.

A window of WINDOW bytes repeats only if the k-gram it selects, the leftmost
one with the smallest hash, repeats too.  Only suffixes at such anchors are
sorted, each followed by the bytes before it.  Tasks sort their suffixes
into front-coded runs, which hold each one as the length it shares with the
one before and the rest.  A loser tree merges the runs; it knows how much
every suffix shares with the last one put out and never compares those
bytes again.  Suffixes that share their k-gram come out side by side, and
their windows are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.tables import map_batches, text_bytes, written

WINDOW = 400
GRAM = 200
BLOCK = 1 << 20
# Suffixes sorted at once by a task, and suffixes merged per group on average.
RUN_SUFFIXES, MERGED_SUFFIXES = 60_000, 20_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = np.uint64(2 * BLOCK - 1)
RUN = "bucket long, shared array<int>, rest array<binary>, ahead array<int>, row_id array<long>, place array<int>"


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + WINDOW, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and k-gram hashes that the windows of a text select."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(text) - WINDOW + 1, BLOCK):
        data = np.frombuffer(text[start:start + BLOCK + WINDOW - 1], np.uint8).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _DOWN[:len(data)], dtype=np.uint64)])
        grams = (sums[GRAM:] - sums[:-GRAM]) * _UP[:len(data) - GRAM + 1]
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        lowest = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
        size, width = 1, WINDOW - GRAM + 1
        while 2 * size <= width:
            lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
        lowest = np.minimum(lowest[:len(grams) - width + 1], lowest[width - size:])
        chosen = np.unique((lowest & _PLACE).astype(np.int64))
        places.append(chosen + start)
        hashes.append(grams[chosen])
    return np.concatenate(places), np.concatenate(hashes)


def shared_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    size = min(len(left), len(right))
    differing = int.from_bytes(left[known:size]) ^ int.from_bytes(right[known:size])
    return size - (differing.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (length shared with the one before in the run, suffix, ...) with a loser tree.

    The first field of what comes out is the length shared with the suffix put out before.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (width - len(runs))
    shared = [0] * width
    losers = [-1] * width

    def contest(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = shared_prefix(heads[a][1], heads[b][1], shared[a])
        if heads[b][1][common:common + 1] < heads[a][1][common:common + 1]:
            a, b = b, a
        shared[b] = common
        return a, b

    level = list(range(width))
    offset = width // 2
    while len(level) > 1:
        played = [contest(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[offset:offset + len(played)] = [loser for _, loser in played]
        level, offset = [winner for winner, _ in played], offset // 2
    winner = level[0]
    while heads[winner] is not None:
        yield (shared[winner], *heads[winner][1:])
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + width) // 2
        while node:
            winner, losers[node] = contest(winner, losers[node])
            node //= 2


def _repeated(group: list[tuple[bytes, int, list]]) -> Iterator[tuple[int, int, int]]:
    """Row, start and end of what is covered by repeated windows around suffixes that share their k-gram."""
    texts = []
    for suffix, ahead, _ in group:
        before = suffix[ahead:][::-1]
        texts.append((before + suffix[:ahead], len(before)))
    most, least = [-1] * len(group), [WINDOW] * len(group)
    alone = len(group) == 1
    for back in range(WINDOW - GRAM + 1):
        seen: dict[bytes, int] = {}
        for i, (text, at) in enumerate(texts):
            if back > at or at - back + WINDOW > len(text):
                continue
            other = i if alone else seen.setdefault(text[at - back:at - back + WINDOW], i)
            if other != i or len(group[i][2]) > 1:
                for j in (i, other):
                    most[j], least[j] = max(most[j], back), min(least[j], back)
    for (_, _, rows), far, near in zip(group, most, least):
        if far >= 0:
            for row, place in rows:
                yield row, place - far, place - near + WINDOW


def _runs(buckets: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Front-coded runs of the suffixes at the listed places, one row per bucket."""
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            held.sort()
            rows: list[list] = [[] for _ in range(6)]
            last, before = -1, b""
            for bucket, suffix, ahead, row, place in held:
                if bucket != last:
                    for column, value in zip(rows, (bucket, [], [], [], [], [])):
                        column.append(value)
                    last, before = bucket, b""
                common = shared_prefix(before, suffix)
                for column, value in zip(rows[1:], (common, suffix[common:], ahead, row, place)):
                    column[-1].append(value)
                before = suffix
            held.clear()
            kinds = [pa.int64(), *map(pa.list_, (pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int32()))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)],
                                              names=["bucket", "shared", "rest", "ahead", "row_id", "place"])

        for batch in batches:
            for row, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                for at in set(places):
                    ahead = text[at:at + WINDOW]
                    suffix = ahead + text[max(0, at - WINDOW + GRAM):at][::-1]
                    bucket = int.from_bytes(hashlib.blake2b(ahead[:GRAM], digest_size=7).digest()) % buckets
                    held.append((bucket, suffix, len(ahead), row, at))
                if len(held) >= RUN_SUFFIXES:
                    yield flush()
        if held:
            yield flush()

    return over


def _unpacked(shared: list, rest: list, ahead: list, rows: list, places: list) -> Iterator[tuple]:
    suffix = b""
    for common, tail, size, row, place in zip(shared, rest, ahead, rows, places):
        suffix = suffix[:common] + tail
        yield common, suffix, size, row, place


def _merged(table: pa.Table) -> pa.Table:
    """Repeated intervals of one bucket."""
    runs = [_unpacked(*values) for values in zip(*(table[c].to_pylist() for c in ("shared", "rest", "ahead", "row_id", "place")))]
    found: list[tuple] = []
    group: list[tuple[bytes, int, list]] = []
    for common, suffix, ahead, row, place in merge_runs(runs):
        if common < GRAM:
            found.extend(_repeated(group))
            group = []
        if group and common == len(suffix) == len(group[-1][0]) and ahead == group[-1][1]:
            group[-1][2].append((row, place))
        else:
            group.append((suffix, ahead, [(row, place)]))
    found.extend(_repeated(group))
    rows, starts, ends = zip(*found) if found else ((), (), ())
    return pa.table([pa.array(rows, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["row_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row_id``, ``start`` and ``end`` of stretches covered by windows that also start elsewhere; they may overlap.

    ``docs`` has ``row_id`` and ``body``, the text as bytes.
    """

    def selected(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [anchors(body) for body in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([p for p, _ in found], pa.list_(pa.int64())),
            pa.array([h.view(np.int64) for _, h in found], pa.list_(pa.int64()))], names=["row_id", "place", "gram"])

    packed = written(map_batches(docs, selected, "row_id long, place array<long>, gram array<long>"), "passage_anchors")
    single = packed.select("row_id", F.inline(F.arrays_zip("place", "gram")))
    # Written first, so that a k-gram that very many suffixes share is split over tasks in the join.
    repeated = written(single.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "passage_grams")
    places = written(single.join(repeated, "gram", "left_semi").groupBy("row_id").agg(F.collect_list("place").alias("places")), "passage_places")
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    runs = docs.join(places, "row_id").select("row_id", "body", "places").mapInArrow(_runs(max(64, total // MERGED_SUFFIXES)), RUN)
    return runs.groupBy("bucket").applyInArrow(_merged, "row_id long, start long, end long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of WINDOW bytes that also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken stretches removed) and ``kept``, the remaining
    bytes.  Strings are judged on the input, may overlap, and never cross
    documents.  Null texts count as empty; a repeated row repeats all of its
    strings.  Other columns of the input are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("body"))
    rows = rows.select(F.xxhash64("doc_id", "body").alias("row_id"), "doc_id", "body")
    spans = repeated_spans(rows.select("row_id", "body")).groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = rows.join(written(spans, "passage_spans"), "row_id", "left").select("doc_id", "body", "spans.start", "spans.end")
    schema = StructType(joined.schema.fields[:1] + StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").fields)

    def cut(body: bytes, starts: list | None, ends: list | None) -> tuple[int, int, int, bytes]:
        kept, at, spans = [], 0, 0
        for start, end in sorted(zip(starts or (), ends or ())):
            if start > at or not spans:
                kept.append(body[at:start])
                spans += 1
            at = max(at, end)
        kept.append(body[at:])
        left = b"".join(kept)
        return len(body), len(body) - len(left), spans, left

    def shortened(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [cut(*row) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        columns = zip(*found) if found else ((), (), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))], names=schema.names)

    return map_batches(joined, shortened, schema)
