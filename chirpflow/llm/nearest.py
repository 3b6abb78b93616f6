"""Exact k nearest vectors by inner product: a Voronoi k-nearest-neighbour join.

An extra component makes all candidate vectors equally long, so that the
highest inner product is the smallest Euclidean distance.  Queries and
candidates are grouped by their nearest pivot.  Summaries of the groups (radii,
and the few candidates nearest to each pivot) bound how far a group's
neighbours can be, and the triangle inequality then names the candidate
groups that may hold them.  Candidates move once; the far fewer query rows
are the ones that are replicated, only to the groups they need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.tables import map_batches, written

SCALE = 1024
PIVOTS = 64
# Rows of one local comparison; larger groups are split.
CANDIDATES = 1 << 14
QUERIES = 1 << 16
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components floor(scale * x) as packed doubles, with the squared ``norm``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vector is not null")
    schema = StructType(source.schema.fields[:1]).add("vector", "binary").add("norm", "double")

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(1)
        ends = np.asarray(lists.offsets, dtype=np.int64) - lists.offsets[0].as_py()
        values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        fine = odd[ends[1:]] == odd[ends[:-1]]
        rows = [values[s:e] for s, e, ok in zip(ends[:-1], ends[1:], fine) if ok]
        return pa.RecordBatch.from_arrays([
            batch.column(0).filter(pa.array(fine)), pa.array([r.tobytes() for r in rows], pa.binary()),
            pa.array([float(r @ r) for r in rows], pa.float64())], names=schema.names)

    return map_batches(source, packed, schema)


def _matrix(packed: list[bytes], dims: int) -> np.ndarray:
    """Packed vectors as rows; missing components count as zero."""
    return np.frombuffer(b"".join(v.ljust(8 * dims, b"\0") for v in packed), dtype=np.float64).reshape(len(packed), dims)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Whole-number inner products; pairs too large for doubles are multiplied out, within the range of a long."""
    top = 2**63 - 1
    scores = np.clip(queries @ candidates.T, -(2.0**62), 2.0**62).astype(np.int64)
    bound = np.abs(queries).max(axis=1, initial=0)[:, None] * np.abs(candidates).max(axis=1, initial=0) * max(queries.shape[1], 1)
    for i, j in np.argwhere(bound >= EXACT):
        exact = sum(int(a) * int(b) for a, b in zip(queries[i], candidates[j]))
        scores[i, j] = max(-top, min(top, exact))
    return scores


def _solve(k: int, dims: int, schema: StructType):
    """Best k candidate ids of a group for each query that was sent to it."""

    def solve(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        every, asked = candidates["vec_id"].to_pylist(), queries["vec_id"].to_pylist()
        firsts = [i for i, v in enumerate(every) if not i or v != every[i - 1]]
        ids = [every[i] for i in firsts]
        place = {v: i for i, v in enumerate(ids)}
        rows, wanted = _matrix(candidates["vector"].to_pylist(), dims), _matrix(queries["vector"].to_pylist(), dims)
        out: tuple[list, list, list] = ([], [], [])
        for start in range(0, len(asked) if ids else 0, 256):
            scores = _scores(wanted[start:start + 256], rows)
            if len(ids) < len(every):
                scores = np.maximum.reduceat(scores, firsts, axis=1)
            for query, own in zip(asked[start:start + 256], scores):
                others = np.delete(np.arange(len(ids)), place.get(query, []))
                values = own[others]
                if len(values) > k:
                    close = np.flatnonzero(values >= np.partition(values, len(values) - k)[len(values) - k])
                    others, values = others[close], values[close]
                best = np.argsort(-values, kind="stable")[:k]
                out[0].extend([query] * len(best))
                out[1].extend(ids[i] for i in others[best])
                out[2].extend(values[best].tolist())
        kind = candidates.schema.field("vec_id").type
        return pa.table([pa.array(out[0], kind), pa.array(out[1], kind), pa.array(out[2], pa.int64())], names=schema.names)

    return solve


def _needed(pivots: np.ndarray, queries: dict, candidates: dict, k: int, slack: float) -> list[tuple[int, int]]:
    """Pairs (query group, candidate group) in which a k nearest neighbour may lie."""
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2), 0))
    pairs = []
    for i, radius in queries.items():
        # Ids count once, and a query's own may be among the nearest, so one more bounds the k-th distance.
        reach: dict = {}
        for j, (_, _, _, near) in candidates.items():
            for v, distance in near:
                reach[v] = min(reach.get(v, np.inf), radius + apart[i, j] + distance)
        limit = sorted(reach.values())[k] if len(reach) > k else np.inf
        for j, (_, low, high, _) in candidates.items():
            if apart[i, j] - radius - limit - slack <= high and low <= apart[i, j] + radius + limit + slack:
                pairs.append((i, j))
    return pairs


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    pivots: int = PIVOTS) -> DataFrame:
    """The k ids with the highest inner product for every query id, over all other ids.

    ``is_query`` tells query rows by ``vec_id``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, fewer than k rows where there
    are fewer candidates; ties go to the smaller id.  Repeated rows count
    once, and where an id has several vectors, the highest inner product of
    any of them is its score, as query and as candidate.  Vectors that are null or hold a null or
    non-finite component take no part; shorter vectors count as padded with
    zeros.  Other columns of the input are not read.
    """
    whole = written(whole_vectors(vectors, id_col, vector_col), "whole_vectors")
    size = whole.agg(F.max("norm").alias("norm"), F.max(F.octet_length("vector")).alias("bytes")).first()
    dims, longest = (size["bytes"] or 0) // 8, size["norm"] or 0.0
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    centres = _matrix([bytes(r["vector"]) for r in chosen], dims)
    centres = np.c_[centres, np.sqrt(np.maximum(longest - (centres**2).sum(axis=1), 0))]
    schema = StructType(whole.schema.fields[:2]).add("cell", "integer").add("distance", "double")

    def assigned(lifted: bool):
        def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = _matrix(batch.column(1).to_pylist(), dims)
            norms = (rows**2).sum(axis=1)
            extra = np.sqrt(np.maximum(longest - norms, 0)) if lifted else np.zeros(len(rows))
            rows = np.c_[rows, extra]
            squares = (rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * rows @ centres.T
            cell = squares.argmin(axis=1)
            distance = np.sqrt(np.maximum(squares[np.arange(len(rows)), cell], 0))
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell, pa.int32()), pa.array(distance)], names=schema.names)

        return assign

    queries = written(map_batches(whole.where(is_query).select("vec_id", "vector").distinct(), assigned(False), schema), "query_cells")
    candidates = written(map_batches(whole, assigned(True), schema), "candidate_cells")
    nearest = Window.partitionBy("cell").orderBy("distance")
    close = candidates.groupBy("cell", "vec_id").agg(F.min("distance").alias("distance"))
    close = close.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    close = {r["cell"]: r["near"] for r in close.groupBy("cell").agg(F.collect_list(F.struct("vec_id", "distance")).alias("near")).collect()}
    summary = candidates.groupBy("cell").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high")).collect()
    groups = {r["cell"]: (r["n"], r["low"], r["high"], close[r["cell"]]) for r in summary}
    radii = queries.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    pairs = _needed(centres, {r["cell"]: r["radius"] for r in radii}, groups, k, 1e-6 * max(longest, 1.0) ** 0.5)
    blocks = max(1, -(-sum(r["n"] for r in radii) // QUERIES))
    parts = {j: -(-n // CANDIDATES) for j, (n, _, _, _) in groups.items()}
    spark = vectors.sparkSession
    # At most PIVOTS squared pairs and PIVOTS groups.
    routes = F.broadcast(spark.createDataFrame([(i, j, parts[j]) for i, j in pairs], "cell int, target int, parts int"))
    split = F.broadcast(spark.createDataFrame(list(parts.items()), "cell int, parts int"))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    sent = queries.join(routes, "cell").select("vec_id", "vector", "target", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block.alias("block"))
    filed = candidates.join(split, "cell").select(
        "vec_id", "vector", F.col("cell").alias("target"), F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    key = ["target", "part", "block"]
    result = StructType().add("query_id", whole.schema["vec_id"].dataType).add("vec_id", whole.schema["vec_id"].dataType).add("score", "long")
    found = filed.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(_solve(k, dims, result), result)
    # Dealt by query once, for both the best score of each pair and the ranks.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
