"""Sharding by vector bin packing: bytes, words and rows are balanced together.

Equal texts form a group that stays together unless it is heavier than one
part in ``WHOLE`` of a shard, in which case it is split into pieces of that
weight.  Light groups are gathered into a fixed number of bundles, so the
packing itself handles a bounded list of weight vectors whatever the size of
the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.tables import written

# Bundles of light groups; a group that weighs more than total / BUNDLES is placed on its own.
BUNDLES = 1 << 14
# No group up to this part of a shard is split.
WHOLE = 16
WEIGHTS = ["size", "words", "rows"]


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Place weight vectors, heaviest first, where their dot product with the residual capacity is highest."""
    share = vectors / np.maximum(vectors.sum(axis=0), 1)
    residual = np.full((shards, vectors.shape[1]), 1 / shards)
    placed = np.zeros(len(vectors), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        placed[i] = best = int(np.argmax(residual @ share[i]))
        residual[best] -= share[i]
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes, words and rows.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus one, so that empty and null texts count), ``text_crc32``,
    ``shard`` and ``slot``, the row's gapless position in its shard.  Other
    columns of the input are not read.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    weighed = written(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    ), "shard_weights")
    sums = [F.sum(c).alias(c) for c in WEIGHTS]
    total = weighed.agg(*sums).first()
    heaviest = F.greatest(*[F.col(c) * BUNDLES / max(total[c] or 0, 1) for c in WEIGHTS])
    # At most len(WEIGHTS) * BUNDLES groups can be this heavy.
    heavy = weighed.groupBy("group").agg(*sums).where(heaviest > 1).select("group", F.ceil(heaviest * shards * WHOLE / BUNDLES).alias("pieces"))
    # A hash of a null is not null, so light groups are told by their missing number of pieces.
    piece = F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    light = F.pmod("group", F.lit(BUNDLES))
    bundled = weighed.join(heavy, "group", "left").withColumn("bundle", F.when(F.col("pieces").isNull(), light).otherwise(piece))
    bundles = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").collect()
    placed = pack(np.array([[b[c] for c in WEIGHTS] for b in bundles], dtype=np.float64).reshape(-1, len(WEIGHTS)), shards)
    filled = [0] * shards
    plan = []
    for bundle, shard in zip(bundles, placed.tolist()):
        plan.append((bundle["bundle"], shard, filled[shard]))
        filled[shard] += bundle["rows"]
    placing = docs.sparkSession.createDataFrame(plan, "bundle long, shard int, first_slot long")
    in_bundle = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32")
    return bundled.withColumn("row_no", F.row_number().over(in_bundle)).join(F.broadcast(placing), "bundle").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row_no") - 1).alias("slot"))
