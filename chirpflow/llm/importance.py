"""Drawing documents that resemble a target collection, by importance resampling.

Words and runs of words are hashed into buckets.  A bucket's gain is the
logarithm of how much more often it occurs in the target than in the raw
documents; a document weighs the mean gain of its features.  Adding Gumbel
noise to the weights and keeping the highest scores draws without
replacement, in proportion to the importance of each document.

A batch's texts are joined into one buffer, so one regular expression pass
finds the words of all of them; each word's document follows from its
position, which also tells the runs that would cross two documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.tables import ROWS_PER_BATCH, map_batches, text_bytes, written

# ASCII letters and digits and every byte of a non-ASCII character, in lower-cased text.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10000
# Words held as objects at a time, however long a text is.
WORDS_AT_ONCE = 1 << 18
WEIGHT_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


def feature_buckets(texts: list[bytes], longest: int = 2, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (run length, documents, buckets): the hashed runs of 1 to ``longest`` words, and the text each is in."""
    joined = b"\n".join(texts).lower()
    ends = np.cumsum([len(t) + 1 for t in texts])
    matches = WORD.finditer(joined)
    words: list[bytes] = []
    starts: list[int] = []
    while block := list(islice(matches, WORDS_AT_ONCE)):
        # The last words of the block before begin the runs that reach into this one.
        carried = min(len(words), longest - 1)
        words = words[len(words) - carried:] + [m[0] for m in block]
        starts = starts[len(starts) - carried:] + [m.start() for m in block]
        doc = np.searchsorted(ends, starts, side="right")
        for n in range(1, longest + 1):
            first = max(carried - n + 1, 0)
            runs = words[first:] if n == 1 else map(b" ".join, zip(*(words[first + i:] for i in range(n))))
            hashed = np.fromiter(map(crc32, runs), np.int64) % buckets
            begins, finishes = doc[first:first + len(hashed)], doc[first + n - 1:]
            within = begins == finishes
            yield n, begins[within], hashed[within]


def bucket_counts(docs: DataFrame, longest: int = 2, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                for _, _, found in feature_buckets(batch.column(0).slice(start, ROWS_PER_BATCH).to_pylist(), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int64()), pa.array(total)], names=["bucket", "n"])

    counted = docs.select(text_bytes(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed share of the target and of the raw features."""
    s_all, t_all, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = BUCKETS,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features``
    and ``weight``, the floored mean gain of its features.  Null texts and
    texts without a word have no features and weigh 0, also when either
    table is empty.  Other columns are not read.  Only one count per bucket
    reaches the driver.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, text_col))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.num_rows
        words, features, gained = np.zeros((3, rows), np.int64)
        for n, doc, found in feature_buckets(batch.column(1).to_pylist(), longest, buckets):
            here = np.bincount(doc, minlength=rows)
            features += here
            if n == 1:
                words += here
            gained += np.bincount(doc, weights=gains[found], minlength=rows).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words), pa.array(features), pa.array(gained // np.maximum(features, 1))],
            names=["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), weigh, WEIGHT_SCHEMA)


def resample(weights: DataFrame, percent: int, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``min_words`` words, by weight.

    Adds ``score``, the weight plus noise that depends on seed and id only,
    and ``rank``, from 1 for the highest score (ties to the smaller id) and
    null for documents that are not drawn.  Rows repeated under one id get
    ranks of their own; a null id draws its noise as an empty one.

    Scores are whole numbers, so ranks follow from how many documents have
    each score: no task sorts them all.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = written(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "resampled_scores")
    long_enough = scored.where(F.col("n_words") >= min_words)
    per_score = long_enough.groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = per_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                              F.floor(F.sum("n").over(everyone) * percent / 100).alias("drawn"))
    same_score = Window.partitionBy("score", "fits").orderBy(F.asc_nulls_last("doc_id"))
    place = F.col("before") + F.row_number().over(same_score)
    return (
        scored.withColumn("fits", F.col("n_words") >= min_words)
        .join(places, "score", "left")
        .withColumn("place", place)
        .select(*weights.columns, "score", F.when(F.col("fits") & (F.col("place") <= F.col("drawn")), F.col("place")).cast("long").alias("rank"))
    )
