"""Exact deduplication by composable polynomial fingerprints.

A text is cut into fixed-size chunks whose polynomial hashes are computed
side by side; hashes of neighbours combine by shifting the left one by the
length of the right one, so the fingerprint of a text does not depend on
how it was cut.  Texts with equal fingerprints are then compared chunk by
chunk: the smallest and the largest content seen at a position must agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.tables import map_batches, text_bytes, written

# Bytes that do not count when texts are compared: space and the controls from tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
# Two primes below 2**31 and a base for each; the pair of remainders is the fingerprint.
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 998244353)
# Bytes per hashed chunk: byte (8 bits) x power (31 bits) x 2**13 terms stays exact in a double.
CHUNK = 1 << 13
# Bytes per compared chunk.
COMPARED = 1 << 16

_POWERS = np.array([[pow(b, CHUNK - 1 - i, p) for b, p in zip(BASES, PRIMES)] for i in range(CHUNK)], dtype=np.float64)
_SHIFTS = tuple(pow(b, CHUNK, p) for b, p in zip(BASES, PRIMES))


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of two joined texts from their own fingerprints and the right one's length."""
    return tuple((h * pow(b, right_bytes, p) + g) % p for h, g, b, p in zip(left, right, BASES, PRIMES))


def fingerprint(data: bytes) -> tuple[int, int]:
    """Polynomial hashes of some bytes; leading zero bytes do not change them, so the length belongs to the key."""
    if not data:
        return 0, 0
    padded = data.rjust(-(-len(data) // CHUNK) * CHUNK, b"\0") if len(data) > CHUNK else data
    chunks = np.frombuffer(padded, dtype=np.uint8).reshape(-1, min(CHUNK, len(padded))).astype(np.float64)
    hashes = chunks @ _POWERS[CHUNK - chunks.shape[1]:]
    total = [0, 0]
    for row in hashes:
        total = [(t * s + int(h)) % p for t, s, h, p in zip(total, _SHIFTS, row, PRIMES)]
    return total[0], total[1]


def _packed(pair: tuple[int, int]) -> int:
    return pair[0] << 31 | pair[1]


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_chars`` of the original, and of the text without blanks
    ``n_bytes``, ``fingerprint`` and ``text_sha256``.  A null text counts as empty.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"),
                         text_bytes(text_col).alias("body"))
    schema = StructType(source.schema.fields[:2]).add("n_bytes", "long").add("fingerprint", "long").add("text_sha256", "string")

    def fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        bodies = [b.translate(None, BLANKS) for b in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1),
            pa.array([len(b) for b in bodies], pa.int64()),
            pa.array([_packed(fingerprint(b)) for b in bodies], pa.int64()),
            pa.array([hashlib.sha256(b).hexdigest() for b in bodies], pa.string()),
        ], names=schema.names)

    return map_batches(source, fingerprints, schema)


def differing_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Keys (``n_bytes``, ``fingerprint``) under which different texts were found.

    Every text is streamed as chunks; per key and position only the smallest
    and largest content are kept, already before the shuffle, so a group of
    many copies costs one chunk per task.
    """

    def chunks(batches):
        for batch in batches:
            for body in batch.column(0).to_pylist():
                body = body.translate(None, BLANKS)
                key = _packed(fingerprint(body))
                parts = [body[i:i + COMPARED] for i in range(0, len(body), COMPARED)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([len(body)] * len(parts), pa.int64()), pa.array([key] * len(parts), pa.int64()),
                    pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary()),
                ], names=["n_bytes", "fingerprint", "chunk_no", "chunk"])

    return (
        docs.select(text_bytes(text_col).alias("body"))
        .mapInArrow(chunks, "n_bytes long, fingerprint long, chunk_no long, chunk binary")
        .groupBy("n_bytes", "fingerprint", "chunk_no")
        .agg((F.min("chunk") != F.max("chunk")).alias("differs"))
        .where("differs")
        .select("n_bytes", "fingerprint")
        .distinct()
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once blanks are deleted, and choose the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.  The row with the most characters in the
    original text stays, then the smallest id.  Null and empty texts are one
    group.  Of rows repeated under one id in a group, one is kept.  Other
    columns of the input are not read.
    """
    prints = written(text_fingerprints(docs, id_col, text_col), "text_fingerprints")
    key = ["n_bytes", "fingerprint"]
    groups = prints.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    repeated = prints.join(groups, key, "left_semi").select("doc_id").distinct()
    compared = docs.join(repeated, docs[id_col].eqNullSafe(repeated["doc_id"]), "left_semi")
    split = differing_texts(compared.select(F.col(text_col).alias("text")))
    # Texts that share a fingerprint but differ are told apart by their digest as well.
    marked = prints.join(split.withColumn("split", F.lit(True)), key, "left").withColumn(
        "variant", F.when(F.col("split"), F.col("text_sha256")).otherwise(""))
    key.append("variant")
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").alias("id")))
    stays = marked.groupBy(*key).agg(F.count("*").alias("group_size"), best.alias("best")).where("group_size > 1")
    same_row = Window.partitionBy("doc_id", *key).orderBy(F.desc("n_chars"))
    return (
        marked.withColumn("copy_no", F.row_number().over(same_row))
        .join(stays, key, "left")
        .withColumn("keep_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.id")))
        .select(
            "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy_no") == 1)).alias("kept"), "text_sha256",
        )
    )
