"""Near-duplicate groups by 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints within ``max_bits`` = 4 differ by at most 2 bits in their
lower half or at most 1 bit in their upper half.  Each distinct fingerprint
is filed under every value within one bit of each half: values two bits
apart then meet in a common entry.  Entries that share a value are compared
over all 64 bits, and the links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.components import connected_components
from chirpflow.llm.tables import map_batches, text_bytes, written

SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def simhash(text: bytes, words: int = 4) -> int:
    """Fingerprint of a text: a bit is set when it is set in over half of the shingles' hashes.

    Letters A to Z are lower-cased and words are parted by ASCII blanks.  A
    text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    tokens = text.translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    if len(tokens) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        starts = [0, *(ends[:-words] + 1).tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[words - 1:].tolist())]
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(_BITS[2 * counts > len(hashes)].sum())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    source = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("body"))
    schema = StructType(source.schema.fields[:1]).add("fingerprint", "long")

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([simhash(b, words) for b in batch.column(1).to_pylist()], dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=schema.names)

    return map_batches(source, hashed, schema)


def _group_links(values: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect the fingerprints of one entry, one per newly reached value instead of all pairs."""
    rest = np.unique(values)
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            centre, reached = reached[0], reached[1:]
            near = np.bitwise_count(rest ^ centre) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.stack([np.full(len(found), centre), found])
                reached = np.concatenate([reached, found])


def _links(max_bits: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read entries sorted by key; an entry may go on in the next batch."""
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def solved(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
            size = ends - starts
            pair = starts[size == 2]
            near = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= max_bits]
            links = [np.stack([values[near], values[near + 1]])]
            for s, e in zip(starts[size > 2], ends[size > 2]):
                links.extend(_group_links(values[s:e], max_bits))
            left, right = np.concatenate(links, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["left", "right"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield solved(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield solved(keys, values)

    return over


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``left``, ``right``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds one ``fingerprint`` per row.  Chains of links keep
    every connection, but a group of many near copies does not yield all of
    its pairs.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4: beyond that the one-bit entries would miss links")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32)])
    fp = F.col("fingerprint")
    lower, upper = fp.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fp, 32).bitwiseOR(F.lit(1 << 32))
    entries = distinct.select(F.array(lower, upper).alias("halves"), "fingerprint").select(
        F.explode("halves").alias("half"), "fingerprint").select(F.explode(flips).alias("flip"), "half", "fingerprint")
    return (
        entries.select(F.col("half").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_links(max_bits), "left long, right long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id that can be reached.
    Null, empty and blank texts have fingerprint zero and link like others.
    Other columns of the input are not read.
    """
    prints = written(fingerprints(docs, id_col, text_col, words), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    linked = connected_components(fingerprint_links(distinct, max_bits), "left", "right").withColumnRenamed("node", "fingerprint")
    named = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
