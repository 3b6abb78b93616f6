"""How quality filters interact: what each removes after the others, in every order.

Documents are counted per combination of filters that they fail.  A Gray
code then walks through all subsets of the filters, switching one filter at
a time; each combination keeps the number of active filters it fails, so
the documents that survive a subset are known after one small update.  Any
step of any order is the difference between two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
# Counted for every combination of failures: all documents, good ones, toxic ones.
TALLIES = ["n", "good", "toxic"]
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def survivors_by_subset(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of filters, from the tallies of each combination of failures.

    Row ``m`` of ``cells`` holds the tallies of the documents failing exactly
    the filters in the bits of ``m``; row ``s`` of the result those of the
    documents that fail no filter of ``s``.
    """
    masks = np.arange(len(cells))
    active = np.zeros(len(cells), np.int64)
    alive = cells.sum(axis=0)
    states = np.zeros_like(cells)
    states[0] = alive
    subset = 0
    for step in range(1, len(cells)):
        bit = step & -step
        subset ^= bit
        failing = masks & bit > 0
        if subset & bit:
            alive = alive - cells[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        else:
            active[failing] -= 1
            alive = alive + cells[failing & (active == 0)].sum(axis=0)
        states[subset] = alive
    return states


def audit_orders(cells: np.ndarray, names: str) -> Iterator[tuple]:
    """One row per order of the filters and step: the columns of ``AUDIT_SCHEMA`` after the part."""
    states = survivors_by_subset(cells)
    everything = len(cells) - 1
    kept = states[:, 0].tolist()
    steps = []
    shapley = [0] * len(names)
    for order in permutations(range(len(names))):
        applied = 0
        for step, f in enumerate(order, 1):
            before, applied = applied, applied | 1 << f
            shapley[f] += kept[before] - kept[applied]
            steps.append((order, step, f, before, applied))
    for order, step, f, before, applied in steps:
        removed, good, toxic = (states[before] - states[applied]).tolist()
        failing = kept[0] - kept[1 << f]
        alone = kept[everything ^ 1 << f] - kept[everything]
        yield "".join(names[i] for i in order), step, kept[applied], removed, failing - removed, alone, good, toxic, shapley[f]


def text_failures(text: Column) -> dict[str, Column]:
    """Text filters by name, true where a text fails: A few words, B repetitive, C many capitals, D symbols."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, part_col: str) -> tuple[DataFrame, str]:
    """Count the documents of each part by the filters they fail; also gives the filters' letters in bit order.

    The last filter, E, is failed by every text that a smaller id has too.
    Copies are counted per text before they meet, so a text that a large
    share of the documents repeats is no burden to one task.
    """
    failures = text_failures(F.col("text"))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    source = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marked = source.select("doc_id", "part", F.sha2("text", 256).alias("digest"), mask.alias("mask")).join(marks, "doc_id", "left")
    kind = ["digest", "mask", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")]
    per_id = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # A null id is not smaller than any other and no other is smaller than it.
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    per_text = per_id.groupBy("digest", "mask", "part", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(known).alias("first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    lowest = per_text.groupBy("digest").agg(F.min("first.doc_id").alias("lowest"))
    own = F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.n")).otherwise(0) + F.col("unnamed")
    split = per_text.join(lowest, "digest").withColumn("own", own)
    last = 1 << len(failures)
    sides = F.explode(F.array(F.struct(F.col("mask").alias("mask"), F.col("own").alias("n")),
                              F.struct((F.col("mask") + last).alias("mask"), (F.col("n") - F.col("own")).alias("n"))))
    counted = split.select("part", "good", "toxic", sides.alias("side")).groupBy("part", "side.mask").agg(
        F.sum("side.n").alias("n"), F.sum(F.col("side.n") * F.col("good")).alias("good"), F.sum(F.col("side.n") * F.col("toxic")).alias("toxic"))
    return counted, "".join([*failures, "E"])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """Report what each text filter removes at every place of every order, per part of the documents.

    Returns, per part, order and step: the documents ``kept`` after it and
    ``removed`` by it, those failing its filter that were removed earlier
    (``redundant``), those failing no other filter (``unique_fails``), the
    removed ones labelled good or toxic, and ``shapley``, the filter's
    removals summed over all orders.  Divided by the number of orders it is
    the filter's fair share of all removals.

    Null texts count as empty and null parts as the empty string.  Repeated
    rows count each; rows repeated under one id are no copies of each other.
    Of labels repeated for one id, the greatest counts.  Other columns are
    not read.  An empty table gives no rows.
    """
    cells, names = failure_cells(docs, labels, part_col)
    per_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *TALLIES)).alias("cells"))
    columns = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((1 << len(names), len(TALLIES)), np.int64)
                for cell in row["cells"]:
                    counts[cell["mask"]] = [cell[t] for t in TALLIES]
                found = zip(*audit_orders(counts, names))
                parts = [row["part"]] * len(names) * factorial(len(names))
                values = [pa.array(parts, pa.string()), *map(pa.array, found)]
                values[2] = values[2].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(values, names=columns)

    return per_part.mapInArrow(audit, AUDIT_SCHEMA)
