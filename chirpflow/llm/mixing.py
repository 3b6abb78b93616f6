"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal size.  With weight w, block j (from
0) is released at slot floor(j / w) and due by slot ceil((j + 1) / w); the
earliest deadline among the released blocks goes first.  At every slot each
source is then less than one block away from its share.  Weights are whole
parts of PERIOD, so the schedule repeats and a block's slot is arithmetic
on one period, which is all that is ever simulated.

Where there are many sources, the smaller ones are gathered in pools.  A pool
is scheduled inside by the same rules, and the result is cut into blocks as
one source with the weights of its members together.  Pools are gathered in
larger pools until few enough are left.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.tables import written

PERIOD = 10_000
# Sources and pools that are scheduled together at the top.
MAX_SOURCES = 256
# Where there are more, so many of the largest stay out of pools; a pool has about POOL members.
LARGEST, POOL = 128, 64
# Members of a pool run out at about the same time, so that its weight is right until its end: kinds of that time.
TIMES = 32
# Small sources are lifted: a source's weight is its size to this power.
TEMPER = 0.7
BLOCK_BYTES = 1 << 16
# A source is cut into this many runs of documents whose sizes are summed separately.
RUNS = 1 << 10
FILE_BYTES = 256 << 20


def whole_shares(weights: dict, period: int = PERIOD) -> dict:
    """Weights as whole parts of ``period``, at least one each, by largest remainder."""
    total = sum(weights.values())
    free = period - len(weights)
    exact = {k: free * w / total for k, w in weights.items()}
    shares = {k: 1 + int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: int(exact[k]) - exact[k])[: period - sum(shares.values())]:
        shares[k] += 1
    return shares


def period_slots(shares: dict, blocks: dict | None = None) -> dict[object, list[int]]:
    """Slots of each source's blocks within one period, earliest deadline first; ends early with the first source that has no more ``blocks``."""
    period = sum(shares.values())
    released = defaultdict(list, {0: list(shares)})
    slots: dict = {k: [] for k in shares}
    names, due = list(shares), []
    rank = {k: i for i, k in enumerate(names)}
    for slot in range(period):
        for k in released.pop(slot, ()):
            heapq.heappush(due, (-(-(len(slots[k]) + 1) * period // shares[k]), rank[k]))
        _, i = heapq.heappop(due)
        k = names[i]
        slots[k].append(slot)
        if blocks and len(slots[k]) == blocks[k]:
            break
        if len(slots[k]) < shares[k]:
            released[max(slot + 1, len(slots[k]) * period // shares[k])].append(k)
    return slots


def phases(weights: dict, sizes: dict, block: int) -> list[tuple]:
    """Periods to follow until every block is placed.

    When a source runs out, the others share its weight in proportion and a
    new phase starts.  Rows: source, first block, end block, first slot,
    blocks and slots per period, slots of one period, size of all that comes
    before the phase.  Only the last block of a phase can be a partial one.
    """
    left = {k: -(-n // block) for k, n in sizes.items() if n > 0}
    done = dict.fromkeys(left, 0)
    first_slot, before, plan = 0, 0, []
    while left:
        shares = whole_shares({k: weights[k] for k in left})
        slots = period_slots(shares, left)
        if any(len(slots[k]) == n for k, n in left.items()):
            length = sum(map(len, slots.values()))
        else:
            length = 1 + min((n - 1) // shares[k] * PERIOD + slots[k][(n - 1) % shares[k]] for k, n in left.items())
        start = before
        before += length * block
        for k in list(left):
            turns = length // PERIOD * shares[k] + sum(s < length % PERIOD for s in slots[k])
            if turns:
                plan.append((k, done[k], done[k] + turns, first_slot, shares[k], PERIOD, slots[k][:turns], start))
            done[k] += turns
            left[k] -= turns
            if not left[k]:
                before -= done[k] * block - sizes[k]
                del left[k]
        first_slot += length
    return plan


PLAN = "source string, first_block long, end_block long, first_slot long, share long, period long, slots array<int>, start long"


def _pool_plans(block: int):
    def plan(members: pa.Table) -> pa.Table:
        names = members["source"].to_pylist()
        rows = phases(dict(zip(names, members["weight"].to_pylist())), dict(zip(names, members["size"].to_pylist())), block)
        kinds = [pa.string(), *[pa.int64()] * 5, pa.list_(pa.int32()), pa.int64(), pa.string()]
        columns = [*(zip(*rows) if rows else [()] * 8), members["pool"].to_pylist()[:1] * len(rows)]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in PLAN.split(", ")] + ["pool"])

    return plan


def _pooled(sources: DataFrame, level: int) -> DataFrame:
    """All but the largest sources with their pool: source, size, weight, pool."""
    largest = F.broadcast(sources.orderBy(F.desc("size"), "source").limit(LARGEST).select("source"))
    time = F.log(F.col("size") / F.col("weight"))
    rest = sources.join(largest, "source", "left_anti").withColumn("time", time)
    low, high = rest.agg(F.min("time"), F.max("time")).first()
    rest = rest.withColumn("time", F.floor((F.col("time") - low) / max(high - low, 1e-9) * TIMES).cast("int"))
    parts = rest.groupBy("time").agg(F.ceil(F.count("*") / POOL).alias("parts"))
    part = F.pmod(F.xxhash64("source"), F.col("parts"))
    return rest.join(F.broadcast(parts), "time").select("source", "size", "weight", F.concat_ws("/", F.lit(level), "time", part).alias("pool"))


def _at(place: Column, block: int) -> tuple[Column, Column]:
    """Whether a row of PLAN holds a place of its source, and the slot it gives to it."""
    at = F.floor(place / block)
    turn = at - F.col("first_block")
    slot = F.col("first_slot") + F.floor(turn / F.col("share")) * F.col("period") + F.get("slots", (turn % F.col("share")).cast("int"))
    return (at >= F.col("first_block")) & (at < F.col("end_block")), slot


def mix_sources(docs: DataFrame, weights: dict | None = None, size: Column | None = None,
                block: int = BLOCK_BYTES, source_col: str = "source", id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Give every row its place in an order that follows the target weights.

    Rows without a source form one source.  A source's weight is its size to
    the power of TEMPER.  ``weights`` sets positive weights of some sources
    relative to each other; together they keep the share they would have
    without it.  ``size`` is what weights apply to (a positive whole number
    per row, one if not given) and ``block`` the size of a block.  Documents
    of a source come in a random order that depends on ``seed`` and the id.

    Returns ``doc`` (the input row), ``slot`` and ``place``; sort by the last
    two.  Every row appears once: a source that runs out leaves, and the
    others share its weight.  A document belongs to the block in which it
    starts.
    """
    weights = weights or {}
    if len(weights) >= MAX_SOURCES or any(w <= 0 for w in weights.values()):
        raise ValueError(f"weights must be positive and fewer than {MAX_SOURCES}")
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source"),
        (F.lit(1) if size is None else size).cast("long").alias("size"), order.alias("order"))
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", F.pow("size", F.lit(TEMPER)))
    if weights:
        given = spark.createDataFrame([(f"={k}", float(w)) for k, w in weights.items()], "source string, given double")
        sources = sources.join(F.broadcast(given), "source", "left")
        both = sources.where("given is not null").agg(F.sum("weight"), F.sum("given")).first()
        scale = both[0] / both[1] if both[1] else 1.0
        sources = sources.select("source", "size", F.coalesce(F.col("given") * scale, "weight").alias("weight"))
    top = sources.orderBy(F.desc("size"), "source").limit(MAX_SOURCES + 1).collect()
    pools = []
    if len(top) > MAX_SOURCES:
        sources = written(sources, "sources")
    while len(top) > MAX_SOURCES:
        members = written(_pooled(sources, len(pools)), "pool_members")
        # A set number of tasks: the table is small, but planning takes its time.
        members = members.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "pool")
        pools.append(written(members.groupBy("pool").applyInArrow(_pool_plans(block), f"{PLAN}, pool string"), "pool_plans"))
        made = members.groupBy(F.col("pool").alias("source")).agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
        sources = written(sources.join(members, "source", "left_anti").unionByName(made), "sources")
        top = sources.orderBy(F.desc("size"), "source").limit(MAX_SOURCES + 1).collect()
    # Only sources at the top can be large; they are cut into runs whose sizes are summed separately.
    large = F.broadcast(spark.createDataFrame([(r["source"], RUNS) for r in top], "source string, runs int"))
    rows = rows.join(large, "source", "left").withColumn("run", F.pmod("order", F.coalesce("runs", F.lit(1)))).drop("runs")
    runs = rows.join(large, "source", "left_semi").groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    offsets = runs.select("source", "run", (F.sum("run_size").over(Window.partitionBy("source").orderBy("run")) - F.col("run_size")).alias("before"))
    offsets = spark.createDataFrame(offsets.collect(), "source string, run long, before long")
    within = Window.partitionBy("source", "run").orderBy("order", "size")
    placed = rows.withColumn("place", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    # Both tables are bounded: MAX_SOURCES * RUNS offsets, and at most MAX_SOURCES periods.
    placed = placed.join(F.broadcast(offsets), ["source", "run"], "left")
    placed = placed.select("doc", "source", (F.coalesce("place", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("place"))
    for plan in pools:
        holds, slot = _at(F.col("place"), block)
        inner = F.col("start") + (slot - F.col("first_slot")) * block + F.col("place") % block
        plan = plan.withColumnRenamed("source", "member")
        placed = placed.join(plan, (F.col("source") == F.col("member")) & holds, "left").select(
            "doc", F.coalesce("pool", "source").alias("source"), F.coalesce(inner, "place").alias("place"))
    plan = phases({r["source"]: r["weight"] for r in top}, {r["source"]: r["size"] for r in top}, block)
    schedule = spark.createDataFrame(plan, PLAN).withColumnRenamed("source", "member")
    holds, slot = _at(F.col("place"), block)
    placed = placed.join(F.broadcast(schedule), (F.col("source") == F.col("member")) & holds)
    return placed.select("doc", slot.cast("long").alias("slot"), "place")


def in_order(mixed: DataFrame, slots: int, slots_per_file: int) -> DataFrame:
    """The input rows of ``mix_sources`` laid out in their mixed order, one run of slots after another."""
    files = max(1, -(-slots // slots_per_file))
    file_no = F.least(F.floor(F.col("slot") / slots_per_file), F.lit(files - 1)).cast("int")
    return mixed.repartitionById(files, file_no).sortWithinPartitions("slot", "place").select("doc.*")
