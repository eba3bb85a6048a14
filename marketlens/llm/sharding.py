"""Spread rows over shards of nearly equal size, keeping groups together.

Groups are placed by longest processing time: the largest first, each into the
shard with the least so far. Only a histogram of group sizes is placed this way:
groups of one size are alike, so it is enough to know how many of them each shard
takes. Groups then find their shard by their rank among those of their size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tasks import join_groups, numbered, with_row

EXACT_BITS = 12  # leading bits of a group's size that its class keeps


def size_class(size: Column) -> Column:
    """The size with all but its leading bits cleared: exact below 4096, within 1/2048 above.

    There are at most 2048 classes for each doubling of the size, so their number
    doesn't follow the number of rows.
    """
    cleared = F.greatest(F.length(F.bin(size)) - EXACT_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, cleared), cleared)


def deal(loads: list[int], groups: int, size: int) -> list[int]:
    """How many of ``groups`` groups of one size each shard takes, always the least loaded one next.

    Shards are first filled up to the highest level that whole groups allow, in
    one step however many groups there are; the heap places the rest. Ties go to
    the lower shard.
    """
    taken = [0] * len(loads)
    if groups > len(loads):
        low, high = min(loads), min(loads) + groups * size
        while low < high:
            level = (low + high + 1) // 2
            if sum(max(0, level - load) // size for load in loads) <= groups:
                low = level
            else:
                high = level - 1
        taken = [max(0, low - load) // size for load in loads]
    heap = [(load + n * size, shard) for shard, (load, n) in enumerate(zip(loads, taken))]
    heapq.heapify(heap)
    for _ in range(groups - sum(taken)):
        load, shard = heap[0]
        taken[shard] += 1
        heapq.heapreplace(heap, (load + size, shard))
    return taken


def place_sizes(histogram: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Place (class, groups, their total size), largest class first.

    Returns for each class the ranks at which the share of each shard ends.
    """
    loads, places = [0] * shards, []
    for kind, groups, total in sorted(histogram, reverse=True):
        taken = deal(loads, groups, max(1, round(total / groups)))
        loads = [load + n * total // groups for load, n in zip(loads, taken)]
        places.append((kind, [sum(taken[:i + 1]) for i in range(shards)]))
    return places


def shard_rows(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0), to every row.

    ``group`` names the column whose equal values must share a shard, without
    nulls; ``size`` a column of whole numbers from 1. Shards differ by about one
    small group, unless a single group is larger than an even share, which it then
    has nearly for itself. Repeated rows are separate rows of one group. Other
    columns are kept, but for any named shard or slot. An empty table gives an
    empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = with_row(rows.drop("shard", "slot"))
    groups = with_row(rows.groupBy(group).agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
                      .withColumn("_class", size_class(F.col("_size"))))
    histogram = groups.groupBy("_class").agg(F.count("*"), F.sum("_size")).collect()
    places = rows.sparkSession.createDataFrame(place_sizes([tuple(r) for r in histogram], shards),
                                               "_class long, _ends array<long>")
    placed = numbered(groups, "_class").join(F.broadcast(places), "_class").select(
        group, "_rows", F.size(F.filter("_ends", lambda end: end <= F.col("_at"))).alias("shard"))
    sharded = join_groups(rows, placed, group, "_rows").drop("_rows")
    return numbered(sharded, "shard").withColumnRenamed("_at", "slot").drop("_row")
