"""Shards of near-equal size that keep groups of documents together.

Groups go from the largest to the smallest to the least-loaded shard
(longest-processing-time scheduling).  Groups of about the same size are
interchangeable, so the schedule needs only how many groups each size class has:
a table whose size is bounded by the number of classes, not by the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranks import number_within
from ledgerline.session import work_dir

# Sizes that agree in so many leading bits are one class: at most 2**10 classes for
# each power of two, and sizes within 0.1 % of each other.
CLASS_BITS = 11


def schedule(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal out groups; ``classes`` has (class, groups, bytes), the result
    (class, first group, end, shard) with groups numbered from 0 in each class.

    Each step gives the least-loaded shard as many groups as lift it to the next
    shard's load; level shards get equal numbers at once, so the steps depend on
    the number of shards and classes alone."""
    heap = [(0.0, shard) for shard in range(shards)]
    runs = []
    for size_class, groups, total in sorted(classes, reverse=True):
        at, mean = 0, total / groups
        while at < groups:
            load, shard = heapq.heappop(heap)
            most = max(heap)[0] if heap else load
            each = (groups - at) // shards
            if most - load < mean and each:
                heapq.heappush(heap, (load, shard))
                for shard in range(shards):
                    runs.append((size_class, at, at + each, shard))
                    at += each
                heap = [(load + each * mean, shard) for load, shard in heap]
                continue
            lift = int((heap[0][0] - load) // mean) if heap else groups
            more = min(groups - at, max(1, lift))
            runs.append((size_class, at, at + more, shard))
            at += more
            heapq.heappush(heap, (load + more * mean, shard))
    return runs


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one.  Rows of equal text share a
    shard; a null text counts as an empty one.  ``slot`` numbers the rows of a
    shard from 0 in order of ``doc_id`` without gaps; a null or repeated id is an
    ordinary one.  A group larger than an even share fills a shard of its own.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = ["text_hash", "text_crc32", "size"]
    sized = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        (F.octet_length(text) + F.lit(1)).cast("long").alias("size")).checkpoint()
    spare = F.greatest(F.length(F.bin("bytes")) - CLASS_BITS, F.lit(0))
    groups = (sized.groupBy(*key).agg(F.sum("size").alias("bytes")).withColumn("spare", spare)
              .withColumn("size_class", F.expr("shiftleft(shiftright(bytes, spare), spare)")).drop("spare").checkpoint())
    numbered = number_within(groups, ["size_class"], key, "position").checkpoint()
    classes = numbered.groupBy("size_class").agg(F.count("*"), F.sum("bytes")).collect()
    runs = docs.sparkSession.createDataFrame(schedule([tuple(x) for x in classes], shards),
                                             "run_class long, first long, end long, shard int")
    in_run = (F.col("size_class") == F.col("run_class")) & F.col("position").between(F.col("first"), F.col("end") - 1)
    placed = numbered.join(runs, in_run).select(*key, "shard").checkpoint()
    return number_within(sized.join(placed, key).select("doc_id", "size", "text_crc32", "shard"),
                         ["shard"], ["doc_id", "text_crc32"], "slot")
