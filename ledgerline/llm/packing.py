"""Documents packed into token windows of one length.

Long documents are cut into full windows; what is left of each document is one
piece shorter than a window.  Lengths are matched in three steps that see only the
histogram of lengths, which has as many entries as a window has tokens:

1. Combinations of up to three lengths that fill a window exactly are enumerated,
   and non-negative least squares finds how often to use each.
2. The solution is rounded down to what the histogram holds, and one more greedy
   pass over the combinations uses what rounding left.
3. The remaining pieces are packed greedily: the longest one opens a window, and the
   longest that still fits follows until none does.  Only these windows are padded.

A piece's place then follows from its length and its number among the pieces of
that length.  Pieces are numbered where they are made, so neither texts nor ids move.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.token_ids import word_encoder
from ledgerline.session import work_dir

# Second lengths tried with each first length; the third follows.
SECOND_LENGTHS = 48
STEPS = 300
# Counts per task and length are sent to every executor up to this number; beyond, pieces are joined by shuffle.
BROADCAST_COUNTS = 1_000_000

_PIECE = {"start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "task": "long", "nth": "long", "ids": "array<int>"}


def combinations(window: int) -> np.ndarray:
    """Rows of three lengths, 0 for none, that add up to ``window``."""
    first = np.arange(1, window)
    found = {(window, 0, 0)} | {(max(a, window - a), min(a, window - a), 0) for a in first.tolist()}
    for second in np.unique(np.linspace(1, window, SECOND_LENGTHS, dtype=int)).tolist():
        for offset in (0, 1):
            third = window - first - second - offset
            for a, c in zip(first[third > 0].tolist(), third[third > 0].tolist(), strict=True):
                found.add(tuple(sorted((a, second + offset, c), reverse=True)))
    return np.array(sorted(found, reverse=True))


def repeat_counts(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to use each
    combination so that the lengths used come closest to ``histogram``."""
    target = np.append(0.0, histogram[1:])  # entry 0 stands for no length
    times = np.full(len(combos), histogram.sum() / max(1, len(combos)) + 1e-9)
    wanted = target[combos].sum(1)
    for _ in range(STEPS):
        used = np.bincount(combos.ravel(), np.repeat(times, 3), len(target))
        used[0] = 0
        times *= wanted / np.maximum(used[combos].sum(1), 1e-12)
    return times


def packing_plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Place pieces by length and number; ``histogram[n]`` counts pieces of length n.

    Returns runs (length, first, end, sequence of the first, offset): the pieces
    ``first`` to ``end`` of a length start at ``offset`` of consecutive sequences."""
    window, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    combos = combinations(window)
    times = np.floor(repeat_counts(combos, left)).astype(np.int64)
    taken, runs, sequence = np.zeros_like(left), [], 0

    def place(lengths: list[int], count: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths if count else []:
            runs.append((n, int(taken[n]), int(taken[n]) + count, sequence, offset))
            taken[n] += count
            left[n] -= count
            offset += n
        sequence += count

    for limit in (times, None):
        for i in np.argsort(-times, kind="stable").tolist():
            lengths = [n for n in combos[i].tolist() if n]
            most = min(int(left[n]) // lengths.count(n) for n in lengths)
            place(lengths, most if limit is None else min(most, int(limit[i])))
    while left.any():
        lengths, rest, spare = [], window, left.copy()
        while len(fitting := np.flatnonzero(spare[:rest + 1])):
            n = int(fitting[-1])
            lengths.append(n)
            spare[n] -= 1
            rest -= n
        place(lengths, min(int(left[n]) // lengths.count(n) for n in set(lengths)))
    return runs


def _pieces(path: str, window: int, end_id: int, with_ids: bool):
    """Full windows of each document, and its rest, numbered by length within the task."""
    def run(batches):
        task, made = TaskContext.get().partitionId(), [0] * (window + 1)
        encode, end = word_encoder(path).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, found, documents = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    rows.append(row)
                    found.append((start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total, task, made[length]))
                    made[length] += 1
                documents.append(ids if with_ids else b"")
            columns = [pa.array(c) for c in np.array(found, np.int64).reshape(-1, 6).T]
            if with_ids:
                ends = np.concatenate(([0], np.cumsum([piece[1] for piece in found]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(documents), "<i4"))))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                                             ["doc_id", *_PIECE][:len(columns) + 1])
    return run


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = 2048, end_id: int = 1,
                     with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``, and its token ``ids`` if asked for.

    A document is the ids of its text and ``end_id``; a null text has ``end_id``
    alone.  Each id lies in one piece.  ``sequence_id`` names the window that holds
    the piece from ``offset`` on; what a window lacks at its end is padding.  Equal rows
    and rows that repeat an id are packed each for itself; a null id is kept.
    ``tokenizer_path`` must be readable on every executor and defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    work_dir(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kinds = [f"{name} {kind}" for name, kind in _PIECE.items() if with_ids or name != "ids"]
    pieces = docs.select("doc_id", "text").mapInArrow(
        _pieces(path, window, end_id, with_ids), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(kinds)}").checkpoint()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (pieces.groupBy("length", "task").agg(F.count("*").alias("made"))
             .select("length", "task", "made", F.coalesce(F.sum("made").over(before), F.lit(0)).alias("earlier")).checkpoint())
    histogram = np.zeros(window + 1, np.int64)
    for length, count in tasks.groupBy("length").agg(F.sum("made")).collect():
        histogram[length] = count
    places = spark.createDataFrame(packing_plan(histogram), "run_length long, first long, end long, sequence long, offset long")
    number = F.col("earlier") + F.col("nth")
    here = (F.col("length") == F.col("run_length")) & (number >= F.col("first")) & (number < F.col("end"))
    earlier = tasks.drop("made")
    if tasks.count() <= BROADCAST_COUNTS:
        earlier = F.broadcast(earlier)
    # The plan has a few runs for each length of a window, whatever the number of pieces.
    return pieces.join(earlier, ["length", "task"]).join(F.broadcast(places), here).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset",
        *["ids"] * with_ids)
