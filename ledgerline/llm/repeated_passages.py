"""Passages of documents that stand in the corpus before.

A window is a run of ``length`` consecutive words.  Every word of a window that also
starts earlier in the corpus goes; the first occurrence stays.

Hashing every window of a corpus would shuffle several times its size.  Equal windows
have the same least short run of words in them, their anchor, so only windows whose
anchor occurs in more than one place can repeat.  Anchors are counted first, one for
every eight words or so; then the windows of repeated anchors are hashed, and each
hash keeps its first place in the corpus.  Exact copies of a text are settled by the
text's hash alone.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranks import number_within
from ledgerline.llm.words import WordTable, window_hashes, word_tables
from ledgerline.session import work_dir

ANCHOR_WORDS = 6
# A place is the text's number and, in the low bits, the word in it.
PLACE_BITS = 26


def _anchored(table: WordTable, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows inside a text: their first word, their anchor, and where the anchor is."""
    runs = window_hashes(table.hashes, ANCHOR_WORDS)
    width, count = length - ANCHOR_WORDS + 1, max(0, len(table.hashes) - length + 1)
    least, reach = runs, 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    place = np.zeros(count, np.int64)
    for offset in range(width - 1, -1, -1):  # the leftmost of equal ones
        place[runs[offset:offset + count] == least[:count]] = offset
    first = np.arange(count)
    ends = np.repeat(table.word_from[1:], np.diff(table.word_from))[:count]
    inside = first + length <= ends
    return first[inside], least[:count][inside], (first + place)[inside]


def _anchors(length: int):
    """Anchors of each text; one that occurs again in its text has another owner there."""
    def run(batches):
        for batch in batches:
            hashes = batch.column(0).to_numpy()
            for table in word_tables(batch.column(1)):
                first, anchor, place = _anchored(table, length)
                new = np.ones(len(place), bool)
                new[1:] = place[1:] != place[:-1]
                anchor, row = anchor[new], np.searchsorted(table.word_from, first[new], side="right") - 1
                order = np.lexsort((anchor, row))
                anchor, row = anchor[order], row[order]
                again = np.zeros(len(row), bool)
                again[1:] = (row[1:] == row[:-1]) & (anchor[1:] == anchor[:-1])
                owner = hashes[table.first_row + row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(owner), pa.array(again)], ["anchor", "text_hash", "again"])
    return run


def _candidates(table: WordTable, length: int, anchors: list[np.ndarray | None]):
    """(row, first words within the text) of windows whose anchor repeats."""
    first, anchor, _ = _anchored(table, length)
    ends = np.searchsorted(first, table.word_from)
    for row, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        known = anchors[table.first_row + row]
        if known is not None and end > start:
            yield row, first[start:end][np.isin(anchor[start:end].view(np.int64), known)] - table.word_from[row]


def _lists(column: pa.Array) -> list[np.ndarray | None]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] if ok else None for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), column.is_valid().to_pylist(), strict=True)]


def _positions(column: pa.Array) -> list[np.ndarray | None]:
    """Word positions from lists of (cell, bits), each cell standing for 64 words."""
    cells, bits = column.values.field("cell").to_numpy(), column.values.field("bits").to_numpy()
    found, ends = [], column.offsets.to_numpy().tolist()
    for start, end, ok in zip(ends[:-1], ends[1:], column.is_valid().to_pylist(), strict=True):
        at = np.flatnonzero(np.unpackbits(bits[start:end].view(np.uint8), bitorder="little"))
        found.append(cells[start:end][at // 64] * 64 + at % 64 if ok else None)
    return found


def _windows(length: int):
    def run(batches):
        for batch in batches:
            numbers, anchors = batch.column(0).to_numpy(), _lists(batch.column(2))
            for table in word_tables(batch.column(1)):
                hashes = window_hashes(table.hashes, length)
                for row, starts in _candidates(table, length, anchors):
                    places = (numbers[table.first_row + row] << PLACE_BITS) + starts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[starts + table.word_from[row]].view(np.int64)), pa.array(places)], ["window", "place"])
    return run


def _kept(length: int):
    def run(batches):
        for batch in batches:
            copies, anchors, firsts = batch.column(2).to_pylist(), _lists(batch.column(3)), _positions(batch.column(4))
            texts, sizes, removed = [], [], []
            for table in word_tables(batch.column(1)):
                repeated = dict(_candidates(table, length, anchors))
                for row, (start, end) in enumerate(zip(table.word_from[:-1].tolist(), table.word_from[1:].tolist(), strict=True)):
                    at, count = table.first_row + row, end - start
                    words = (batch.column(1)[at].as_py() or "").encode().split()
                    gone = np.full(count, copies[at] and count >= length)
                    if row in repeated and not copies[at]:
                        starts = repeated[row]
                        if firsts[at] is not None:
                            starts = starts[~np.isin(starts, firsts[at])]
                        edges = np.zeros(count + 1, np.int64)
                        edges[starts] += 1
                        edges[starts + length] -= 1
                        gone = np.cumsum(edges[:-1]) > 0
                    texts.append(b" ".join(compress(words, (~gone).tolist())).decode())
                    sizes.append(count)
                    removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])
    return run


def without_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs``.

    ``text`` has the words that stay, joined by single spaces.  The corpus is in order
    of ``doc_id``, a null id first.  Words are split at white space and compared as they
    are.  A null text has no words.  Rows that repeat an id and text are one document;
    different texts of one id are different documents, in a fixed order.
    """
    work_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    owners = texts.groupBy("text_hash").agg(F.min(F.struct("doc_id"))["doc_id"].alias("owner")).checkpoint()
    numbered = number_within(owners, [], ["owner", "text_hash"], "number").checkpoint()

    anchors = texts.select("text_hash", "text").mapInArrow(_anchors(length), "anchor long, text_hash long, again boolean")
    owner = F.when(F.col("again"), F.bitwise_not("text_hash")).otherwise(F.col("text_hash"))
    repeated = (anchors.groupBy("anchor").agg(F.min(owner).alias("a"), F.max(owner).alias("b"))
                .where("a != b").select("anchor").checkpoint())
    by_text = (anchors.where("not again").select("anchor", "text_hash").join(repeated, "anchor")
               .groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors")).join(numbered, "text_hash").checkpoint())
    # Copies lose their text instead of their row: a filter on the owner would become a join
    # key, and the texts would be shuffled once for this join and once more for the last one.
    first_text = F.when(F.col("doc_id").eqNullSafe(F.col("owner")), F.col("text"))
    windows = (texts.join(by_text, "text_hash").select("number", first_text.alias("text"), "anchors")
               .mapInArrow(_windows(length), "window long, place long"))
    firsts = (windows.groupBy("window").agg(F.min("place").alias("place"))
              .groupBy(F.shiftright("place", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
              .groupBy(F.shiftright("cell", PLACE_BITS - 6).alias("number"))
              .agg(F.collect_list(F.struct(F.col("cell").bitwiseAND((1 << PLACE_BITS - 6) - 1).alias("cell"), "bits")).alias("firsts")))
    known = (numbered.join(by_text.select("number", "anchors"), "number", "left").join(firsts, "number", "left")
             .select("text_hash", "owner", "anchors", "firsts"))
    # No checkpoint here: both joins of the texts then share one shuffle of them.
    return (texts.join(known, "text_hash")
            .select("doc_id", "text", (~F.col("doc_id").eqNullSafe(F.col("owner"))).alias("copy"), "anchors", "firsts")
            .mapInArrow(_kept(length), f"doc_id {id_type}, n_words long, n_removed long, text string"))
