"""Benchmark items that turn up in training documents, exactly or edited.

Runs of three words that an item has and that chance would hardly produce are its
seeds.  A document is aligned with an item (Smith-Waterman, on words) around each
place where it holds one of the item's seeds; the score is the alignment's share of
the best the item could reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import NOT_ALPHANUMERIC, window_hashes, word_tables
from ledgerline.session import work_dir

SEED_WORDS = 3
# A seed's words, drawn at random from all documents, come together less often than this.
RARE = 1e-7
# Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
MIN_SCORE = 0.5


def _word_lists(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for table in word_tables(pa.array(texts, pa.large_string()), fold_case=True, separators=NOT_ALPHANUMERIC):
        found += [table.hashes[a:b] for a, b in zip(table.word_from[:-1].tolist(), table.word_from[1:].tolist(), strict=True)]
    return found


def _positions(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` are in the sorted array ``known``: (index in values, index in known)."""
    if not len(known):
        return np.zeros(0, int), np.zeros(0, int)
    maybe = np.zeros(1 << 20, bool)
    maybe[known >> np.uint64(44)] = True
    near = np.flatnonzero(maybe[values >> np.uint64(44)])
    at = np.minimum(np.searchsorted(known, values[near]), len(known) - 1)
    same = known[at] == values[near]
    return near[same], at[same]


def _count_words(known: np.ndarray):
    """Occurrences of the ``known`` words, and under -1 of all words."""
    def run(batches):
        counts, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for table in word_tables(batch.column(0), fold_case=True, separators=NOT_ALPHANUMERIC):
                counts += np.bincount(_positions(known, table.hashes)[1], minlength=len(known))
                total += len(table.hashes)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, held)), pa.array(np.append(total, counts[held]))], ["word", "n"])
    return run


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment (match 1, mismatch and gap -1): score, and the end in ``words``."""
    place = np.arange(len(words) + 1)
    above, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, 1, -1))
        above = np.maximum.accumulate(row + place) - place  # gaps in the item
        at = int(above.argmax())
        if above[at] > best:
            best, end = int(above[at]), at
    return best, end


def _matches(items: list[tuple[object, np.ndarray]], seeds: np.ndarray, owners: np.ndarray, offsets: np.ndarray,
             min_score: float, item_type: pa.DataType):
    """``seeds`` is sorted; ``owners`` and ``offsets`` say which item has each seed, and where."""
    def run(batches):
        for batch in batches:
            for table in word_tables(batch.column(1), fold_case=True, separators=NOT_ALPHANUMERIC):
                place, _ = _positions(seeds, window_hashes(table.hashes, SEED_WORDS))
                if not len(place):
                    continue
                windows = window_hashes(table.hashes, SEED_WORDS)[place]
                row = np.searchsorted(table.word_from, place, side="right") - 1
                inside = place + SEED_WORDS <= table.word_from[row + 1]
                found: dict[tuple[int, int], set[int]] = {}
                for at, r, first, last in zip(place[inside].tolist(), row[inside].tolist(),
                                              np.searchsorted(seeds, windows[inside]).tolist(),
                                              np.searchsorted(seeds, windows[inside], side="right").tolist(), strict=True):
                    for k in range(first, last):
                        item = int(owners[k])
                        # Where the item would begin; nearby beginnings share one alignment.
                        found.setdefault((r, item), set()).add((at - int(offsets[k])) // max(8, len(items[item][1])))
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for (r, item), begins in found.items():
                    start, end = int(table.word_from[r]), int(table.word_from[r + 1])
                    words = items[item][1]
                    step = max(8, len(words))
                    for begin in begins:
                        low = max(start, begin * step - step // 2)
                        region = table.hashes[low:min(end, begin * step + 3 * step)]
                        score, stop = align(words, region)
                        if score >= min_score * len(words) and score / len(words) > best.get((r, item), (0,))[0]:
                            back = align(words[::-1], region[:stop][::-1])[1]
                            best[r, item] = (score / len(words), low + stop - back - start, low + stop - start)
                if best:
                    rows = pa.array([table.first_row + r for r, _ in best], pa.int64())
                    score, first, end = zip(*best.values(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), pa.array([items[i][0] for _, i in best], item_type), pa.array(score, pa.float64()),
                         pa.array(first, pa.int64()), pa.array(end, pa.int64())],
                        ["doc_id", "item_id", "score", "first_word", "end_word"])
    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, first_word, end_word`` for each document row and
    benchmark item (``item_id, text``) that align with at least ``min_score``.

    ``score`` is 1 for an item that stands in the document word for word; words are
    runs of letters and digits without regard to case (A-Z), numbered from 0.  Items
    with fewer than three words, and null texts on either side, match nothing.  Equal
    rows are reported each; a null id is kept.  A large benchmark is searched in blocks.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = benchmark.where("text is not null").select("item_id", "text").distinct()
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, score double, first_word long, end_word long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        lists = _word_lists(part["text"].to_pylist())
        items = [(i, words) for i, words in zip(part["item_id"].to_pylist(), lists, strict=True) if len(words) >= SEED_WORDS]
        if not items:
            continue
        known = np.unique(np.concatenate([words for _, words in items]))
        counts = dict(docs.select("text").mapInArrow(_count_words(known), "word long, n long").groupBy("word").agg(F.sum("n")).collect())
        share = np.array([counts.get(i, 0) for i in range(len(known))]) / max(1, counts.get(-1, 0))
        odds = [share[np.searchsorted(known, words)] for _, words in items]
        rows = []
        for i, ((_, words), p) in enumerate(zip(items, odds, strict=True)):
            together = p[:-2] * p[1:-1] * p[2:]
            # An item of common words alone is sought by its rarest run.
            rare = np.flatnonzero(together <= max(RARE, together.min()))
            rows.append((window_hashes(words, SEED_WORDS)[rare], np.full(len(rare), i), rare))
        seeds, owners, offsets = (np.concatenate(x) for x in zip(*rows, strict=True))
        order = np.argsort(seeds, kind="stable")
        found = found.union(docs.select("doc_id", "text").mapInArrow(
            _matches(items, seeds[order], owners[order], offsets[order], min_score, part.schema.field("item_id").type), schema))
    return found
