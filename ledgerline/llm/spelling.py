"""Spelling variants: words one letter apart, led back to their common form.

Two words are one letter apart if they agree before and after one place, where one of
them has a letter more or both have different ones.  Beginnings are nodes of a trie,
endings are nodes of a trie of the reversed words.  With both tries' nodes numbered, a
word is a few pairs (beginning, ending): one for every letter that can be skipped, and
one for every gap where another word may have a letter more.  Words that meet in a pair
are neighbours, without any comparison of texts, and every neighbour meets in exactly
one pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir

# Latin letters, with the accented ones of Western Europe.
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000


def _counted(least_length: int, respelt: Callable[[object, str], str] | None):
    def run(batches):
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # Bytes know upper and lower case of A to Z only.
                words = Counter(_WORD.findall((text or "").encode().lower().decode()))
                for word, n in words.items():
                    word = respelt(doc_id, word) if respelt else word
                    if len(word) >= least_length:
                        held[word] += n
            if len(held) > HELD_WORDS:
                yield _batch(held)
                held.clear()
        yield _batch(held)
    return run


def _batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3,
                respelt: Callable[[object, str], str] | None = None) -> DataFrame:
    """``word, n`` for the words of ``docs`` (``doc_id, text``), A to Z in lower case.

    ``respelt`` may change each word of a document (given its id and the word) before
    words are counted; it must give the same result every time.  Null texts have none.
    """
    return (docs.select("doc_id", "text").mapInArrow(_counted(least_length, respelt), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class _Trie:
    """Numbers the nodes on the way to each of a task's words, which come in order.

    Words of a task share its number range.  Only the first letter's node can belong to
    several tasks, so it is numbered by that letter."""

    def __init__(self):
        self.next, self.word, self.nodes = (TaskContext.get().partitionId() + 1) << 40, "", [0]

    def path(self, word: str) -> list[int]:
        same = 0
        for a, b in zip(word, self.word, strict=False):
            if a != b:
                break
            same += 1
        new = range(self.next, self.next + len(word) - same)
        self.nodes = self.nodes[:same + 1] + [*new]
        if same == 0 and word:
            self.nodes[1] = ord(word[0])
        self.word, self.next = word, self.next + len(word) - same
        return self.nodes


def _beginnings(batches):
    trie = _Trie()
    for batch in batches:
        nodes = [trie.path(word) for word in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.int64()))], ["word", "n", "beginnings"])


def _pairs(batches):
    """``beginning, ending, word, n, skips, first`` for every pair of a word.  Of equal
    letters in a row only the ``first`` stands for a letter more than a neighbour has."""
    trie = _Trie()
    for batch in batches:
        rows = []
        for word, n, before in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            after = trie.path(word[::-1])[::-1]
            for i in range(len(word)):
                rows.append((before[i], after[i], word, n, False, False))
                rows.append((before[i], after[i + 1], word, n, True, i == 0 or word[i] != word[i - 1]))
            rows.append((before[-1], 0, word, n, False, False))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["beginning", "ending", "word", "n", "skips", "first"])


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for the ``words`` (``word, n``, each word once) that have
    others one letter apart; ``best`` has the ``word`` and ``n`` of the most common one
    (of equals the first in order of code points)."""
    def dealt(df: DataFrame, word) -> DataFrame:
        # Words that share two letters share a task, which has them in order.
        return df.repartition(F.substring(word, 1, 2)).sortWithinPartitions(word)

    begun = dealt(words.select("word", "n"), F.col("word")).mapInArrow(_beginnings, "word string, n long, beginnings array<long>")
    pairs = dealt(begun, F.reverse("word")).mapInArrow(
        _pairs, "beginning long, ending long, word string, n long, skips boolean, first boolean")
    # Words of a pair differ in one letter, so there are no more of them than letters.
    met = (pairs.groupBy("beginning", "ending").agg(F.collect_list(F.struct("word", "n", "skips", "first")).alias("words"))
           .where(F.size("words") > 1).select("words", F.explode("words").alias("own")))
    near = F.filter("words", lambda other: F.when(F.col("own.skips") & other["skips"], other["word"] != F.col("own.word"))
                    .otherwise((F.col("own.skips") != other["skips"]) & (F.col("own.first") | other["first"])))
    best = F.array_min(F.transform(near, lambda other: F.struct((-other["n"]).alias("order"), other["word"].alias("word"))))
    found = (met.select("own.word", F.size(near).alias("n_near"), best.alias("best"))
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).where("n_near > 0"))
    return found.select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.order")).alias("n")).alias("best"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``words`` (``word, n``, each word once).

    A word's ``form`` is its most common neighbour, if that is at least ``times`` as
    common; ``root`` is where following forms ends, the word itself if it has none.
    Counts at least double with every step, so there is no way back."""
    work_dir(words.sparkSession)
    words = words.checkpoint()
    near = neighbours(words)
    form = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    known = (words.join(near, "word", "left")
             .select("word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     form["n"].alias("form_n")).checkpoint())
    # Every round doubles how far each word looks ahead.
    ahead = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    steps = ahead
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
