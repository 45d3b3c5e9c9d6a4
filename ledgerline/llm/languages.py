"""Language of whole texts by n-gram filters that answer for all languages at once.

Learning keeps the n-grams that are typical of each language.  They go into one Bloom
filter whose slots hold a bit per language in place of a single bit: the slots of an
n-gram, taken together with "and", are the set of languages that have it.  A text's
n-grams are looked up once each, whatever the number of languages, and the bits are
counted per language.  A filter also says yes by chance; how often follows from its
fill, and is taken off every count before the languages are compared.

The filter's size is a parameter, so what is sent to the executors does not grow with
the corpus or with its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import CHUNK_BYTES, mix, text_buffers
from ledgerline.session import work_dir

# Bytes of an n-gram; a word's n-grams include the spaces around it.
GRAM_BYTES = 5
# Slots of the filter, and slots looked at for an n-gram.
SLOTS, LOOKUPS = 1 << 20, 3
# A language has an n-gram if its documents hold it at least half as often as those of
# the language in which it is most common.
LEAST_SHARE = 0.5
UNKNOWN = "und"

_SPACE = 0x20
# Bytes above 127 are parts of other letters; what else is no letter counts as a space.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


class LanguageFilter(NamedTuple):
    """``slots[l // 64]`` has bit ``l % 64`` for language ``l``; ``by_chance[l]`` is the
    share of foreign n-grams that it seems to have."""

    languages: list[str]
    slots: np.ndarray
    by_chance: np.ndarray


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, start of each row, n-gram at each byte, and which n-grams count.

    Texts start and end with a space.  N-grams with two spaces in a row do not count,
    so none runs on into the next text.  A long text comes in several parts."""
    at, data = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, side="right")) - 1)
        for part in range(int(at[row]), int(at[end]), CHUNK_BYTES):
            text = _LETTERS[data[part:min(part + CHUNK_BYTES + GRAM_BYTES - 1, int(at[end]))]]
            count = max(0, len(text) - GRAM_BYTES + 1)
            grams = np.zeros(count, np.uint64)
            for i in range(GRAM_BYTES):
                grams = grams << np.uint64(8) | text[i:i + count]
            double = np.concatenate(([0], np.cumsum((text[1:] == _SPACE) & (text[:-1] == _SPACE))))
            yield row, np.clip(at[row:end + 1] - part, 0, count), grams, double[GRAM_BYTES - 1:][:count] == double[:count]
        row = end


def _slots_of(grams: np.ndarray) -> list[np.ndarray]:
    spread = mix(grams)
    return [(spread >> np.uint64(20 * i)) % np.uint64(SLOTS) for i in range(LOOKUPS)]


def _documents_per_gram(batches):
    """How many documents of each language hold each n-gram, for the rows of a task."""
    seen: dict[str, list] = {}
    for batch in batches:
        for language in batch.column(0).unique().to_pylist():
            texts = batch.column(1).filter(pc.equal(batch.column(0), language))
            for _, starts, grams, counts in _grams(texts):
                row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
                once = np.unique((row << np.uint64(8 * GRAM_BYTES) | grams)[counts]) & np.uint64((1 << 8 * GRAM_BYTES) - 1)
                found = [np.unique(once, return_counts=True), *seen.get(language, [])]
                both, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                seen[language] = [(both, np.bincount(where, np.concatenate([n for _, n in found])))]
    for language, ((grams, counts),) in seen.items():
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                          pa.array(counts.astype(np.int64))], ["language", "gram", "documents"])


def _padded(text: str = "text"):
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def fit_languages(labelled: DataFrame, documents: int = 40_000, grams: int = 40_000) -> LanguageFilter:
    """Learn the languages of ``labelled`` (``doc_id, lang, text``).

    The filter is learned from about so many ``documents`` at most, drawn by a hash of
    the row, and holds the ``grams`` most common n-grams of each language.  Rows without
    a language or text are left out."""
    work_dir(labelled.sparkSession)
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = min(1.0, documents / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)).checkpoint()
    sizes = drawn.groupBy(F.col("lang").alias("language")).agg(F.count("*").alias("size"))
    languages = sorted(row.language for row in sizes.collect())
    share = (drawn.repartition(F.xxhash64("text")).select("lang", _padded())
             .mapInArrow(_documents_per_gram, "language string, gram long, documents long")
             .groupBy("language", "gram").agg(F.sum("documents").alias("documents"))
             .join(sizes, "language").withColumn("share", F.col("documents") / F.col("size")))
    among = Window.partitionBy("gram")
    common = Window.partitionBy("language").orderBy(F.col("share").desc(), "gram")
    typical = (share.withColumn("most", F.max("share").over(among)).where(F.col("share") >= LEAST_SHARE * F.col("most"))
               .withColumn("place", F.row_number().over(common)).where(F.col("place") <= grams)
               .select("language", "gram").toArrow())
    number = {language: i for i, language in enumerate(languages)}
    of = np.array([number[language] for language in typical.column("language").to_pylist()], np.int64)
    slots = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64)
    for where in _slots_of(typical.column("gram").to_numpy().astype(np.uint64)):
        np.bitwise_or.at(slots, (of // 64, where.astype(np.int64)), np.uint64(1) << (of % 64).astype(np.uint64))
    fill = [np.count_nonzero(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) / SLOTS for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(fill) ** LOOKUPS)


def _per_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[starts])


def _predict(model):
    def run(batches):
        languages, slots, by_chance = model.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            total, counts = np.zeros(len(batch)), np.zeros((len(languages) + 1, len(batch)))
            for first, starts, grams, counted in _grams(batch.column(1)):
                sets = np.bitwise_and.reduce([slots[:, where] for where in _slots_of(grams)])
                rows = slice(first, first + len(starts) - 1)
                total[rows] += _per_row(counted, starts)
                for i in range(len(languages)):
                    has = (sets[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
                    counts[i, rows] += _per_row(has & counted, starts)
            counts[:-1] = np.maximum(0, counts[:-1] - total * by_chance[:, None]) / (1 - by_chance[:, None])
            found, scores = counts[:-1].argmax(0) if languages else np.zeros(len(batch), int), counts.max(0) / np.maximum(counts.sum(0), 1e-9)
            unknown = ~batch.column(2).to_numpy(zero_copy_only=False)
            found[unknown], scores[unknown] = len(languages), 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[found], pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])
    return run


def predicted_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the language's part in the n-grams found for any.  A text whose
    n-grams no language has gets the first language, at 0.  A text that is null or
    has no letter is ``und``, at 0, and so is any text if no language was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", _padded().alias("padded"), has_letter.alias("letters"))
            .mapInArrow(_predict(shared), f"doc_id {kind}, lang_pred string, score double"))
