"""Toxic documents and the sentences that make them so.

Only whole documents are labelled, so a document is a bag of sentences that is
toxic if any sentence is (multiple-instance learning).  A sentence's probability is
logistic in the terms it has; a document's is the noisy-or of its sentences, where
all sentences without a term count as one, and what as many clean sentences may well add
is taken off again, so that length alone is no sign.  Both are trained together from the document labels, which is what places the blame on
single sentences.  Terms are words and word beginnings of four to six bytes, which
stand for the inflected forms of a stem.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import _BYTE_POWERS, _FOLDED_CODES, NOT_ALPHANUMERIC, WordTable, mix, word_tables
from ledgerline.session import work_dir

# The fit sees about this many labelled documents at most, drawn by hash of their id.
TRAINING_DOCUMENTS = 20_000
# Terms with the strongest link to the label, each in at least MIN_DOCUMENTS toxic documents.
TERMS, MIN_DOCUMENTS, MIN_DEVIATION = 4_000, 4, 5.0
BEGINNINGS = (4, 5, 6)
STEPS, RATE, SHRINK = 400, 0.1, 0.01

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


class ToxicityModel(NamedTuple):
    terms: np.ndarray     # sorted term hashes
    weights: np.ndarray
    bias: float           # log-odds of all sentences without any term together
    background: tuple[float, float]  # mean and variance of what a clean document's sentence adds to -log(1 - score)


def _terms(table: WordTable) -> list[tuple[np.ndarray, np.ndarray]]:
    """(word number, term hash) for whole words and for each length of beginning."""
    found = [(np.arange(len(table.hashes)), table.hashes)]
    up, down = _BYTE_POWERS.upto(len(table.data) + 1)
    total = np.zeros(len(table.data) + 1, np.uint64)
    np.cumsum(_FOLDED_CODES[table.data] * up[:-1], out=total[1:])
    for size in BEGINNINGS:
        longer = np.flatnonzero(table.ends - table.starts > size)
        start = table.starts[longer]
        found.append((longer, mix((total[start + size] - total[start]) * down[start] + np.uint64(size))))
    return found


def _sentences(table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Sentence number of each word within its text, and the sentences of each text."""
    breaks = np.cumsum(_SENTENCE_END[table.data])
    at = breaks[table.starts]
    opens = np.ones(len(at), bool)
    opens[1:] = at[1:] != at[:-1]
    opens[table.word_from[:-1][table.word_from[:-1] < len(at)]] = True
    number = np.append(0, np.cumsum(opens))
    counts = number[table.word_from[1:]] - number[table.word_from[:-1]]
    row = np.repeat(np.arange(len(counts)), np.diff(table.word_from))
    return number[1:] - 1 - number[table.word_from[:-1]][row], counts


def _rows(table: WordTable) -> np.ndarray:
    return np.repeat(np.arange(len(table.word_from) - 1), np.diff(table.word_from))


def _distinct_terms(batches):
    """Each document's distinct terms beside its label."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for table in word_tables(batch.column(0), fold_case=True, separators=NOT_ALPHANUMERIC):
            rows = _rows(table)
            words, terms = map(np.concatenate, zip(*_terms(table), strict=True))
            order = np.lexsort((terms, rows[words]))
            row, term = rows[words][order], terms[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(term[new].view(np.int64)), pa.array(toxic[table.first_row + row[new]].astype(np.int64))], ["term", "toxic"])


def _known_terms(table: WordTable, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word number, term number) of the words that have one of ``terms``."""
    words, numbers = [], []
    maybe = np.zeros(1 << 16, bool)
    maybe[terms >> np.uint64(48)] = True
    for word, term in _terms(table) if len(terms) else ():
        near = maybe[term >> np.uint64(48)]
        word, term = word[near], term[near]
        at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        same = terms[at] == term
        words.append(word[same])
        numbers.append(at[same])
    return (np.concatenate(words), np.concatenate(numbers)) if words else (np.zeros(0, int), np.zeros(0, int))


def _bags(terms: np.ndarray):
    """Per document: label, number of sentences, and (sentence, term) pairs."""
    def run(batches):
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            for table in word_tables(batch.column(0), fold_case=True, separators=NOT_ALPHANUMERIC):
                rows, (sentence, counts) = _rows(table), _sentences(table)
                word, term = _known_terms(table, terms)
                order = np.argsort(rows[word], kind="stable")
                word, term = word[order], term[order]
                ends = np.searchsorted(rows[word], np.arange(len(counts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int64))) for x in (sentence[word], term)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[table.first_row:table.first_row + len(counts)], pa.int64()), pa.array(counts.astype(np.int64)), *lists],
                    ["toxic", "sentences", "sentence", "term"])
    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``; at most TRAINING_DOCUMENTS of them,
    by hash) and the texts of ``docs``.

    Labels without a value or document are skipped; an id labelled twice is toxic
    if either label says so.  Without a toxic document, the model has no terms."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic").checkpoint()
    total, toxic = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((toxic + 0.5) / (total - toxic + 0.5))), (0.0, 0.0))
    rate, held = toxic / total, F.col("n")
    deviation = (F.col("t") - held * rate) / F.sqrt(held * rate * (1 - rate))
    chosen = (training.mapInArrow(_distinct_terms, "term long, toxic long").groupBy("term")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).where(F.col("t") >= MIN_DOCUMENTS)
              .select("term", deviation.alias("deviation")).where(F.col("deviation") >= MIN_DEVIATION)
              .orderBy(F.desc("deviation"), "term").limit(TERMS).collect())
    terms = np.sort(np.array([x.term for x in chosen], np.int64).view(np.uint64))
    bags = training.mapInArrow(_bags(terms), "toxic long, sentences long, sentence array<long>, term array<long>").toPandas()
    return _fit(terms, bags)


def _fit(terms: np.ndarray, bags) -> ToxicityModel:
    """Gradient ascent on the log-likelihood of the labels under the noisy-or."""
    sizes = bags["term"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(bags)), sizes)
    flat = [np.concatenate([*bags[c], np.zeros(0, int)]).astype(np.int64) for c in ("sentence", "term")]
    pairs, instance = np.unique(np.stack([doc, flat[0]]), axis=1, return_inverse=True)
    owner, instance, term = pairs[0], instance.ravel(), flat[1]
    label = bags["toxic"].to_numpy().astype(float)
    silent = bags["sentences"].to_numpy() > np.bincount(owner, minlength=len(bags))
    weights, bias = np.zeros(len(terms)), -4.0 - np.log1p(silent.mean())
    first, second = np.zeros(len(terms) + 1), np.zeros(len(terms) + 1)
    for step in range(1, STEPS + 1):
        logit = bias + np.bincount(instance, weights[term], len(owner))
        p, p0 = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(-bias))
        none = np.bincount(owner, -np.logaddexp(0, logit), len(bags)) - silent * np.logaddexp(0, bias)
        # d log-likelihood / d logit of a sentence: p * (label / P(toxic) - 1)
        pull = label / np.maximum(-np.expm1(none), 1e-9) - 1
        by_sentence = p * pull[owner]
        slope = np.append(np.bincount(term, by_sentence[instance], len(terms)) - SHRINK * weights,
                          by_sentence.sum() + (silent * p0 * pull).sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        change = RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights + change[:-1], bias + change[-1]
    logit = bias + np.bincount(instance, weights[term], len(owner))
    clean, sentences = np.logaddexp(0, logit)[label[owner] == 0], max(1, bags["sentences"].to_numpy()[label == 0].sum())
    mean = float(clean.sum() / sentences)
    return ToxicityModel(terms, weights, float(bias), (mean, float((clean ** 2).sum() / sentences - mean ** 2)))


def _scores(model: ToxicityModel):
    def run(batches):
        for batch in batches:
            for table in word_tables(batch.column(1), fold_case=True, separators=NOT_ALPHANUMERIC):
                rows, (sentence, counts) = _rows(table), _sentences(table)
                word, term = _known_terms(table, model.terms)
                pairs, instance = np.unique(np.stack([rows[word], sentence[word]]), axis=1, return_inverse=True)
                logit = model.bias + np.bincount(instance.ravel(), model.weights[term], pairs.shape[1])
                silent = counts > np.bincount(pairs[0], minlength=len(counts))
                heard = np.bincount(pairs[0], np.logaddexp(0, logit), len(counts))
                # The mean and one standard deviation of a clean text of this length.
                usual = counts * model.background[0] + np.sqrt(counts * model.background[1])
                none = -np.maximum(0, heard - usual) - silent * np.logaddexp(0, model.bias)
                bad = logit >= 0
                ends = np.searchsorted(pairs[0][bad], np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(table.first_row, len(counts)), pa.array(-np.expm1(none)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs[1][bad].astype(np.int64)))],
                    ["doc_id", "score", "toxic_sentences"])
    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, toxic_sentences`` for every row of ``docs``.

    ``score`` is the probability that the text is toxic; ``toxic_sentences`` are the
    numbers, from 0, of the sentences that are toxic themselves.  Sentences end at
    ``.``, ``!``, ``?`` or a line break, and those without a letter or digit do not
    count.  A null or empty text has no sentence and scores 0.  Only the text is read.
    """
    work_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scores(model), f"doc_id {id_type}, score double, toxic_sentences array<long>")
