"""Spelling variants against plain Python on made-up words."""

import random
from collections import Counter

from ledgerline.llm.spelling import spelling_variants, word_counts


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    form, near = {}, {w: [v for v in counts if one_apart(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}


def test_variants_match_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("aabé", k=draw.randint(1, 6))) for _ in range(400)}
    counts = {word: draw.choice([3, 5, 6, 12, 30, 80, 200]) for word in words}
    assert variants(spark, counts) == expected(counts)


def test_forms_are_followed_to_the_end(spark):
    counts = {"aaaaa"[:5 - i] + "bbbbb"[:i]: 3 << i for i in range(6)}
    found = variants(spark, counts)
    assert {r[1] for r in found.values()} == {"bbbbb"}
    assert variants(spark, {"alone": 3}) == {"alone": (None, "alone", 3, 0, None)}
    assert variants(spark, {}) == {}


def test_words_of_documents(spark):
    rows = [(1, "Straße, STRASSE été×zwei"), (2, None), (3, ""), (None, "straße " * 100_000), (4, "abcde"), (4, "abcde")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    counts = {r.word: r.n for r in word_counts(docs, least_count=1).collect()}
    assert counts == Counter({"straße": 100_001, "strasse": 1, "été×zwei": 1, "abcde": 2})
    upper = word_counts(docs, least_count=2, respelt=lambda doc_id, word: word.upper() if doc_id == 4 else word)
    assert {r.word for r in upper.collect()} == {"straße", "ABCDE"}
