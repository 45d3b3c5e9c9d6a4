"""The Merkle manifest against a tree built in plain Python (rows made up for the tests)."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.manifest import folded, merkle_manifest, proof_digest, record_digest

SCHEMA = "doc_id long, lang string, text string, number long, tree string, block string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The top, and the digests beside each leaf's path level by level."""
    beside, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, n in enumerate(at):
            run = nodes[n // 8 * 8:n // 8 * 8 + 8]
            beside[i].append("".join(run[:n % 8] + run[n % 8 + 1:]))
        at = [n // 8 for n in at]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        leaves = sorted(((r[0] is not None, r[0] or 0, record(r[0], r[2])) for r in rows if r[1] == lang))
        trees[lang] = (leaves, *tree([leaf for *_, leaf in leaves]))
    root, above = tree([trees[lang][1] for lang in langs])
    return sorted((leaf, top, root, digest("".join(b + up)))
                  for lang, up in zip(langs, above, strict=True) for leaves, top, beside in [trees[lang]]
                  for (*_, leaf), b in zip(leaves, beside, strict=True))


def manifest(spark, rows):
    # Columns named like the operator's own must not disturb it.
    docs = spark.createDataFrame([(*r, 7, "x", "y") for r in rows], SCHEMA).repartition(3)
    docs = docs.withColumn("digest", record_digest("doc_id", "text"))
    return merkle_manifest(docs, "digest", "doc_id", "lang", keep=("number",))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {"en": 513, None: 3, "é": 65, "z": 1}, {str(i): 1 for i in range(10)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i * 3, lang, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    found = manifest(spark, rows).select("leaf", "subroot", "root", proof_digest("siblings"), folded("leaf", "siblings"), "number").collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r.root == r[4] and r.number == 7 for r in found)


def test_null_ids_null_texts_and_equal_rows(spark):
    rows = [(None, "en", "a"), (None, "en", None), (1, "en", ""), (1, "en", ""), (1, "en", "Ä" * 100_000), (2, None, None)]
    found = manifest(spark, rows).select("leaf", "subroot", "root", proof_digest("siblings")).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_a_changed_record_does_not_fold_to_the_root(spark):
    rows = [(i, "en", "Text") for i in range(20)]
    changed = manifest(spark, rows).where(folded(record_digest("doc_id", F.lit("text")), "siblings") == F.col("root"))
    assert changed.count() == 0


def test_no_records_no_manifest(spark):
    assert manifest(spark, []).count() == 0
