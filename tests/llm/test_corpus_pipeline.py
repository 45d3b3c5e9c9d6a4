"""Stages decide on rows, also where ids are null or repeated."""

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def texts():
    rng = np.random.RandomState(2)
    return [". ".join(" ".join(f"w{x}" for x in rng.randint(0, 300, 8)) for _ in range(6)) for _ in range(200)]


def kept(stage, spark, rows, folder=""):
    # Columns named like those that operators add must come through.
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, lang string, _row long, n_lines long, row_ long")
    found = stage(spark, docs, str(folder))
    assert found.columns == docs.columns
    assert {(x._row, x.n_lines, x.row_) for x in found.collect()} == {(1, 2, 3)}
    return sorted(((x.doc_id, x.text) for x in found.collect()), key=str)


def test_toxic_rows_take_no_others_along(spark, texts, tmp_path):
    # Made up for the test: "zork" stands for an insult.
    known = [(i, text + " zork" * (i % 4 == 0), "x") for i, text in enumerate(texts[:190])]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, *_ in known], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = [(None, texts[190], "x"), (1, texts[191], "x"), (None, None, "x")]
    toxic = [(None, texts[192] + " zork", "x"), (1, texts[193] + " zork", "x")]
    expected = [row[:2] for row in known if row[0] % 4] + [row[:2] for row in clean]
    assert kept(corpus_pipeline.drop_toxic, spark, known + clean + toxic, tmp_path) == sorted(expected, key=str)


def test_contaminated_rows_take_no_others_along(spark, texts, tmp_path):
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, texts[1], "x"), (7, texts[2], "x"), (7, texts[2], "x")]
    rows = [*clean, (None, texts[0], "x"), (7, f"{texts[3]} {texts[0]}", "x")]
    assert kept(corpus_pipeline.drop_contaminated, spark, rows, tmp_path) == sorted((row[:2] for row in clean), key=str)


def test_one_of_equal_rows_stays(spark, texts):
    near = texts[0] + " more"
    rows = [(5, texts[0], "x"), (5, texts[0], "x"), (None, near, "x"), (5, texts[1], "x"), (6, texts[1], "x"),
            (None, texts[2], "x"), (None, texts[2], "x"), (None, texts[3], "x"), (8, None, "x"), (8, "", "x")]
    expected = [(5, texts[0]), (5, texts[1]), (None, texts[2]), (None, texts[3]), (8, None), (8, "")]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, rows) == sorted(expected, key=str)


def test_shared_lines_stay_in_one_document(spark, texts):
    line = "All rights to this text are reserved."
    rows = [(i, f"{texts[i]}\n{line}", "x") for i in range(3)] + [(None, None, "x"), (7, "", "x")]
    expected = [(0, texts[0]), (1, texts[1]), (2, f"{texts[2]}\n{line}"), (None, ""), (7, "")]
    assert kept(corpus_pipeline.drop_shared_lines, spark, rows) == sorted(expected, key=str)


def test_the_pipeline_packs_what_every_stage_keeps(spark, texts, tmp_path):
    import os

    from tokenizers import Tokenizer

    # Made up for the test: "zork" stands for an insult.
    line = "All rights to this text are reserved."
    docs = [(i, text + " zork" * (i % 4 == 0) + f"\n{line}" * (i in (1, 2, 3))) for i, text in enumerate(texts[:190])]
    docs += [(200, texts[190]), (201, texts[190]), (202, f"{texts[191]} {texts[192]}"), (203, None)]
    for name, rows, schema in (("documents", docs, "doc_id long, text string"), ("benchmark", [(1, texts[192])], "item_id long, text string"),
                               ("labels", [(i, int(i % 4 == 0)) for i in range(190)], "doc_id long, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids = {}
    for piece in pieces:
        ids.setdefault(piece.doc_id, []).extend(piece.ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: text for i, text in enumerate(texts[:190]) if i % 4} | {200: texts[190], 203: ""}
    expected[3] += f"\n{line}"
    assert {i: tokenizer.decode(own[:-1]) for i, own in ids.items()} == expected
    assert {own[-1] for own in ids.values()} == {1}


def test_an_empty_corpus_gives_no_pieces(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
