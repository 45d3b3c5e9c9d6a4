"""Languages of short made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.jobs import languages_job
from ledgerline.llm.languages import fit_languages, predicted_languages

WORDS = {"en": "the house and this was with that other", "de": "das haus und dies war mit jenem anderen straße",
         "fr": "la maison été cette avec était autre élève"}


def texts(seed, each=60):
    draw = random.Random(seed)
    return [(i, lang, " ".join(draw.choices(words.split(), k=12))) for lang, words in WORDS.items() for i in range(each)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(spark.createDataFrame([*texts(1), (0, None, "the"), (1, "xx", None)], "doc_id long, lang string, text string"))


def predict(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return [(r.doc_id, r.lang_pred, r.score) for r in predicted_languages(docs, model).orderBy("doc_id").collect()]


def test_unseen_texts_are_told_apart(spark, model):
    assert model.languages == ["de", "en", "fr"]
    rows = texts(2)
    found = predict(spark, model, [(i, text.upper() if i % 2 else text, None) for i, (_, _, text) in enumerate(rows)])
    assert [lang for _, lang, _ in found] == [lang for _, lang, _ in rows]
    assert all(0.5 < score <= 1 for *_, score in found)


def test_texts_without_letters_have_no_language(spark, model):
    found = predict(spark, model, [(1, None, "x"), (2, "", "x"), (3, "12 ²!", "x"), (4, "語", "x"), (5, "q", "x")])
    assert found == [(1, "und", 0), (2, "und", 0), (3, "und", 0), (4, "de", 0), (5, "de", 0)]


def test_a_very_long_text_counts_as_a_whole(spark, model):
    text = "das haus " * 30_000 + "the house and " * 200_000
    assert [lang for _, lang, _ in predict(spark, model, [(1, text, None), (1, text, None)])] == ["en", "en"]


def test_no_documents_to_learn_from(spark):
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert predict(spark, nothing, [(1, "the house", None)]) == [(1, "und", 0)]


def test_held_out_documents_of_the_sample(spark, data_root):
    found = languages_job(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
