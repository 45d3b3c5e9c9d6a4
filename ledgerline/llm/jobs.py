"""Jobs of ``(spark, data_dir)`` over the tables ``documents``, ``pages``,
``benchmark`` and ``labels`` (Parquet), one for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import contaminated_documents
from ledgerline.llm.languages import fit_languages, predicted_languages
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.packing import packed_documents
from ledgerline.llm.pages import main_texts
from ledgerline.llm.repeated_passages import without_repeated_passages
from ledgerline.llm.sharding import balanced_shards
from ledgerline.llm.shared_lines import without_shared_lines
from ledgerline.llm.toxicity import fit_toxicity, toxicity_scores


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def held_out(doc_id: str = "doc_id", one_in: int = 5, rest: int = 0) -> Column:
    """One document in so many, by the CRC-32 of its id, whose label is never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % one_in == rest


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), words=2)


def main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    return main_texts(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as shared ones, and a digest of the rest."""
    kept = without_shared_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256"))


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    return balanced_shards(table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 2048 tokens."""
    return packed_documents(table(spark, data_dir, "documents"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses as repeated passages, and a digest of the rest."""
    kept = without_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest("text").alias("kept_sha256"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs, apart = table(spark, data_dir, "documents"), F.coalesce(held_out(one_in=4, rest=2), F.lit(False))
    found = predicted_languages(docs, fit_languages(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
