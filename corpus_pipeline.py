"""From raw documents to packed training windows.

Each stage takes the documents that the one before kept, with all their columns, and
the last returns pieces of token windows with their ids.  Rows are told apart by id and
text, so a null or repeated id takes no other row along; a null text passes every filter,
and turns into an empty one where lines are taken out.  ``run`` writes every stage's result to the
shared work folder and reads it again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import contaminated_documents
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.packing import packed_documents
from ledgerline.llm.shared_lines import without_shared_lines
from ledgerline.llm.toxicity import fit_toxicity, toxicity_scores
from ledgerline.session import run_folder


def _row_id() -> Column:
    """Tells rows apart whose ``doc_id`` is null or repeated; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))


def _rows(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, with row ids in place of document ids."""
    return docs.select(_row_id().alias("doc_id"), "text")


def _free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return "row" + "_" * max(map(len, docs.columns))


def _with_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that are among ``found`` (left_semi) or not (left_anti)."""
    row = _free_name(docs)
    return docs.join(found.select(F.col("doc_id").alias(row)), _row_id() == F.col(row), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _with_rows(docs, toxicity_scores(_rows(docs), model).where("score >= 0.5"), "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    kept = without_shared_lines(docs.select("doc_id", "text", F.struct(*docs.columns).dropFields("text").alias("given")))

    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        return F.char_length("text").cast(docs.schema[name].dataType).alias(name) if name == "n_chars" else F.col(f"given.`{name}`")

    return kept.select(*map(column, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of several equal rows."""
    row, first = _free_name(docs), near_duplicate_groups(_rows(docs)).where("kept")
    return _with_rows(docs, first, "left_semi").withColumn(row, _row_id()).dropDuplicates([row]).drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contaminated_documents(_rows(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _with_rows(docs, found, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into windows of 2048 tokens; every piece comes with its ids."""
    return packed_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
