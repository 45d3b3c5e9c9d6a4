"""Lines that many documents share, dropped everywhere but in one document.

The work runs on line hashes, which are taken from the texts once.  Only lines that occur often enough travel on: they
are range-partitioned by hash and sorted by document and position, and streaming
over that order marks each document's first occurrence of a line.  The result is
a compressed keep bitmap per document instead of text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir

WHITE_SPACE = " \t\n\x0b\f\r"

# Rows of one line that are sorted together; a more frequent line is dealt to several groups.
GROUP_ROWS = 100_000


def _key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, text_hash, n_dropped, keep`` for every document that loses a line.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    is kept in the document with the largest id and dropped in all others.
    ``keep`` maps ``position div 64`` to 64 bits, bit ``position % 64`` being 1 for
    a kept line; groups of 64 lines that all stay have no entry.

    ``text_hash`` is ``xxhash64(text)``: rows that repeat an id have a bitmap for
    each text, and count as one document.  A null id is the smallest.
    """
    work_dir(docs.sparkSession)
    exploded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           F.posexplode(_lines("text")).alias("position", "line"))
    long_enough = (exploded.where(F.char_length("line") >= min_chars).withColumn("line", _key(F.col("line")))
                   .where(F.char_length("line") >= min_chars)
                   .select("doc_id", "text_hash", "position", F.xxhash64("line").alias("h"), F.hash("line").alias("g"))
                   .checkpoint())
    frequent = long_enough.groupBy("h", "g").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).checkpoint()
    found = long_enough.join(frequent, ["h", "g"]).checkpoint()

    dealt = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / GROUP_ROWS)))
    group, order = ["h", "g", "part"], [F.col("doc_id").desc_nulls_last(), F.col("position")]
    streamed = dealt.repartitionByRange(*group).sortWithinPartitions(*group, *order)
    first = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) == 1
    previous = F.lag("doc_id").over(Window.partitionBy(*group).orderBy(*order))
    owners = (streamed.select("h", "g", "doc_id", (first | ~F.col("doc_id").eqNullSafe(previous)).alias("opens"))
              .where("opens").groupBy("h", "g").agg(F.count("*").alias("docs"), F.max("doc_id").alias("owner"))
              .where(F.col("docs") >= min_docs).select("h", "g", "owner").checkpoint())

    bit = F.expr("shiftleft(1L, position % 64)")
    return (found.join(owners, ["h", "g"]).where(~F.col("doc_id").eqNullSafe(F.col("owner")))
            .groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("dropped"))
            .groupBy("doc_id", "text_hash")
            .agg(F.sum(F.bit_count("dropped")).alias("n_dropped"),
                 F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("dropped")))).alias("keep")))


def without_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines gone from ``text``, and ``n_lines`` (before) and ``n_dropped``.

    Every row and every other column stays.  A null text counts as one empty line
    and becomes an empty text.  ``n_lines`` and ``n_dropped`` replace columns of
    those names.
    """
    docs = docs.drop("n_lines", "n_dropped")
    maps = shared_line_bitmaps(docs, min_chars, min_docs).toDF("_id", "_hash", "_dropped", "_keep")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = F.expr("filter(_lines, (line, i) -> getbit(coalesce(_keep[int(i div 64)], -1L), i % 64) = 1)")
    text = F.when(F.col("_keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return (docs.join(maps, same, "left").withColumn("_lines", _lines("text"))
            .select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                    F.size("_lines").cast("long").alias("n_lines"),
                    F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped")))
