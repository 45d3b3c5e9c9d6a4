"""Document fingerprints that add up: a homomorphic multiset hash.

Every paragraph hashes to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors, each entry modulo a power of two.  The order of paragraphs
does not matter, and a paragraph is added to or taken from a fingerprint without
the rest of the text (``combined``).

A vector has 66 entries modulo 2**32.  The first two identify the paragraph as a whole.
The others add +1 or -1 for each pair of neighbouring words, by the pair's hash: the
difference of two documents is then about as long as the number of word pairs they do
not share, which ``likeness`` reads off.  No text that fits into a row has enough words
to take these entries past their range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES = 66
DIGITS = 8  # hexadecimal digits of an entry


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``fingerprint``, a hexadecimal string, and
    ``signs``, its 64 signed entries as numbers.

    Paragraphs are lines; words are split at white space.  A null text has the
    fingerprint of an empty one.  Every row has its own result, repeated rows and
    null ids too; all other columns stay.
    """
    others = [c for c in docs.columns if c not in ("text", "fingerprint", "signs")]
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_others"), "text")
    paragraphs = numbered.select("_row", "_others", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("_paragraph"))
    words = F.split("_paragraph", r"[ \t\x0B\f\r]+")
    pairs = (paragraphs.select("_row", "_others", F.xxhash64("_paragraph").alias("_whole"), words.alias("_words"))
             .select("_row", "_others", "_whole", F.explode(F.arrays_zip("_words", F.expr("slice(_words, 2, size(_words))").alias("next"))).alias("_pair"))
             .select("_row", "_others", F.xxhash64("_pair").alias("_h"), F.xxhash64("_pair", "_whole").alias("_id")))
    # Bits j and j + 32 of the pair's hash are counted in the two halves of one sum.
    both = F.lit((1 << 32) + 1)
    sums = pairs.groupBy("_row", "_others").agg(
        F.count("*").alias("_n"),
        F.sum(F.col("_id").bitwiseAND(F.lit(0xFFFFFFFF))).alias("_low"), F.sum(F.shiftrightunsigned("_id", 32)).alias("_high"),
        *[F.sum(F.shiftrightunsigned("_h", j).bitwiseAND(both)).alias(f"_s{j}") for j in range(32)])

    halves = [half for j in range(32) for half in (F.col(f"_s{j}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_s{j}", 32))]
    signs = F.array(*[(2 * half - F.col("_n")).cast("int") for half in halves])
    entries = sums.select("_others", F.array("_low", "_high").alias("_whole"), signs.alias("signs"))
    text = _digits(F.concat("_whole", F.col("signs").cast("array<bigint>")))
    return entries.select(*[F.col("_others")[c].alias(c) for c in others], text.alias("fingerprint"), "signs")


def _digits(entries: Column) -> Column:
    """Entries modulo 2**32 as one hexadecimal string."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(F.pmod(x, F.lit(1 << 4 * DIGITS))), F.lit(DIGITS), F.lit("0"))), "")


def _entries(fingerprint: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(ENTRIES - 1)),
                       lambda i: F.conv(F.substring(fingerprint, 1 + i * DIGITS, F.lit(DIGITS)), 16, 10).cast("long"))


def combined(a: Column, b: Column, remove: bool = False) -> Column:
    """The fingerprint of the paragraphs of ``a`` and ``b`` together, or of ``a``
    without those of ``b``."""
    return _digits(F.zip_with(_entries(a), _entries(b), lambda x, y: x - y if remove else x + y))


def likeness(a: Column, b: Column) -> Column:
    """Share of word pairs that two documents have in common, 0 to 1, from their
    ``signs`` (the cosine of the two); 1 for equal ones."""
    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda total, p: total + p)

    size = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(product(a, b), size), F.lit(0.0)))))
