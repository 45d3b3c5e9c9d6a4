"""A Merkle manifest of a dataset: one digest that stands for every record.

Records are leaves of a tree with eight children a node.  Whoever holds the root can
check any single record with the digests beside its path, without the other records.

The tree is built in tiers.  In a tier, nodes are numbered within their group and the
number's last octal digits become columns.  Grouping by all but the last digit nests up
to eight nodes in their parent, grouping again nests the parents, until a block of 512
nodes is one row; blocks are the nodes of the next tier.  Rows are dealt out by block
once per tier, so no task holds more than whole blocks, whatever a group's size.  On the
way back, exploding a block hands every node the digests beside it; only block rows are
joined, never records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranks import number_within
from ledgerline.session import work_dir

DIGITS = ["digit_2", "digit_1", "digit_0"]
FANOUT = 8


def digest_of(*parts) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*columns) -> Column:
    """Digest of a record: each value as its length in UTF-8 bytes, ``:`` and the value;
    a null is ``-``."""
    def written(column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest_of(*map(written, columns))


def folded(leaf, siblings) -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, beside: digest_of(beside["before"], node, beside["after"]))


def proof_digest(siblings) -> Column:
    """One digest of all digests beside a leaf's path, from the leaf to the root."""
    return digest_of(F.array_join(F.transform(siblings, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, node`` from ``tree, number, node``; a node has its ``digest``.

    The first run of a tree that holds a single node is that tree's only node on its
    level, and stays as it is; any other run becomes the digest of its nodes."""
    number = F.col("number")
    parts = [F.shiftright(number, 3 * (len(DIGITS) - 1 - i)).bitwiseAND(FANOUT - 1).cast("int").alias(d) for i, d in enumerate(DIGITS)]
    level = (nodes.select("tree", F.shiftright(number, 3 * len(DIGITS)).alias("block"), *parts, "node")
             .repartition("tree", "block"))
    above = list(DIGITS)
    while above:
        last = above.pop()
        first = F.col("block") == 0
        for digit in above:
            first &= F.col(digit) == 0
        level = (level.groupBy("tree", "block", *above)
                 .agg(F.array_sort(F.collect_list(F.struct(last, "node")))["node"].alias("nodes"))
                 .withColumn("alone", first & (F.size("nodes") == 1))
                 .withColumn("digest", F.when(F.col("alone"), F.col("nodes")[0]["digest"])
                             .otherwise(digest_of(F.array_join("nodes.digest", ""))))
                 .select("tree", "block", *above, F.struct("digest", "alone", "nodes").alias("node")))
    return level


def _opened(blocks: DataFrame) -> DataFrame:
    """The nodes of ``blocks``, each with the digests beside its path put before
    ``siblings``, which has those from the block on."""
    for _ in DIGITS:
        digests, at = F.col("node.nodes.digest"), F.col("at")
        beside = F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                          F.array_join(F.slice(digests, at + 2, F.lit(FANOUT)), "").alias("after"))
        here = F.when(F.col("node.alone"), F.col("siblings")).otherwise(F.concat(F.array(beside), F.col("siblings")))
        others = [c for c in blocks.columns if c not in ("node", "siblings")]
        blocks = (blocks.select(*others, "node", "siblings", F.posexplode("node.nodes").alias("at", "child"))
                  .select(*others, here.alias("siblings"), F.col("child").alias("node")))
    return blocks


def merkle_manifest(records: DataFrame, leaf: str, key: str, group: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, leaf, subroot, root, siblings`` for every row of ``records``.

    ``leaf`` names the column with a record's digest.  Records are in order of ``key``
    within their ``group``; each group has a tree whose top is ``subroot``, and a tree
    over the groups, in order, has the top ``root``.  A null group or key comes first
    and is one of its own; rows of equal key are in order of their digests, so equal
    rows change nothing but the count.  ``siblings`` lists per level the digests before
    and after the record's path (see ``folded``).  An empty table gives no rows.
    """
    work_dir(records.sparkSession)
    node = F.struct(F.col(leaf).alias("digest"), F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"kept_{c}") for c in keep]).alias("record"))
    # A struct compares as a whole, so that a null group is equal to itself.
    nodes = records.select(F.struct(F.col(group).alias("group")).alias("tree"), node.alias("node")).checkpoint()
    nodes = number_within(nodes, ["tree"], ["node.record.key", "node.digest"], "number")
    tiers = _tiers(nodes)
    # The groups' tops are the leaves of one more tree.
    tops = tiers[-1].select(F.struct(F.lit(None).cast("string").alias("group")).alias("tree"), F.struct("node.digest", "tree").alias("node"))
    over_groups = _tiers(number_within(tops.checkpoint(), ["tree"], ["node.tree"], "number"))
    root = F.col("node.digest").alias("root")
    above = over_groups[-1].select("tree", "block", "node", root, F.array().cast("array<struct<before:string,after:string>>").alias("siblings"))
    for lower in reversed(over_groups[:-1]):
        above = _joined(lower, above)
    above = (_opened(above).select(F.col("node.tree").alias("tree"), F.lit(0).cast("long").alias("block"),
                                   F.col("node.digest").alias("subroot"), "root", "siblings"))
    above = tiers[-1].join(above, ["tree", "block"])
    for lower in reversed(tiers[:-1]):
        above = _joined(lower, above)
    return _opened(above).select(F.col("node.record.key").alias(key), *[F.col(f"node.record.kept_{c}").alias(c) for c in keep],
                                 F.col("node.digest").alias("leaf"), "subroot", "root", "siblings")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those, and so on, until every tree is one block."""
    tiers = [_blocks(nodes).checkpoint()]
    while not tiers[-1].where("block > 0").isEmpty():
        tiers.append(_blocks(tiers[-1].select("tree", F.col("block").alias("number"), F.struct("node.digest", "block").alias("node"))).checkpoint())
    return tiers


def _joined(lower: DataFrame, above: DataFrame) -> DataFrame:
    """The blocks of a tier with what the tier above knows of them."""
    opened = _opened(above)
    return lower.join(opened.select("tree", F.col("node.block").alias("block"),
                                    *[c for c in opened.columns if c not in ("tree", "block", "node")]), ["tree", "block"])
