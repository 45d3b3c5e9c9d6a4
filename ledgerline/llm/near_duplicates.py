"""Near-duplicate documents by fast similarity sketches.

A document is its set of word shingles.  Its sketch places the hashed shingles
in ``t`` bins in rounds: round ``i`` puts every shingle in a random bin with a
value in ``[i, i + 1)``, and a bin keeps its least value.  A later round cannot
undercut an earlier one, and rounds ``t .. 2t - 1`` aim at one bin each, so every
bin is filled and two sketches agree in a bin as often as the sets are similar.

Bands of the sketch bring similar sets together, and full sets decide:

1. Equal sets become one node.  In every bucket of nodes that share a band, the
   nodes are compared with one hub instead of with each other, and links make
   components.
2. Around the hubs of a component, the nodes outside it are compared with all
   others, in blocks of bounded size.

So no pair within the reach of the bands is lost, and the members of one
component are never paired with each other.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.words import mix, window_hashes, word_tables
from ledgerline.session import work_dir

# Twenty bands of three bins miss a pair of similarity 0.8 with odds of
# (1 - 0.8 ** 3) ** 20, below one in a million.
BANDS, ROWS = 20, 3

# Sets compared together: a block of texts of 20,000 words takes about 20 MB.
BLOCK = 128

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(column: pa.Array, words: int):
    """Yield each text's sorted distinct shingle hashes.

    Words are lower-cased (A-Z) and split at white space.  A text with fewer
    than ``words`` words has one shingle, the whole sequence; one without words
    has none."""
    for table in word_tables(column, fold_case=True):
        windows = window_hashes(table.hashes, words)
        for start, end in zip(table.word_from[:-1].tolist(), table.word_from[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(windows[start:end - words + 1])
            else:
                yield window_hashes(table.hashes[start:end], end - start) if end > start else windows[:0]


def similarity_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Least value per bin; ``items`` are distinct 64-bit hashes, at least one."""
    sketch, at = np.full(bins, _EMPTY), 0
    while at < 2 * bins:
        more = min(2 * bins - at, max(1, 5 * bins // len(items)))
        rounds = np.arange(at, at + more, dtype=np.uint64)[:, None]
        drawn = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        placed = np.where(rounds < bins, ((drawn >> np.uint64(52)) * np.uint64(bins)) >> np.uint64(12), rounds - np.uint64(bins))
        values = (rounds << np.uint64(52)) | (drawn & np.uint64((1 << 52) - 1))
        np.minimum.at(sketch, placed.ravel().astype(np.int64), values.ravel())
        at += more
        if not (sketch == _EMPTY).any():
            break
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for part in sketch.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + part)
    return keys.view(np.int64)


def _set_key(items: np.ndarray) -> int:
    return int((mix(items).sum(dtype=np.uint64) + np.uint64(len(items))).view(np.int64))


def _sketches(words: int, bands: int, rows: int):
    def run(batches):
        for batch in batches:
            sizes, keys, values, ends = [], [], [], [0]
            for items in shingle_sets(batch.column(1), words):
                sizes.append(len(items))
                keys.append(_set_key(items) if len(items) else None)
                if len(items):
                    values.append(band_keys(similarity_sketch(items, bands * rows), bands))
                ends.append(ends[-1] + bands * bool(len(items)))
            found = pa.array(np.concatenate(values) if values else np.zeros(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                ["doc_id", "n_shingles", "node", "bands"])
    return run


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [x for x in shingle_sets(batch.column(0), words)]
            for at in range(0, len(sets), 1000):
                part = [x for x in sets[at:at + 1000] if len(x)]
                if part:
                    ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_set_key(x) for x in part], pa.int64()),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(part).view(np.int64)))],
                        ["node", "items"])
    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when ``100 * common shingles >= percent * all shingles``
    of the two; ``component_id`` is the smallest ``doc_id`` reachable over links.

    Only ``doc_id`` and ``text`` are read.  A null or empty text has no shingles
    and is alone in its component.  Equal rows, or rows that repeat an id, are
    judged by their own text.  A null id counts only where no other document of
    the component has one; ``kept`` is true where the id is the component's.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketched = docs.mapInArrow(_sketches(words, bands, rows),
                               f"doc_id {id_type}, n_shingles long, node long, bands array<long>").checkpoint()
    nodes = (sketched.where("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))).checkpoint()
    labels = _linked_nodes(docs, nodes, words, percent)
    ids = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    found = ids.join(least, "component").select("node", "component_id").checkpoint()
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketched.drop("bands").join(found, "node", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")))


def _linked_nodes(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` of all nodes that are linked with another."""
    in_band = nodes.select("node", F.explode("bands").alias("band"))
    hubs = (in_band.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub < last").select("band", "hub").checkpoint())
    stars = in_band.join(hubs, "band").where("node != hub").select("node", "hub").distinct().checkpoint()
    members = stars.select("node").union(stars.select("hub")).distinct()
    sources = members.join(nodes, "node").select(F.col("doc_id").alias("source")).distinct()
    sets = (docs.join(sources, F.col("doc_id").eqNullSafe(F.col("source")), "left_semi").select("text")
            .mapInArrow(_full_sets(words), "node long, items array<long>")
            .join(members, "node", "left_semi").dropDuplicates(["node"]).checkpoint())
    common = F.size(F.array_intersect("own", "other"))
    links = (stars.join(sets.toDF("node", "own"), "node").join(sets.toDF("hub", "other"), "hub")
             .where(100 * common >= percent * (F.size("own") + F.size("other") - common))
             .select("node", "hub"))
    labels = connected_components(links, "node", "hub").checkpoint()
    more = _links_across(stars, labels, sets, percent)
    return connected_components(labels.union(more), "node", "component")


def _links_across(stars: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes around one hub that are in different components.

    Hubs of one component share a family, all the nodes around them.  Of two nodes
    to compare, one is outside the family's component.  Those nodes and all nodes of
    the family are dealt to blocks by hash, and each pair of blocks is one row whose
    sets are compared together."""
    around = stars.union(stars.select("hub", "hub").distinct())
    named = (around.join(labels.toDF("hub", "own"), "hub", "left")
             .select("node", F.coalesce("own", "hub").alias("family")).distinct()
             .join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .withColumn("outside", F.col("component") != F.col("family")).checkpoint())
    counts = (named.groupBy("family").agg(F.count_if("outside").alias("strays"), F.count("*").alias("nodes"))
              .where("strays > 0 and nodes > 2").checkpoint())
    filled = named.join(counts, "family").join(sets, "node")
    member = F.struct("node", "component", "items")

    def blocks(rows: DataFrame, count: str, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / BLOCK))
        return rows.groupBy("family", block.alias(name)).agg(F.collect_list(member).alias(name + "s"))

    pairs = blocks(filled.where("outside"), "strays", "stray").checkpoint().join(
        blocks(filled, "nodes", "other").checkpoint(), "family")
    return pairs.select("strays", "others").mapInArrow(_compare_blocks(percent), "node long, component long").distinct()


def _compare_blocks(percent: int):
    def members(column, row):
        block = column[row].values
        sets = block.field("items")
        sizes = np.diff(sets.offsets.to_numpy())
        return (block.field("node").to_numpy(), block.field("component").to_numpy(), sizes, sets.flatten().to_numpy())

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                a, a_group, a_size, a_items = members(batch.column(0), row)
                b, b_group, b_size, b_items = members(batch.column(1), row)
                order = np.argsort(b_items, kind="stable")
                owner = np.repeat(np.arange(len(b)), b_size)[order]
                ranked = b_items[order]
                first, last = np.searchsorted(ranked, a_items), np.searchsorted(ranked, a_items, side="right")
                for i, (start, end) in enumerate(itertools.pairwise(np.cumsum([0, *a_size]).tolist())):
                    spans = [owner[x:y] for x, y in zip(first[start:end].tolist(), last[start:end].tolist(), strict=True) if y > x]
                    common = np.bincount(np.concatenate(spans), minlength=len(b)) if spans else np.zeros(len(b), int)
                    near = (100 * common >= percent * (a_size[i] + b_size - common)) & (b_group != a_group[i])
                    if near.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(near.sum(), a[i])), pa.array(b[near])], ["node", "component"])
    return run
