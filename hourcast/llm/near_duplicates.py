"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Each whole text gets MinHash values. Bands of them, whose number and width follow from
   the wanted recall, are hashed. Equal texts count as one from here on.
2. Documents that share a band hash meet at the smallest document of that band. All pairs
   that share a band then stand together at one such centre, mostly at the same centre for
   all bands, so a text travels once or twice and not once for every band.
3. Tasks compare the full shingle sets of a centre's documents, block against block, so
   that a large group is spread over many tasks. They return one row per text: how many
   documents it is linked with, and the smallest text that its links lead to.
4. Components of these links are the classes.

Odd input: words are runs of letters, digits and characters beyond ASCII, lower-cased in
A-Z. A text of fewer than five words is one shingle; texts without words are linked with
equal texts only. A null text counts as empty. Repeated rows count as documents of their own.
Extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm import textbytes
from hourcast.llm.decontamination import word_hashes
from hourcast.session import new_run_dir

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
BLOCK_WORDS = 400_000
BLOCK_ROWS = 1000
_COLUMNS_AT_ONCE = 4096


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the widest bands, so the fewest false candidates, that reach the recall."""
    shapes = []
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            shapes.append((bands, rows))
    return max(shapes, key=lambda shape: shape[1])


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in a row, and where each text's shingles start, with the end last."""
    words, offsets = word_hashes(texts)
    sizes = np.diff(offsets)
    grams = textbytes.gram_hashes(words, SHINGLE)
    counts = np.maximum(sizes - SHINGLE + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, np.maximum(counts, 1), 0))])
    found = np.empty(bounds[-1], dtype=np.uint64)
    found[textbytes.spread(bounds[:-1], counts)] = grams[textbytes.spread(offsets[:-1], counts)]
    for k in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)).tolist():
        found[bounds[k]] = textbytes.gram_hashes(words[offsets[k] : offsets[k + 1]], int(sizes[k]))[0]
    return found, bounds


def _band_hashes(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = np.random.default_rng(9).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in textbytes.slices(whole["text"], 1 << 19):
                batch = whole.slice(start, stop - start)
                found, bounds = shingle_hashes(batch["text"])
                filled = np.flatnonzero(np.diff(bounds))
                keys = np.empty((len(filled), bands), dtype=np.uint64)
                for band in range(bands if len(filled) else 0):
                    least = [np.minimum.reduceat(found * factor, bounds[filled]) for factor in factors[band * rows : (band + 1) * rows]]
                    keys[:, band] = textbytes.gram_hashes(np.stack(least, axis=1).ravel(), rows)[::rows]
                ends = np.zeros(len(bounds), dtype=np.int32)
                ends[filled + 1] = bands
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
                sizes = pa.array(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], sizes, lists], names=["doc_id", "node", "size", "bands"])

    return hashes


def _linked_pairs(texts: pa.Array, sides: np.ndarray, between: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar texts by their full shingle sets: all pairs, or only those between the two sides."""
    rows, others = np.flatnonzero(sides == 0), np.flatnonzero(sides == int(between))
    if not len(rows) or not len(others):
        return rows[:0], others[:0]
    found, bounds = shingle_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((owner, found))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    column = np.cumsum(np.concatenate([[0], found[1:] != found[:-1]]))[: len(found)]
    shared = np.bincount(column)[column] > 1 if len(column) else np.empty(0, dtype=bool)
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))[: len(column)]
    width = int(column[-1]) + 1 if len(column) else 0
    common = np.zeros((len(rows), len(others)), dtype=np.float32)
    for start in range(0, width, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE])
        has = np.zeros((len(texts), min(width - start, _COLUMNS_AT_ONCE)), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has[rows] @ has[others].T
    union = sizes[rows][:, None] + sizes[others][None, :] - common
    left, right = np.nonzero((common >= SIMILARITY * union - 1e-4) & (common > 0))
    left, right = rows[left], others[right]
    if not between:
        left, right = left[left < right], right[left < right]
    return left, right


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links of each text with the others that meet it at a centre, and the smallest text they lead to.

    A pair that also meets at a smaller centre is counted there.
    """
    (centre, first, second), table = (part.as_py() for part in key), table.combine_chunks()
    nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    left, right = _linked_pairs(table["text"].combine_chunks(), table["side"].to_numpy(), first != second)
    centres = table["centres"].combine_chunks()
    sizes = np.diff(centres.offsets.to_numpy())
    known = np.full((len(nodes), int(sizes.max())), centre)
    known[np.arange(known.shape[1]) < sizes[:, None]] = centres.flatten().to_numpy()
    here = np.ones(len(left), dtype=bool)
    for k in range(known.shape[1]):
        earlier = np.flatnonzero(known[left, k] < centre)
        here[earlier[(known[right[earlier]] == known[left[earlier], k][:, None]).any(axis=1)]] = False
    left, right = left[here], right[here]
    links = np.bincount(left, copies[right], len(nodes)) + np.bincount(right, copies[left], len(nodes))
    least = nodes.copy()
    while len(left):
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        if (before == least).all():
            break
    return pa.table({"node": nodes, "links": links.astype(np.int64), "least": least})


def _components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge to a smaller one.

    Each round hangs the neighbours of a node on the smallest of them; it ends when all hang on roots.
    """
    spark, before, step = edges.sparkSession, None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before, step = state, step + 1
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        roots = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(roots, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(roots.toDF("node", "root")).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``node`` (hash of its text), ``root``, ``class_id`` and ``n_links``.

    ``root`` is the smallest node of the class and tells classes apart where ids are null or repeat.
    ``class_id`` is the smallest ``doc_id`` of the class, ``n_links`` the number of other
    documents with a similarity of at least ``SIMILARITY``, equal texts included.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    bands, rows = band_shape(SIMILARITY, RECALL)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("node"), text.alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written and read back: a join with sums over its own key can't be split where one key has many rows, one with a table can."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    banded = stored(docs.mapInArrow(_band_hashes(bands, rows), "doc_id long, node long, size long, bands array<long>"), "bands")
    nodes = stored(banded.groupBy("node").agg(F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")), "nodes")

    entries = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    buckets = entries.groupBy("band", "key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    buckets = stored(buckets.drop("last"), "buckets")
    met = entries.join(buckets, ["band", "key"]).groupBy("node").agg(F.sort_array(F.collect_set("centre")).alias("centres"))
    met = stored(met.join(nodes.drop("bands"), "node"), "met")

    members = met.withColumn("centre", F.explode("centres"))
    parts = F.ceil(F.greatest(F.sum("size") / BLOCK_WORDS, F.count("*") / BLOCK_ROWS)).cast("int")
    members = members.join(stored(members.groupBy("centre").agg(parts.alias("parts")), "parts"), "centre")
    members = members.withColumn("own", F.pmod(F.hash("node"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select(
        "node",
        "copies",
        "centres",
        "centre",
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    texts = docs.groupBy("node").agg(F.first("text").alias("text"))
    compared = members.join(texts, "node").groupBy("centre", "first", "second").applyInArrow(_compare, "node long, links long, least long")
    links = stored(compared.groupBy("node", "least").agg(F.sum("links").alias("links")), "links")

    roots = _components(links.where("least < node").select("node", F.col("least").alias("root")), f"{folder}/components")
    linked = nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
    linked = linked.select("node", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = stored(banded.select("doc_id", "node").join(stored(linked, "linked"), "node"), "placed")
    classes = stored(placed.groupBy("root").agg(F.min("doc_id").alias("class_id")), "classes")
    return placed.join(classes, "root").select("doc_id", "node", "root", "class_id", "n_links")
