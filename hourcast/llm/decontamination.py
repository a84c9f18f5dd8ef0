"""Benchmark passages inside documents, found by winnowing.

Texts are lower-cased in A-Z and cut into words of letters, digits and characters
beyond ASCII. Of every ``SPAN`` neighbouring words each side keeps the smallest hash of
``GRAM`` words in a row, so any shared span of that length shares a fingerprint. Shared
fingerprints are then extended word by word, and spans that agree on a whole window
count. An item shorter than ``SPAN`` words is one window and gets fingerprints of its own.

The benchmark is taken in blocks of bounded size, one pass over the documents for each.

Odd input: null, empty and wordless texts have no words and no hits; such items never
hit. Rows with the same ``doc_id`` are reported each; items with the same ``item_id``
count as one. Extra columns of the documents are kept, unless one has the name of a
result column, which then holds the result. Without items no document is hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm import tables, textbytes
from hourcast.session import new_run_dir

SPAN = 10
GRAM = 5
BLOCK_CHARS = 32_000_000
_PAIRS_AT_ONCE = 1 << 20
_BETWEEN_DOCS, _BETWEEN_ITEMS = 0, 1
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words start, with the end last."""
    data, offsets = textbytes.joined(texts)
    values = np.frombuffer(data.translate(_WORD_BYTES), dtype=np.uint8)
    starts, ends = textbytes.runs(values != 32)
    return textbytes.span_hashes(values, starts, ends), np.searchsorted(starts, offsets)


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def fingerprints(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest gram hashes of all windows of ``span`` words, and the word at which each starts."""
    size = min(GRAM, span)
    grams = textbytes.gram_hashes(words, size)
    window = span - size + 1
    if len(grams) < window:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    least = np.pad(_sliding(np.minimum, grams, window), window - 1)
    at = np.flatnonzero(_sliding(np.maximum, least, window) == grams)
    return grams[at], at


def _separated(words: np.ndarray, offsets: np.ndarray, mark: int) -> np.ndarray:
    """The words with a mark before each text and after the last, which matches no word of the other side."""
    return np.insert(words, offsets, np.uint64(mark))


class PassageIndex:
    """Fingerprints of a block of items, by the length of the spans that they guarantee."""

    def __init__(self, ids: list[str], texts: list[str | None]) -> None:
        self.ids = ids
        words, offsets = word_hashes(pa.array(texts, pa.string()))
        sizes = np.diff(offsets)
        self.spans = []
        for span in np.unique(np.minimum(sizes[sizes > 0], SPAN)).tolist():
            chosen = np.flatnonzero(np.minimum(sizes, SPAN) == span)
            own = words[textbytes.spread(offsets[:-1][chosen], sizes[chosen])]
            row = _separated(own, np.concatenate([[0], np.cumsum(sizes[chosen])]), _BETWEEN_ITEMS)
            item = np.repeat(chosen, sizes[chosen] + 1)
            keys, at = fingerprints(row, span)
            order = np.argsort(keys, kind="stable")
            self.spans.append((span, row, item, keys[order], at[order]))

    def _agreeing(self, words: np.ndarray, span: int, row: np.ndarray, at: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree before and from each pair of positions, up to ``span``."""
        found = []
        for step, first in ((-1, -1), (1, 0)):
            count, alive = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
            for k in range(span):
                i, j = at[alive] + first + k * step, there[alive] + first + k * step
                inside = (i >= 0) & (j >= 0) & (i < len(words)) & (j < len(row))
                alive, i, j = alive[inside], i[inside], j[inside]
                alive = alive[words[i] == row[j]]
                count[alive] += 1
            found.append(count)
        return found[0], found[1]

    def hits(self, texts: pa.Array, earlier: pa.ListArray | None = None) -> tuple[np.ndarray, pa.ListArray, list[list[str]]]:
        """Per text: its number of words, the runs of words inside an item's window, and the ids of the items hit.

        ``earlier`` holds runs of the same texts found before, which are joined with the new ones.
        """
        words, offsets = word_hashes(texts)
        row = _separated(words, offsets, _BETWEEN_DOCS)
        marks = offsets + np.arange(len(offsets))
        change = np.zeros(len(row) + 1, dtype=np.int64)
        if earlier is not None:
            first = np.repeat(marks[:-1] + 1, pc.list_value_length(earlier).to_numpy())
            np.add.at(change, first + earlier.flatten().field("start").to_numpy(), 1)
            np.add.at(change, first + earlier.flatten().field("end").to_numpy(), -1)
        pairs = [np.empty(0, dtype=np.int64)]
        for span, items, item_of, keys, places in self.spans:
            found, at = fingerprints(row, span)
            low = np.searchsorted(keys, found)
            shared = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == found)
            low, at = low[shared], at[shared]
            many = np.searchsorted(keys, found[shared], side="right") - low
            cuts = np.append(np.searchsorted(np.cumsum(many), np.arange(0, many.sum(), _PAIRS_AT_ONCE)), len(many))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                here = np.repeat(at[a:b], many[a:b])
                there = places[textbytes.spread(low[a:b], many[a:b])]
                before, after = self._agreeing(row, span, items, here, there)
                whole = before + after >= span
                here, there, before, after = here[whole], there[whole], before[whole], after[whole]
                np.add.at(change, here - before, 1)
                np.add.at(change, here + after, -1)
                text = np.searchsorted(marks, here, side="right") - 1
                pairs.append(np.unique(text * len(self.ids) + item_of[there]))
        starts, ends = textbytes.runs(np.cumsum(change[:-1]) > 0)
        bounds = np.searchsorted(starts, marks)
        first = np.repeat(marks[:-1] + 1, np.diff(bounds))
        runs = pa.StructArray.from_arrays([pa.array(starts - first), pa.array(ends - first)], names=["start", "end"])
        items_of: list[list[str]] = [[] for _ in range(len(texts))]
        for pair in np.unique(np.concatenate(pairs)).tolist():
            text, item = divmod(pair, len(self.ids))
            items_of[text].append(self.ids[item])
        return np.diff(offsets), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs), items_of


_FOUND = {"n_words": "long", "hit_spans": "array<struct<start:long,end:long>>", "hit_items": "array<string>"}


def _search(index: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in textbytes.slices(whole["text"]):
                batch = whole.slice(start, stop - start)
                again = "hit_spans" in batch.schema.names
                words, spans, items = index.value.hits(batch["text"], batch["hit_spans"] if again else None)
                if again:
                    items = [sorted({*a, *b}) for a, b in zip(batch["hit_items"].to_pylist(), items, strict=True)]
                kept = [name for name in batch.schema.names if name not in _FOUND]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name in kept), pa.array(words), spans, pa.array([sorted({*x}) for x in items], pa.list_(pa.string()))],
                    names=[*kept, *_FOUND],
                )

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with ``n_words``, ``hit_spans`` (runs of words, end exclusive) and ``hit_items``."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = docs.drop(*_FOUND)
    schema = tables.extended(found, ", ".join(f"{k} {v}" for k, v in _FOUND.items()))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = PassageIndex([row[0] or "" for row in rows], [row[1] for row in rows])
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(index)), schema)
        if block + 1 < blocks:
            path = new_run_dir(spark, "benchmark-passages")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found


def contamination(found: DataFrame) -> DataFrame:
    """Per document the number of words, of words hit and of items, a digest of the items, and whether it is hit."""
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
