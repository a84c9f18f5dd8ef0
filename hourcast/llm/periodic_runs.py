"""Stretches of text that repeat themselves: every maximal run of words with a period.

A run is a stretch of words in which words ``period`` apart are equal, for the smallest
such period, and which no neighbouring word extends. All runs of a text are found at once:

1. Words in a window that occurs once in its text can't stand in a run of the wanted
   length, so only the others are looked at. No run is lost or cut by this.
2. The first phase of Baier's suffix sorter groups the suffixes that begin with the same
   longest Lyndon word, from the greatest group down. The length of each group's word gives
   the Lyndon array at once. It is taken under the order of the words and its reverse.
3. Each run has a root: a Lyndon word under one of the orders, as long as the period. The
   longest common extensions of the root and its successor, to both sides, give the run.

Texts are handled where they stand; nothing is shuffled. Memory grows with the longest text.

Odd input: words are separated by ASCII white space. A null text counts as empty and has no
runs, like any text with fewer words than the shortest run. Repeated rows are handled each by
itself, an empty table gives none, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm import textbytes

MIN_LENGTH = 6
MIN_REPEATS = 4
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position; codes below zero end words and get 0.

    Positions wait in groups by the Lyndon word known for them so far. When the greatest group
    is taken, its words are final; positions right before one or more of them take them over
    and move to a new group just above their own, the higher the more they took.
    """
    n = len(codes)
    values, group = np.unique(codes, return_inverse=True)
    order = np.argsort(group, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(group))[:-1])] if n else []
    first = int(np.searchsorted(values, 0))
    group, found = np.where(codes < 0, -1, group).tolist() + [-1], [0] * n
    left, right = list(range(-1, n)), list(range(1, n + 2))
    size, below, above = [1] * len(members), list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    top = len(members) - 1
    while top >= first:
        length, moved = size[top], {}
        for i in members[top]:
            if group[i] != top:
                continue
            found[i] = length
            before = left[i]
            if group[before] == top:
                continue
            after, count = right[i], 1
            while group[after] == top:
                after, count = right[after], count + 1
            right[before], left[after] = after, before
            if group[before] >= 0:
                moved.setdefault((group[before], count), []).append(before)
        members[top] = None
        above[below[top]] = -1
        for (old, count), taken in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new, higher = len(members), above[old]
            members.append(taken)
            size.append(size[old] + count * length)
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
            else:
                below[top] = new
            for i in taken:
                group[i] = new
        top = below[top]
    return np.array(found, dtype=np.int64)


class Extensions:
    """Longest common extensions between positions of one sequence, exact.

    Stretches of 1, 2, 4, ... codes get a number each, equal for equal stretches, until no stretch occurs twice.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.names = [pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)]
        while True:
            last, step = self.names[-1], 1 << (len(self.names) - 1)
            if len(last) <= step or int(last.max()) + 1 == len(last):
                break
            pairs = last[:-step] * len(codes) + last[step:]
            self.names.append(pa.array(pairs).dictionary_encode().indices.to_numpy().astype(np.int64))

    def _extend(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        a, b = a.copy(), b.copy()
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 1 << level
            shift = step - 1 if back else 0
            low, high = np.minimum(a, b) - shift, np.maximum(a, b) - shift
            inside = (low >= 0) & (high < len(names))
            same = np.zeros(len(a), dtype=bool)
            same[inside] = names[low[inside]] == names[high[inside]]
            length[same] += step
            moved = np.where(same, -step if back else step, 0)
            a, b = a + moved, b + moved
        return length

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes from a and from b on are equal."""
        return self._extend(a, b, False)

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes up to a and up to b are equal."""
        return self._extend(a, b, True)


def maximal_runs(codes: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of start, length and period, by start and period. Codes below zero stand in no run and differ from each other."""
    n = len(codes)
    if n < min_length:
        return np.empty((0, 3), dtype=np.int64)
    reverse = np.where(codes < 0, codes, codes.max() - codes)
    roots = []
    for lengths in (lyndon_lengths(codes), lyndon_lengths(reverse)):
        at = np.flatnonzero(lengths)
        at = at[at + 2 * lengths[at] <= n]
        period = lengths[at]
        again = (codes[at] == codes[at + period]) & (codes[at + period - 1] == codes[at + 2 * period - 1])
        roots.append(np.stack([at, period], axis=1)[again])
    at, period = np.unique(np.concatenate(roots), axis=0).T
    ends = codes < 0
    extensions = Extensions(np.where(ends, -np.cumsum(ends), codes))
    back = extensions.left(at - 1, at + period - 1)
    found = np.stack([at - back, back + period + extensions.right(at, at + period), period], axis=1)
    found = found[(found[:, 1] >= min_length) & (found[:, 1] >= min_repeats * period)]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _recurring(words: np.ndarray, text_of: np.ndarray, window: int) -> np.ndarray:
    """Which words stand in a window of words that occurs at least twice in its text."""
    grams = textbytes.gram_hashes(words, window)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(text_of[: len(grams)] == text_of[window - 1 :]) if len(grams) else np.empty(0, dtype=np.int64)
    if len(at):
        codes = pa.array(grams[at] ^ textbytes.mixed(text_of[at].astype(np.uint64) + np.uint64(1))).dictionary_encode().indices.to_numpy()
        at = at[np.bincount(codes)[codes] > 1]
        np.add.at(inside, at, 1)
        np.add.at(inside, at + window, -1)
    return np.cumsum(inside)[:-1] > 0


def text_runs(texts: pa.Array, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts, with word numbers within each text, and the text that each run belongs to."""
    data, offsets = textbytes.joined(texts)
    values = np.frombuffer(data, dtype=np.uint8)
    starts, ends = textbytes.runs(~_SPACE[values])
    first_word = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first_word))
    window = min(max(min_length, min_repeats * period) - period for period in range(1, min_length + 1))
    at = np.flatnonzero(_recurring(textbytes.span_hashes(values, starts, ends), text_of, window))
    if not len(at):
        return np.empty((0, 3), dtype=np.int64), np.empty(0, dtype=np.int64)
    words = pa.array([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], pa.binary())
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text_of[at]) > 0)) + 1
    found = maximal_runs(np.insert(codes, cuts, -1), min_length, min_repeats)
    place = np.insert(at, cuts, -1)[found[:, 0]]
    found[:, 0] = place - first_word[text_of[place]]
    return found, text_of[place]


def _collapsed(text: str, found: np.ndarray) -> str:
    """The words of the text, single-spaced, without those that a run contains after its first period."""
    words = text.encode().split()
    if len(found):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = compress(words, (np.cumsum(change)[:-1] == 0).tolist())
    return b" ".join(words).decode()


def _find(min_length: int, min_repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in textbytes.slices(whole["text"]):
                batch = whole.slice(start, stop - start)
                found, text_of = text_runs(batch["text"], min_length, min_repeats)
                bounds = np.searchsorted(text_of, np.arange(len(batch) + 1))
                rows = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], fields=list(_RUN))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
                texts = [_collapsed(text or "", found[a:b]) for text, a, b in zip(batch["text"].to_pylist(), bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    return find


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per document ``doc_id``, ``runs`` by start and period, and ``collapsed``: the text with one period of each run.

    Runs have at least ``min_length`` words and hold their period at least ``min_repeats`` times,
    three or more, so that one of its roots has a whole copy behind it.
    """
    if min_repeats < 3:
        raise ValueError("a run must hold its period three times or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.mapInArrow(_find(min_length, min_repeats), schema)


def report(found: DataFrame) -> DataFrame:
    """Number of runs, the run that repeats its period most often, and digests of the runs and of the collapsed text."""

    def more(best: Column, run: Column) -> Column:
        return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    rows = found.select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"))
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("lines", lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
