"""Quality rules: outliers against robust estimates for each language and source.

A first pass counts words, symbols, repeated lines and repeated word windows of every
whole text. Texts with too few words or too much repetition fail at once.
The others are compared, as vectors of variance-stabilised shares, with the documents of
their language and source: the minimum-covariance-determinant estimate is the mean and
covariance of the half of the group that lies closest together, and a document too far
from it by Mahalanobis distance is rejected.

1. Of each group about ``SAMPLE`` vectors, chosen by hash, are searched from many starts for the
   half with the least determinant.
2. Concentration steps over all documents go on from there: distances under the present
   estimate, the median distance of each group, then mean and covariance of the nearer half,
   as sums that Spark aggregates before any shuffle.
3. A document is rejected if a distance like its own would be a chance of one in a thousand
   million. The smaller a group, the less its estimate tells, and the larger that distance.

A document of a group with fewer than ``MIN_GROUP`` documents is compared with all of its language,
or, if those are too few as well, with all documents.

Odd input: null, empty and wordless texts have zero counts and fail the first rules. A
null language or source is a group of its own. Repeated rows are judged each by itself.
A table too small to tell outliers rejects none; one without rows gives none. Extra columns are kept, save those named like a count or a result column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm import tables, textbytes
from hourcast.session import new_run_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: With fewer documents, no vector is far enough away to be told from a chance.
MIN_GROUP = 60
SAMPLE = 1500
STARTS = 60
#: A document is rejected if a vector so far away is less likely than this.
LEAST_CHANCE = 1e-9
#: An estimate from the nearer half is as uncertain as a plain one from this share of the documents, by simulation.
_WORTH = 0.15
#: Spread that every statistic is granted, so that a group of equal texts rejects no near neighbour.
LEAST_DEVIATION = 0.02
MAX_STEPS = 12
#: Half of a normal sample of four parts, the nearer one, has this many times less variance than the whole.
_HALF_TO_WHOLE = 2.109
_PARTS = ("word_length", "symbols", "marks", "capitals")

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
_UPPER = np.isin(np.arange(256), [*range(65, 91)])
_MARK = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])
_CONTINUED = np.arange(256) & 0xC0 == 0x80


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which are the first of their kind."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    first = np.zeros(len(keys), dtype=bool)
    seen = np.full(int(codes.max()) + 1 if len(codes) else 0, -1)
    seen[codes[::-1]] = np.arange(len(codes))[::-1]
    first[seen] = True
    return np.bincount(codes)[codes] > 1 if len(codes) else first, first


def text_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text and a column for each of the counts."""
    data, offsets = textbytes.joined(texts)
    values = np.frombuffer(data, dtype=np.uint8)
    n = len(texts)

    def within(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    space = _SPACE[values]
    starts, ends = textbytes.runs(~space)
    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    text_of = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    own = textbytes.mixed(text_of + np.uint64(1))
    windows = textbytes.gram_hashes(textbytes.span_hashes(values, starts, ends), 3)
    inside = text_of[: len(windows)] == text_of[2:] if len(windows) else np.empty(0, dtype=bool)
    again = np.zeros(len(starts) + 1, dtype=np.int64)
    at = np.flatnonzero(inside)
    at = at[_repeated((windows ^ own[: len(windows)])[at])[0]]
    for k in range(3):
        again[at + k] = 1
    breaks = np.flatnonzero(values == 10)
    begins = np.concatenate([[0], breaks[:-1] + 1])
    filled = np.searchsorted(starts, breaks) > np.searchsorted(starts, begins)
    begins, breaks = begins[filled], breaks[filled]
    line_of = (np.searchsorted(offsets, begins, side="right") - 1).astype(np.uint64)
    lines = textbytes.span_hashes(values, begins, breaks) ^ textbytes.mixed(line_of + np.uint64(1))
    n_lines = np.bincount(line_of.astype(np.int64), minlength=n)
    distinct = np.bincount(line_of[_repeated(lines)[1]].astype(np.int64), minlength=n)
    return np.stack(
        [
            n_words,
            within(~space & ~_CONTINUED[values]),
            within(_SYMBOL[values]),
            n_lines - distinct,
            np.diff(np.concatenate([[0], np.cumsum(again)])[first_word]),
            n_lines,
            within(_UPPER[values]),
            within(_MARK[values]),
        ],
        axis=1,
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start, stop in textbytes.slices(whole["text"]):
            batch = whole.slice(start, stop - start)
            counts = text_counts(batch["text"])
            kept = [name for name in batch.schema.names if name not in _COUNTS]
            columns = [pa.array(counts[:, k]) for k in range(len(_COUNTS))]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *columns], names=[*kept, *_COUNTS])


def with_counts(docs: DataFrame) -> DataFrame:
    """The documents with the counts of their whole texts."""
    docs = docs.drop(*_COUNTS)
    return docs.mapInArrow(_count_batches, tables.extended(docs, ", ".join(f"{name} long" for name in _COUNTS)))


def base_failed() -> Column:
    """Too few words, or too many of them in word windows that the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _vector() -> Column:
    """Log mean word length, and the arcsines of shares, whose variance hardly depends on the share."""

    def share(count: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), (F.col(count) + 0.375) / (F.col("word_chars") + 0.75))))

    length = F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1))
    return F.array(length, share("n_symbols"), share("n_marks"), share("n_upper"))


def _groups() -> tuple[Column, Column, Column]:
    """The groups that a document belongs to: its language and source, its language, and all documents."""
    return F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("")


def _distance(center: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of ``vector`` from a centre."""
    away = [F.col("vector")[i] - center[i] for i in range(len(_PARTS))]
    terms = [a * b * precision[i * len(_PARTS) + j] for i, a in enumerate(away) for j, b in enumerate(away)]
    return sum(terms[1:], terms[0])


def _chance(distance: Column, size: Column) -> Column:
    """How likely a normal vector of four parts is to lie so far from an estimate by ``size`` documents."""
    worth = size * _WORTH
    near, half = 1 / (1 + distance / worth), (worth - 3) / 2
    return F.when(half > 0, F.pow(near, half) * (1 + half * (1 - near))).otherwise(1.0)


def least_determinant(vectors: np.ndarray, starts: int = STARTS) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the half of the vectors with the least determinant, the best that the starts lead to."""
    n, size = vectors.shape
    half, rng, least = (n + size + 1) // 2, np.random.default_rng(n), LEAST_DEVIATION**2 * np.eye(size)
    best = (np.inf, vectors.mean(axis=0), np.cov(vectors.T, bias=True).reshape(size, size) if n > 1 else np.zeros((size, size)))
    for _ in range(starts if half < n else 0):
        chosen, before = rng.choice(n, size + 1, replace=False), np.inf
        while True:
            center, spread = vectors[chosen].mean(axis=0), np.cov(vectors[chosen].T, bias=True)
            volume = np.linalg.slogdet(spread + least)[1] if len(chosen) == half else np.inf
            if len(chosen) == half and volume >= before - 1e-9:
                break
            before, away = volume, vectors - center
            found = (before, center, spread)
            chosen = np.argsort(((away @ np.linalg.inv(spread + least)) * away).sum(axis=1), kind="stable")[:half]
        best = min(best, found, key=lambda one: one[0])
    return best[1], best[2] * (_HALF_TO_WHOLE if half < n else 1)


def _first_estimate(frame: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(frame["vector"].to_numpy())
    center, spread = least_determinant(vectors[np.lexsort(vectors.T)])
    return pd.DataFrame({"group": frame["group"].iloc[:1], "size": frame["size"].iloc[:1], "center": [center], "covariance": [spread.ravel()]})


def _precisions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Inverts each group's covariance."""
    for frame in frames:
        size = len(_PARTS)
        spread = np.stack(frame["covariance"].to_numpy()).reshape(-1, size, size) if len(frame) else np.empty((0, size, size))
        spread = spread + LEAST_DEVIATION**2 * np.eye(size)
        frame["precision"] = [*np.linalg.inv(spread).reshape(-1, size * size)]
        frame["volume"] = np.linalg.slogdet(spread)[1]
        yield frame[["group", "size", "center", "precision", "volume"]]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows written and read back: a join with sums over its own key can't be split, one with a table can."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def robust_estimates(counted: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant ``center`` and ``precision`` of each ``group``, and its ``size``."""
    spark, folder, parts = counted.sparkSession, new_run_dir(counted.sparkSession, "quality-estimates"), range(len(_PARTS))
    sound = _stored(counted.where(~base_failed()).select(F.explode(F.array(*_groups())).alias("group"), _vector().alias("vector")), f"{folder}/vectors")
    sizes = sound.groupBy("group").agg(F.count("*").alias("size")).where((F.col("size") >= MIN_GROUP) | (F.col("group") == ""))
    sizes = _stored(sizes, f"{folder}/sizes")
    placed = _stored(sound.join(tables.sendable(sizes), "group"), f"{folder}/placed")
    steps = F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) * F.col("size")
    sample = placed.where(steps < 1_000_003 * SAMPLE)
    schema = "group string, size long, center array<double>, covariance array<double>"
    moments = sample.groupBy("group").applyInPandas(_first_estimate, schema)
    found = None
    for step in range(MAX_STEPS + 1):
        before, inverted = found, "group string, size long, center array<double>, precision array<double>, volume double"
        found = _stored(moments.mapInPandas(_precisions, inverted), f"{folder}/{step}")
        if before is not None:
            change = found.join(before.select("group", F.col("volume").alias("old")), "group").agg(F.max(F.abs(F.col("volume") - F.col("old"))))
            if (change.first()[0] or 0) < 0.01:
                break
        measured = placed.drop("size").join(tables.sendable(found), "group").withColumn("distance", _distance(F.col("center"), F.col("precision")))
        middle = _stored(measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 10_000).alias("middle")), f"{folder}/{step}-middle")
        near = measured.join(tables.sendable(middle), "group").where("distance <= middle")
        away = [F.col("vector")[i] - F.col("center")[i] for i in parts]
        sums = near.groupBy("group").agg(
            F.first("center").alias("old"),
            F.first("size").alias("size"),
            *(F.avg(away[i]).alias(f"m{i}") for i in parts),
            *(F.avg(away[i] * away[j]).alias(f"m{i}_{j}") for i in parts for j in parts if i <= j),
        )
        moments = sums.select(
            "group",
            "size",
            F.array(*(F.col("old")[i] + F.col(f"m{i}") for i in parts)).alias("center"),
            F.array(
                *(_HALF_TO_WHOLE * (F.col(f"m{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}")) for i in parts for j in parts)
            ).alias("covariance"),
        )
    return found.drop("volume")


def judge(counted: DataFrame, estimates: DataFrame) -> DataFrame:
    """The counted documents with ``base_failed``, ``distance`` (null without an estimate) and ``kept``."""
    names = [name for name in counted.columns if name not in ("base_failed", "distance", "kept")]
    row = F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in names))
    keys = [group.alias(f"group{k}") for k, group in enumerate(_groups())]
    rows = counted.select(row.alias("row"), base_failed().alias("base_failed"), _vector().alias("vector"), *keys)
    found = tables.sendable(estimates.select("group", F.struct("size", "center", "precision").alias("estimate")))
    for k in range(len(keys)):
        rows = rows.join(found.toDF(f"group{k}", f"estimate{k}"), f"group{k}", "left")
    rows = rows.withColumn("estimate", F.coalesce(*(f"estimate{k}" for k in range(len(keys)))))
    rows = rows.withColumn("distance", _distance(F.col("estimate.center"), F.col("estimate.precision")))
    likely = F.coalesce(_chance(F.col("distance"), F.col("estimate.size")) >= LEAST_CHANCE, F.lit(True))
    return rows.select(*(F.col("row")[name].alias(name) for name in names), "base_failed", "distance", (~F.col("base_failed") & likely).alias("kept"))
