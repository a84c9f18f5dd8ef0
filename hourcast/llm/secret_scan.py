"""Secrets in texts: known forms, and strings that look drawn at random.

Three patterns find assignments of credentials, access key ids and long hexadecimal
strings. Every other run of ``MIN_LENGTH`` or more key characters is put to tests: its
encoding is inferred (the narrowest of hexadecimal, base 32, letters of one case with
digits, base 62 and base 64 that holds it), then it must pass as random by a
chi-squared test of uniform characters, a runs test and a test of serial correlation.

Short words pass such tests by chance. So each string that passes also gets the
probability that prose of the same length repeats its characters as rarely, and over all
strings of all documents the false-discovery rate of this second test is held at
``FALSE_SHARE``.

Odd input: a null text counts as empty; empty texts have no spans. Repeated rows are
scanned each by itself. Positions are code points, ends exclusive. Extra columns are kept,
save those named like a result column. An empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm import tables, textbytes

KINDS = ("assign", "access", "hex", "random")
MIN_LENGTH = 20
FALSE_SHARE = 0.01
LEVEL = 0.001
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_STRING = re.compile("[A-Za-z0-9+/_-]{%d,}={0,2}" % MIN_LENGTH)
_KEY_BYTE = np.array([chr(c).isalnum() and c < 128 or c in b"+/_-" for c in range(256)])
#: Encodings by their characters, narrowest first, and how often two characters of prose in them agree.
_ENCODINGS = (
    ("0123456789abcdef", 1 / 6),
    ("0123456789ABCDEF", 1 / 6),
    ("abcdefghijklmnopqrstuvwxyz234567", 0.065),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    ("abcdefghijklmnopqrstuvwxyz0123456789", 0.065),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.065),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 0.065),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065),
)


def _beyond(z: float) -> float:
    """Probability that a standard normal value is larger."""
    return math.erfc(z / math.sqrt(2)) / 2


def surprise(string: str) -> float | None:
    """Minus the logarithm of the chance that prose looks as random, or None for what isn't random."""
    string = string.rstrip("=").replace("-", "+").replace("_", "/")
    if string.isdigit():
        return None
    letters, agreeing = next((letters, share) for letters, share in _ENCODINGS if not {*string} - {*letters})
    n, k = len(string), len(letters)
    codes = np.array([letters.index(c) for c in string])
    counts = np.bincount(codes, minlength=k)
    excess = float((counts**2).sum()) * k / n - n
    spread = 2 / (9 * (k - 1))
    uniform = _beyond(((excess / (k - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    high = codes >= k / 2
    a, b = int(high.sum()), int((~high).sum())
    if min(a, b, codes.std()) == 0:
        return None
    mean = 2 * a * b / n + 1
    runs = 1 + int((high[1:] != high[:-1]).sum())
    alternating = 2 * _beyond(abs(runs - mean) / math.sqrt((mean - 1) * (mean - 2) / (n - 1)))
    away = codes - codes.mean()
    serial = 2 * _beyond(abs(float((away[1:] * away[:-1]).sum() / (away**2).sum()) * math.sqrt(n) + 1 / math.sqrt(n)))
    if min(uniform, alternating, serial) < LEVEL:
        return None
    pairs = n * (n - 1) / 2
    agree = float((counts * (counts - 1)).sum()) / 2
    chance = _beyond((pairs * agreeing - agree) / math.sqrt(pairs * agreeing * (1 - agreeing)))
    return -math.log(max(chance, 1e-300))


def base_spans(text: str, has_long_run: bool = True) -> list[tuple[int, int, int]]:
    """Start, place of the kind in ``KINDS`` and end of each known form, in this order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if has_long_run:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _scan(texts: pa.Array) -> Iterator[tuple[str, list[tuple[int, int, int]], list[tuple[int, int, float]]]]:
    """Each text, the spans of known forms, and the random strings outside them with their surprise."""
    data, offsets = textbytes.joined(texts)
    starts, ends = textbytes.runs(_KEY_BYTE[np.frombuffer(data, dtype=np.uint8)])
    long = np.zeros(len(texts), dtype=bool)
    long[np.searchsorted(offsets, starts[ends - starts >= MIN_LENGTH], side="right") - 1] = True
    for text, has_long_run in zip(texts.to_pylist(), long.tolist(), strict=True):
        text = text or ""
        known = base_spans(text, has_long_run)
        strings = []
        for m in _STRING.finditer(text) if has_long_run else ():
            if not any(a < m.end() and m.start() < b for a, _, b in known) and (found := surprise(m[0])) is not None:
                strings.append((m.start(), m.end(), found))
        yield text, known, strings


def _surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many strings have which surprise, in steps of a quarter."""
    for batch in batches:
        for start, stop in textbytes.slices(batch["text"]):
            steps = [int(4 * s) for _, _, strings in _scan(batch["text"][start:stop]) for *_, s in strings]
            values, counts = np.unique(np.array(steps, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["step", "n"])


def least_surprise(docs: DataFrame) -> float:
    """The surprise from which on at most ``FALSE_SHARE`` of the strings of all documents are expected to be prose."""
    steps = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_surprises, "step long, n long")
    rows = sorted(steps.groupBy("step").agg(F.sum("n").alias("n")).collect(), reverse=True)  # at most 2800 steps
    total, found, least = sum(row.n for row in rows), 0, math.inf
    for row in rows:
        found += row.n
        if math.exp(-row.step / 4) * total <= FALSE_SHARE * found:
            least = row.step / 4
    return least


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _find(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in textbytes.slices(whole["text"]):
                batch = whole.slice(start, stop - start)
                spans, masked = [], []
                for text, known, strings in _scan(batch["text"]):
                    found = sorted(known + [(a, 3, b) for a, b, s in strings if s >= least])
                    spans.append([{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in found])
                    masked.append(_masked(text, found))
                kept = [name for name in batch.schema.names if name not in ("secrets", "masked")]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name in kept), pa.array(spans, pa.list_(_SPAN)), pa.array(masked, pa.string())],
                    names=[*kept, "secrets", "masked"],
                )

    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """The documents with ``secrets``, a list of (kind, start, end), and ``masked``, the text without them."""
    docs = docs.drop("secrets", "masked")
    return docs.mapInArrow(_find(least_surprise(docs)), tables.extended(docs, "secrets array<struct<kind:string,start:long,end:long>>, masked string"))


def report(found: DataFrame) -> DataFrame:
    """Per document the number of each known form, a digest of their spans, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [number(kind) for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
