"""Arrow batches of texts as bytes: cut into spans, hashed and counted with numpy.

Python loops over words would dominate the cost of every text operator, so the
operators work on whole slices of a batch: one byte array, the positions where
spans begin and end in it, and a 64-bit hash of each span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 16
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_UP = _powers(_STEP, _BLOCK)
_DOWN = _powers(_BACK, _BLOCK)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``size`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts in UTF-8, each ended by a line break, and where each starts, with the end last."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    data = "\n".join([t or "" for t in texts.to_pylist()] + [""]).encode()
    return data, np.concatenate([[0], np.cumsum(sizes + 1)])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edge[::2], edge[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scattered over the whole range; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sums_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of byte value times position power over everything before each of the ascending positions."""
    out = np.empty(len(at), dtype=np.uint64)
    blocks = len(data) // _BLOCK + 1
    cuts = np.searchsorted(at, np.arange(blocks + 1, dtype=np.int64) * _BLOCK)
    total, scale = 0, 1
    for k in range(blocks):
        part = data[k * _BLOCK : (k + 1) * _BLOCK]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)], out=sums[1:])
        lo, hi = cuts[k], cuts[k + 1]
        out[lo:hi] = sums[at[lo:hi] - k * _BLOCK] * np.uint64(scale) + np.uint64(total)
        total = (total + int(sums[-1]) * scale) & _MASK
        scale = scale * pow(_STEP, _BLOCK, 1 << 64) & _MASK
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans stand in order and don't overlap."""
    far = np.array([pow(_BACK, k * _BLOCK, 1 << 64) for k in range(len(data) // _BLOCK + 1)], dtype=np.uint64)
    away = _DOWN[starts % _BLOCK] * far[starts // _BLOCK]
    return mixed((_sums_at(data, ends) - _sums_at(data, starts)) * away + (ends - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_STEP)
        total += words[k : n + k]
    return mixed(total)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each piece, one piece after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)


class TokenTable:
    """Token ids of the spans seen so far, kept by hash while a worker lives.

    ``encode`` turns distinct spans into lists of ids. At ``limit`` spans the table
    starts anew, so its memory is bounded whatever the texts hold.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 2_000_000) -> None:
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.starts = self.sizes = np.empty(0, dtype=np.int64)
        self.ids, self.used = np.empty(1 << 16, dtype=np.int32), 0

    def _add(self, keys: np.ndarray, spans: list[bytes]) -> None:
        ids, sizes = self.encode(spans)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(max(self.used, len(ids)) + len(ids), dtype=np.int32)])
        self.ids[self.used : self.used + len(ids)] = ids
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)

    def look_up(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``self.ids`` the ids of each span start, and how many there are."""
        hashes = span_hashes(np.frombuffer(data, dtype=np.uint8), starts, ends)
        found = pa.array(hashes).dictionary_encode()
        keys, back = found.dictionary.to_numpy(), found.indices.to_numpy()
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
        if not known.all():
            first = np.empty(len(keys), dtype=np.int64)
            first[back[::-1]] = np.arange(len(back))[::-1]
            new = np.flatnonzero(~known)
            new = new[np.argsort(keys[new])]
            chosen = first[new]
            self._add(keys[new], [data[s:e] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
            at = np.searchsorted(self.keys, keys)
        return self.starts[at][back], self.sizes[at][back]
