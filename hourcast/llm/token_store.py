"""Token ids of documents in ORC files, sorted by document id.

One row holds one document: its ids as integers, which ORC run-length encodes in
stripes that tasks read in parallel. Row indexes and Bloom filters on ``doc_id``
let a reader skip the stripes and row groups without a wanted document.

Layout: ``doc_id``, ``part`` (rank of the file among its peers), ``part_offset``
(ids of the part's documents before this one), ``n_tokens``, ``ids``.

Odd input: a null text counts as empty and holds the end id only. Rows with an
equal or null ``doc_id`` are all kept, null first, repeats in the order of a hash of
their text. Columns other than ``doc_id`` and ``text`` are ignored. An empty table
gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm import textbytes

FILE_SCHEMA = "doc_id long, part int, part_offset long, n_tokens long, ids array<int>"
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
_SPLIT_AT = "<|endoftext|>"
#: Holds every kind of border at which texts are cut.
_PROBE = "It's 3 x-rays,I'd say:don't 'quote'Words ABC9x\n\n\tTwo  spaces;a.b@c.d (100%)—naïve中文😀 we'll they're''s 'tis"


class _Encoder:
    """Encodes whole texts by encoding each distinct piece of a text once.

    The tokenizer never joins characters across white space, nor an ASCII letter with
    another ASCII character after it; before a letter only an apostrophe can belong to
    it. Texts that spell a special token are encoded as they stand. A tokenizer with other
    habits raises an error.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.split_id = self.tokenizer.token_to_id(_SPLIT_AT)
        self.table = textbytes.TokenTable(self._encode_pieces)
        kind = np.ones(256, dtype=np.uint8)  # 0 white space, 1 other ASCII, 2 ASCII letter, 3 apostrophe, 4 beyond ASCII
        kind[ord(" ")] = 0
        kind[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 2
        kind[ord("'")] = 3
        kind[128:] = 4
        self.kind = kind
        self.starts_piece = np.zeros((5, 5), dtype=bool)
        self.starts_piece[0, 1:] = True
        self.starts_piece[2, [1, 3]] = True
        self.starts_piece[1, 2] = True
        if self.split_id is None or self.encode(pa.array([_PROBE]))[0].tolist() != self.tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError("this tokenizer joins characters where texts are cut, so their pieces can't be encoded one by one")

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for k in range(0, len(pieces), 1000):
            text = _SPLIT_AT.join(piece.decode() for piece in pieces[k : k + 1000])
            found = np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, self.split_id], dtype=np.int32)
            ends = np.flatnonzero(found == self.split_id)
            sizes.append(np.diff(ends, prepend=-1) - 1)
            ids.append(found[found != self.split_id])
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts in a row, and how many each text has."""
        data, offsets = textbytes.joined(texts)
        if any(token in data for token in self.special) and self.split_id is not None:
            found = [e.ids for e in self.tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], dtype=np.int32), np.array([len(ids) for ids in found], dtype=np.int64)
        data = data.translate(_SPACES)
        kind = self.kind[np.frombuffer(data, dtype=np.uint8)]
        before = np.concatenate([[0], kind[:-1]]).astype(np.uint8)
        starts = np.flatnonzero(self.starts_piece[before, kind])
        stops = np.flatnonzero((kind == 0) & (before != 0))
        ends = np.sort(np.concatenate([stops, starts[before[starts] != 0]]))
        at, sizes = self.table.look_up(data, starts, ends)
        ids = self.table.ids[textbytes.spread(at, sizes)]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(totals[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)


def _encode_part(tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in textbytes.slices(batch["text"]):
                ids, sizes = encoder.encode(batch["text"][start:stop])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.concatenate([[0], np.cumsum(sizes + 1)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][start:stop],
                        pa.array(np.full(stop - start, part, dtype=np.int32)),
                        pa.array(before + ends[:-1]),
                        pa.array(sizes + 1),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "part_offset", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text, end each document with ``end_id`` and write the files to ``path``."""
    by_id = [F.col("doc_id"), F.xxhash64("text")]  # the hash spreads an id that many rows share
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(*by_id)
        .sortWithinPartitions(*by_id)
        .mapInArrow(_encode_part(tokenizer_json, end_id), FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("orc.stripe.size", 16 << 20)
        .option("compression", "snappy")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on ``doc_id`` reach the row indexes and Bloom filters."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        columns = [batch[name] for name in ("doc_id", "part", "part_offset")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "part", "part_offset", "n_tokens", "ids_crc32"],
        )


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids as little-endian words."""
    stored = read_token_files(spark, path)
    sums = stored.select("doc_id", "part", "part_offset", "ids").mapInArrow(
        _checksums, "doc_id long, part int, part_offset long, n_tokens long, ids_crc32 long"
    )
    ends = stored.select("part", "part_offset", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    bases = (
        ends.groupBy("part")
        .agg(F.max(F.col("part_offset") + F.col("n_tokens")).alias("size"))
        .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    )
    return sums.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_offset")).alias("start"), "n_tokens", "ids_crc32"
    )
