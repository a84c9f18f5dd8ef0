"""SentencePiece BPE encoding from a table of each prefix's last token, and decoding.

The encoding of every prefix of a text ends in one token that is the same however the
text goes on. For each position the operator takes the vocabulary pieces that an
automaton finds ending there and keeps the one that can stand beside the last token of
what precedes it; the ids are then read backwards from the end.

``encode_and_decode`` handles odd input as follows: a null text counts as empty and
gives the begin and end ids alone; repeated rows are coded each by itself; a text of any
length is coded whole; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourcast.llm import textbytes

SPACE = "▁"
_NEVER = 1 << 60
_UNKNOWN = -1
#: Words, runs of spaces, characters without a piece and signs: what ids are compared on when a model is loaded.
_PROBE = "It's   3 x-rays,  I'd say: unbelievable internationalisation!!! (100%)\n\ttea naïve中文😀 ▁ aaaaaaa"


class PieceEncoder:
    """Encodes pieces of text with a merge-type SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        special = (self.processor.is_byte, self.processor.is_control, self.processor.is_unknown)
        pieces = {self.processor.id_to_piece(i): i for i in range(size) if not any(f(i) for f in special)}
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = {i: piece for piece, i in pieces.items()}
        self.length = {i: len(piece) for i, piece in self.text.items()}
        order = sorted(-self.processor.get_score(i) for i in pieces.values())
        ranks = {score: k for k, score in enumerate(order)}
        self.ids = pieces
        self.rank = {piece: ranks[-self.processor.get_score(i)] for piece, i in pieces.items()}
        self.made_at = {i: self.rank[piece] if len(piece) > 1 else -1 for piece, i in pieces.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in pieces.items():
            if piece.strip(SPACE) or len(piece) == 1:
                tokens, halves = self._merged(piece)
                if len(tokens) == 1:
                    self.halves[i] = halves
                    self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.longest_gap = max(len(piece) for piece in pieces if not piece.strip(SPACE))
        self.meet = np.zeros((256, 256), dtype=bool)  # bytes that stand side by side in some piece
        for piece in pieces:
            raw = piece.replace(SPACE, " ").encode()
            for a, b in zip(raw, raw[1:], strict=False):
                self.meet[a, b] = True
        self.table = textbytes.TokenTable(self._encode_spans)
        if self.encode([_PROBE])[0].tolist() != self.processor.encode(_PROBE):
            raise ValueError("this model doesn't merge pieces by rank over plain text, so its ids can't be found this way")

    def _merged(self, text: str) -> tuple[list[str], tuple[int, int]]:
        """The tokens of a short text by merging neighbours one by one, and the two that the last merge joined."""
        tokens, halves = list(text), (_UNKNOWN, _UNKNOWN)
        while True:
            found = [(self.rank[a + b], k) for k, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)) if a + b in self.rank]
            if not found:
                return tokens, halves
            k = min(found)[1]
            halves = self.ids[tokens[k]], self.ids[tokens[k + 1]]
            tokens[k : k + 2] = [tokens[k] + tokens[k + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two tokens.

        Undoes the merges that made the two tokens, the latest first. A merge across the
        border would have come before the one undone last if its rank is better; of equal
        ranks the one further left comes first.
        """
        left_next = right_next = _NEVER
        while True:
            across = self.rank.get(self.text[left] + self.text[right], _NEVER)
            if across < left_next and across <= right_next and across != _NEVER:
                return False
            at_left, at_right = self.made_at[left], self.made_at[right]
            if at_left < 0 and at_right < 0:
                return True
            if at_left > at_right:
                left_next, left = at_left, self.halves[left][1]
            else:
                right_next, right = at_right, self.halves[right][0]

    def _word(self, text: str) -> list[int]:
        """The ids of a text without runs of spaces."""
        last = [_UNKNOWN] * (len(text) + 1)
        length, apart = self.length, self.apart
        for end, piece in self.automaton.iter(text):
            if last[end + 1] != _UNKNOWN:
                continue
            before = last[end + 1 - length[piece]]
            if before != _UNKNOWN:
                key = before << 32 | piece
                fits = apart.get(key)
                if fits is None:
                    fits = apart[key] = self._stay_apart(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece == _UNKNOWN:
                ids += [self.bytes[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= length[piece]
        return ids[::-1]

    def _gap(self, size: int) -> list[int]:
        """The ids of a run of spaces; merges of spaces come last and start at the left."""
        full, rest = divmod(size, self.longest_gap)
        return [self.ids[SPACE * self.longest_gap]] * full + [self.ids[t] for t in self._merged(SPACE * rest)[0]]

    def _encode_spans(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        sizes = np.empty(len(spans), dtype=np.int64)
        if len(self.apart) > 2_000_000:
            self.apart.clear()
        for k, span in enumerate(spans):
            text, before = span.decode(), len(ids)
            gap = len(text) - len(text.lstrip(" "))
            if gap < 2:
                ids += self._word(text.replace(" ", SPACE))
            else:
                word = self._word(SPACE + text[gap:]) if gap < len(text) else [self.ids[SPACE]]
                alone = word[0] == self.ids[SPACE]  # the last space joins the others unless the word took it
                ids += self._gap(gap - 1 + alone) + word[alone:]
            sizes[k] = len(ids) - before
        return np.array(ids, dtype=np.int32), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts in a row without begin and end ids, and how many each text has."""
        raw = [f" {text}".replace(SPACE, " ").encode() if text else b"" for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
        data = b"".join(raw)
        if not data:
            return np.empty(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        values = np.frombuffer(data, dtype=np.uint8)
        new = np.ones(len(values), dtype=bool)
        new[1:] = ~self.meet[values[:-1], values[1:]] & (values[1:] & 0xC0 != 0x80)
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(new)
        at, sizes = self.table.look_up(data, starts, np.append(starts[1:], len(values)))
        totals = np.concatenate([[0], np.cumsum(sizes)])
        return self.table.ids[textbytes.spread(at, sizes)], np.diff(totals[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _code(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        begin, end = encoder.processor.bos_id(), encoder.processor.eos_id()
        for batch in batches:
            for start, stop in textbytes.slices(batch["text"]):
                ids, sizes = encoder.encode([text or "" for text in batch["text"][start:stop].to_pylist()])
                ends = np.cumsum(sizes)
                ids = np.insert(ids, np.stack([ends - sizes, ends], axis=1).ravel(), [begin, end] * len(sizes)).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(sizes + 2)]).tolist()
                each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                decoded = [encoder.processor.decode(one.tolist()) for one in each]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], pa.array([one.tobytes() for one in each], pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return code


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids`` (little-endian unsigned 32-bit words) and the ``decoded`` text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_code(model), "doc_id long, ids binary, decoded string")


def digests(coded: DataFrame) -> DataFrame:
    """Per row: the number of ids and SHA-256 digests of the ids and of the decoded text."""
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
