"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie. Each node has a failure link, the node of what remains to be
matched once the tokens that are certain by then are taken off, and the number of those
tokens. A word is then counted in one walk, linear in its length.

Words are runs of characters other than ASCII white space, each with a word-start mark
before it. A word with a part that no piece covers counts as one unknown token. Null, empty
and blank texts have none. Repeated rows are counted each by itself; extra columns are
kept, save those named like a result column; an empty table gives no rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hourcast.llm import textbytes

MARK = "▁"
_NOWHERE = -1


class LongestMatch:
    """Counts greedy longest-match tokens of words."""

    def __init__(self, pieces: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    ends[len(self.next)] = False
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = node > 0
        self.link, self.popped = [_NOWHERE] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for c, child in self.next[node].items():
                queue.append(child)
                if ends[child]:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                at, tokens = self.link[node], self.popped[node]
                while at != _NOWHERE and c not in self.next[at]:
                    at, tokens = self.link[at], tokens + self.popped[at]
                if at != _NOWHERE:
                    self.link[child], self.popped[child] = self.next[at][c], tokens

    def count(self, word: str) -> int:
        node, tokens = 0, 0
        for c in word:
            while c not in self.next[node]:
                tokens += self.popped[node]
                node = self.link[node]
                if node == _NOWHERE:
                    return 1
            node = self.next[node][c]
        while node:
            tokens += self.popped[node]
            node = self.link[node]
            if node == _NOWHERE:
                return 1
        return tokens


def _count(matcher: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

    def counts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [matcher.value.count(MARK + word.decode()) for word in words]
        return np.array(found, dtype=np.int32), np.ones(len(words), dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = textbytes.TokenTable(counts)
        for whole in batches:
            for start, stop in textbytes.slices(whole["text"]):
                batch = whole.slice(start, stop - start)
                data, offsets = textbytes.joined(batch["text"])
                starts, ends = textbytes.runs(~space[np.frombuffer(data, dtype=np.uint8)])
                at, _ = table.look_up(data, starts, ends)  # may move the table's ids
                sizes = table.ids[at]
                first = np.searchsorted(starts, offsets)
                tokens = np.diff(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[first])
                names = batch.schema.names
                columns = [*(batch[name] for name in names), pa.array(np.diff(first)), pa.array(tokens)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_words", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """The documents with ``n_words`` and ``n_tokens`` under a vocabulary whose word-initial pieces start with ``MARK``."""
    docs = docs.drop("n_words", "n_tokens")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    matcher = docs.sparkSession.sparkContext.broadcast(LongestMatch(pieces))
    return docs.mapInArrow(_count(matcher), ", ".join([*fields, "n_words long", "n_tokens long"]))
