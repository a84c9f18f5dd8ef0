"""Winnowed passage search against a plain comparison of all word windows."""

from __future__ import annotations

import random
import re

import pytest

from hourcast.llm import decontamination


def expected(text, items):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def made_up_tables():
    """Texts of few distinct words, so that they share spans of all lengths."""
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["a", "b", "Cé", "d1"]) + draw.choice(["", ",", "\n", "-x"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 7, 9, 10, 11, 30]))) for i in range(25)]
    items = [x for x in items if len(x[1].split()) > 5] + [(90, "one b"), (91, None), (92, ""), (93, "... !"), (94, items[-1][1]), (94, "a a b b")]
    docs = [(i, text(draw.choice([0, 1, 8, 10, 60, 400]))) for i in range(60)]
    docs += [(100, items[0][1]), (100, items[0][1]), (101, "one b"), (102, None), (None, "x " + items[1][1].upper() + " y"), (103, "zz " * 5000 + items[2][1])]
    return docs, items


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 150])
def test_hits_equal_those_of_all_windows(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs, items = made_up_tables()
    table = spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, n_words string")
    rows = decontamination.find_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = [(r.doc_id, r.text, r.n_words, sum(s.end - s.start for s in r.hit_spans), sorted(r.hit_items)) for r in rows]
    assert sorted(got, key=repr) == sorted(((i, t, *expected(t, items)) for i, t in docs), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.where("false")
    found = decontamination.find_passages(docs, none.withColumnRenamed("doc_id", "item_id"))
    assert [tuple(r) for r in decontamination.contamination(found).select("n_words", "n_hit", "n_items", "contaminated").collect()] == [(2, 0, 0, False)]
    assert decontamination.find_passages(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
