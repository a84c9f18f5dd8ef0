"""Counts against plain regular expressions, and outliers planted among ordinary vectors."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hourcast.llm import quality


def expected_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(again)]


def test_counts_of_odd_texts():
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b ", "é", " ", "\n", "a a a ", "|", "\x0b", " ", "😀#", "\nx y\n"]) for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts += [None, "", "\n\n", " ", "a", "word " * 30000, texts[0]]
    assert quality.text_counts(pa.array(texts))[:, :5].tolist() == [expected_counts(t) for t in texts]


def made_up_text(draw, marks):
    return " ".join("".join(draw.choice("etaoin") for _ in range(draw.randint(2, 8))) + draw.choice(["", "", ",", *marks]) for _ in range(draw.randint(60, 300)))


def test_outliers_of_each_group_are_rejected(spark):
    """A third of one group is full of symbols; the other rows are ordinary and stay."""
    draw = random.Random(2)
    rows = [(i, made_up_text(draw, ["$$$"] * 9 if i % 3 == 0 and i < 600 else []), None if i % 2 else "en", "s", "x") for i in range(1200)]
    rows += [(5000, rows[3][1], "xx", "rare", "x"), (5001, rows[1][1], "xx", "rare", "x"), (5002, None, None, None, None), (5003, "few words", "en", "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    counted = quality.with_counts(docs)
    judged = quality.judge(counted, quality.robust_estimates(counted))
    kept = {r.doc_id for r in judged.collect() if r.kept}
    assert kept == {i for i in range(1200) if i % 3 or i >= 600} | {5001}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    counted = quality.with_counts(docs)
    assert quality.judge(counted, quality.robust_estimates(counted)).count() == 0


def test_the_least_determinant_is_that_of_all_halves():
    rng = np.random.default_rng(6)
    for n in (9, 11):
        vectors = rng.normal(size=(n, 4)) + 5 * (rng.random((n, 1)) < 0.3)
        least = quality.LEAST_DEVIATION**2 * np.eye(4)
        halves = itertools.combinations(range(n), (n + 5) // 2)
        best = min(np.linalg.slogdet(np.cov(vectors[list(half)].T, bias=True) + least)[1] for half in halves)
        _, spread = quality.least_determinant(vectors, starts=300)
        assert np.isclose(np.linalg.slogdet(spread / quality._HALF_TO_WHOLE + least)[1], best)


def test_small_groups_keep_ordinary_documents(spark):
    """Sources of every size hold ordinary texts only; nothing is rejected."""
    draw = random.Random(4)
    rows = [(i, made_up_text(draw, [";", "-"]), "en", f"s{int(i ** 0.5)}") for i in range(900)]
    counted = quality.with_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert quality.judge(counted, quality.robust_estimates(counted)).where("not kept").count() == 0
