"""Classes and link counts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from hourcast.llm import near_duplicates


def shingles(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = [shingles(text) for _, text in docs]
    same = lambda i, j: (docs[i][1] or "") == (docs[j][1] or "") or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0
    near = [[j for j in range(len(docs)) if j != i and same(i, j)] for i in range(len(docs))]
    label = [*range(len(docs))]
    for _ in docs:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(docs))]
    least = {k: min(docs[i][0] for i in range(len(docs)) if label[i] == k) for k in label}
    return sorted((docs[i][0], least[label[i]], len(near[i])) for i in range(len(docs)))


def made_up_documents():
    """Families of texts with a few words changed, one of them large, beside copies and short texts."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [word() for _ in range(3)] + ["a b", "A, b!", "", None, None, "...", "...", "one two three four five six", "x " * 30000]
    for size in [1] * 20 + [4] * 15 + [70]:
        base = [word() for _ in range(draw.randint(60, 160))]
        for _ in range(size):
            own = base.copy()
            for _ in range(draw.randint(0, 2)):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += texts[20:60]
    ids = [*range(len(texts))]
    draw.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("block_rows", [near_duplicates.BLOCK_ROWS, 16])
def test_classes_and_links_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_duplicates, "RECALL", 1 - 1e-9)
    docs = made_up_documents()
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, node int, size int")
    found = near_duplicates.near_duplicate_classes(table).select("doc_id", "class_id", "n_links").collect()
    assert sorted(tuple(r) for r in found) == expected(docs)


def test_groups_of_few_long_texts_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 150)
    monkeypatch.setattr(near_duplicates, "RECALL", 1 - 1e-9)
    draw = random.Random(5)
    texts = []
    for size in [2] * 20 + [3] * 10 + [5] * 10:
        base = ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(120)]
        texts += [" ".join([*base, f"end{'abcde'[k]}"]) for k in range(size)]
    docs = list(enumerate(texts))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "class_id", "n_links").collect()) == expected(docs)


def test_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_bands_reach_the_recall():
    bands, rows = near_duplicates.band_shape(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
