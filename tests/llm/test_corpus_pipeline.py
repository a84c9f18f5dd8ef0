"""The stages one after the other on a small corpus that the test builds, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, scratch_dir):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 8)))
    text = lambda n=120: " ".join(word() for _ in range(n))
    item = text(30)
    # the credential is made up for the test
    secret = 'token = "0123456789abcdef0123456789abcdef"'
    texts = [text() for _ in range(300)]
    clean = len(texts)
    texts += [texts[0], texts[1] + " more", text() + " " + item, f"{text()} {secret} end", "$$$ " * 200, None, "", "few words"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(5, texts[5], "en", "s", len(texts[5])), (None, text(), None, None, None), (None, text(), None, None, None), (7, text(), "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = sorted((r.doc_id for r in found), key=lambda i: -1 if i is None else i)
    assert kept == [None, None, *sorted([*range(clean), 7, clean + 3])]
    assert next(r.decoded for r in found if r.doc_id == clean + 3).endswith(' [secret]" end')


def test_stages_take_an_empty_table(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_extra_columns_of_any_name_come_through(spark, scratch_dir):
    """Columns named like those that the stages make, and oddly named ones, keep their values."""
    draw = random.Random(3)
    names = "group vector center precision size n_words kept distance base_failed node root own language estimate group0 row id kept_node secrets masked hit_items hit_spans class_id c1 _node label key bands copies".split()
    names += ["a b", "x.y", "q`t"]
    texts = [" ".join("".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 8))) for _ in range(90)) for _ in range(80)]
    rows = [(i, text, "en", "s", len(text), *(f"{name} {i}" for name in names)) for i, text in enumerate(texts)]
    base = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.createDataFrame(rows, [*base, *names])
    spark.createDataFrame([(1, "no passage of any document")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns, name
        assert sorted(map(tuple, found.collect())) == rows, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).count() == len(rows)
