"""Feed pages read from files through the data source, at once and as a stream."""

from __future__ import annotations

import json
import os

from hourcast.sources import pages


def _land(folder, pull, offset, total, n, copy=0):
    place = os.path.join(folder, f"pull_id={pull}", f"page_offset={offset}")
    os.makedirs(place, exist_ok=True)
    body = json.dumps({"response": {"total": total, "data": [{"value": str(offset + k)} for k in range(n)]}})
    with open(os.path.join(place, f"part-{copy}.txt"), "w") as file:
        file.write(body + "\n")
    return body


def test_every_page_of_every_pull_is_read(spark, scratch_dir):
    pages.register(spark)
    bodies = {(1, offset): _land(scratch_dir, 1, offset, "25", min(10, 25 - offset)) for offset in (0, 10, 20)}
    again = _land(scratch_dir, 1, 10, "25", 10, copy=1)  # lands twice
    bodies[2, 0] = _land(scratch_dir, 2, 0, 0, 0)
    bodies[3, 0], bodies[3, 10] = _land(scratch_dir, 3, 0, 11, 10), None  # the second page never lands
    os.makedirs(os.path.join(scratch_dir, "pull_id=4", "page_offset=0"))
    with open(os.path.join(scratch_dir, "pull_id=4", "page_offset=0", "part-0.txt"), "w") as file:
        file.write('{"response": {"total": 3, "da')  # cut off on purpose
    found = spark.read.format("feed_pages").option("pagesize", 10).load(scratch_dir)
    assert found.rdd.getNumPartitions() == 4
    rows = [(row["pull_id"], row["page_offset"], row["total"], row["body"]) for row in found.collect()]
    totals = {1: 25, 2: 0, 3: 11}
    expected = [(pull, offset, totals[pull], body) for (pull, offset), body in bodies.items()]
    assert sorted(rows, key=str) == sorted([*expected, (1, 10, 25, again), (4, 0, None, '{"response": {"total": 3, "da')], key=str)


def test_a_restarted_stream_neither_skips_nor_repeats_a_page(spark, scratch_dir):
    pages.register(spark)
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")

    def run():
        stream = spark.readStream.format("feed_pages").option("pagesize", 10).load(feed)
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/offsets").option("path", out).trigger(availableNow=True).start()
        query.awaitTermination()
        return sorted((row["pull_id"], row["page_offset"]) for row in spark.read.parquet(out).collect())

    _land(feed, 1, 0, 12, 10), _land(feed, 1, 10, 12, 2), _land(feed, 2, 0, 1, 1)
    assert run() == [(1, 0), (1, 10), (2, 0)]
    assert run() == [(1, 0), (1, 10), (2, 0)]
    _land(feed, 5, 0, 11, 10), _land(feed, 5, 10, 11, 1)
    assert run() == [(1, 0), (1, 10), (2, 0), (5, 0), (5, 10)]
