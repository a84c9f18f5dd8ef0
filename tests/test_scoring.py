"""Request scoring with saved trees: predictions, order, versions and odd requests."""

from __future__ import annotations

import datetime as dt
import json

from hourcast.config import BOOL_FEATURES, FEATURES, INT_FEATURES
from hourcast.plans.scoring import score_with_trees
from hourcast.streaming.scoring import run_scoring_stream

NODE = "struct<feature:string,threshold:double,left:int,right:int,value:double,n_rows:bigint>"


def _instance(lag: float, **changes) -> dict:
    return {c: False if c in BOOL_FEATURES else 1 if c in INT_FEATURES else 1.0 for c in FEATURES} | {"lag_24h": lag} | changes


def _tables(spark):
    day = dt.datetime(2026, 1, 1)
    bodies = [
        ("a", [_instance(20.0), _instance(5.0), _instance(10.0)]),
        ("b", [_instance(20.0)]),
        ("a", [_instance(20.0), _instance(20.0, hour=3_000_000_000)]),  # out of range: the whole request is rejected
        ("no such model", [_instance(20.0)]),
        ("a", []),
    ]
    requests = [(k, day, name, json.dumps({"instances": instances})) for k, (name, instances) in enumerate(bodies)]
    aliases = [("a", "prod", "2"), ("a", "staging", "1"), ("b", "prod", "7")]

    def tree(low, high):
        return [("lag_24h", 10.0, 1, 2, None, 4), (None, None, None, None, low, 2), (None, None, None, None, high, 2)]

    trees = [("a", "2", tree(1.0, 2.0)), ("a", "2", tree(10.0, 20.0)), ("a", "1", tree(0.0, 0.0)), ("b", "7", tree(-1.0, -2.0))]
    return (
        spark.createDataFrame(requests, "request_id long, received_at timestamp_ntz, model_name string, body string"),
        spark.createDataFrame(aliases, "model_name string, alias string, version string"),
        spark.createDataFrame(trees, f"model_name string, version string, nodes array<{NODE}>"),
    )


EXPECTED = [(0, "2", 0, 22.0), (0, "2", 1, 11.0), (0, "2", 2, 22.0), (1, "7", 0, -2.0), (3, None, 0, None)]


def _rows(found):
    return sorted((r.request_id, r.version, r.pos, r.prediction) for r in found.collect())


def test_each_instance_gets_the_sum_of_its_prod_trees(spark):
    assert _rows(score_with_trees(*_tables(spark))) == EXPECTED


def test_the_stream_scores_each_request_once(spark, scratch_dir):
    requests, aliases, trees = _tables(spark)
    requests.write.parquet(f"{scratch_dir}/requests")
    for _ in range(2):  # the second run finds nothing new
        path = run_scoring_stream(spark, f"{scratch_dir}/requests", lambda batch: score_with_trees(batch, aliases, trees), f"{scratch_dir}/out")
    assert _rows(spark.read.parquet(path)) == EXPECTED
