"""Scoring the request log as a stream, with a checkpoint.

Each micro-batch of requests is validated and scored with the models'
current ``prod`` versions (see ``hourcast.plans.scoring``) and the
predictions, carrying the version used, are appended to a predictions table.
Each batch is written as its own ``batch_id`` partition with a dynamic
overwrite, so a batch replayed after a failure replaces its own rows rather
than adding them twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators.tables import write_partitions
from hourcast.plans.scoring import score_with_trees
from hourcast.session import new_run_dir
from hourcast.sources.tables import read_table, table_path
from hourcast.streaming.ingest import file_stream


def run_scoring_stream(
    spark: SparkSession,
    requests_path: str,
    score: Callable[[DataFrame], DataFrame],
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Apply ``score`` to every not-yet-consumed request file, append predictions, then stop."""
    predictions_path = os.path.join(out_dir, "predictions")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitions(scored, predictions_path, ["batch_id"])

    query = (
        file_stream(spark, requests_path, max_files_per_trigger)
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoints", "requests"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return predictions_path


def scored_request_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All predictions for the request log read as a stream; each batch looks up the prod versions anew."""

    def score(batch: DataFrame) -> DataFrame:
        return score_with_trees(batch, read_table(spark, root, "model_aliases"), read_table(spark, root, "saved_trees"))

    out = out_dir or new_run_dir(spark, "scoring-stream")
    return spark.read.parquet(run_scoring_stream(spark, table_path(root, "score_requests"), score, out))
