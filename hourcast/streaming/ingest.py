"""Incremental ingestion of both feeds with Structured Streaming.

Landed pages and payloads are read as file streams. Each micro-batch is
applied with ``foreachBatch`` as a version-guarded upsert into the demand and
weather tables, and the stream's checkpoint records which files were
consumed. Because the upsert keeps the greatest (request_end, pulled_at,
pull_id) per key, the final tables do not depend on how input is cut into
batches or in which order batches land, a replayed batch changes nothing,
and a stop and restart from the checkpoint neither loses nor doubles input.
A watermark with ``dropDuplicates`` is deliberately not used: it would keep
the first reading of an hour, where the newest must win.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.tables import read_typed
from hourcast.plans.ingest import (
    INGESTED_DEMAND_SCHEMA,
    apply_demand_pages,
    apply_weather_payloads,
)
from hourcast.session import new_run_dir
from hourcast.sources import feed, weather
from hourcast.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files at ``path`` (a folder, a file or a glob).

    The source takes folders and globs only, so a plain path becomes the glob that matches just it.
    """
    path = path.rstrip("/")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if any(ch in path for ch in "*?[") else f"{path[:-1]}[{path[-1]}]")


def run_incremental_ingest(
    spark: SparkSession,
    pages_path: str,
    payloads_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> tuple[str, str]:
    """Apply every not-yet-consumed landed file of both feeds, then stop.

    Tables and checkpoints live under ``out_dir``; running again with the
    same ``out_dir`` resumes from the checkpoints. Quarantined pages and
    payloads go to a folder for each batch beside the tables, so a replay replaces them. Returns the demand
    and weather table paths.
    """
    demand_path = os.path.join(out_dir, "demand")
    weather_path = os.path.join(out_dir, "weather")

    def apply_pages(batch: DataFrame, batch_id: int) -> None:
        feed.quarantined_pages(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", "pages", f"batch_id={batch_id}"))
        apply_demand_pages(batch.sparkSession, batch, demand_path)

    def apply_payloads(batch: DataFrame, batch_id: int) -> None:
        weather.rejected_payloads(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", "payloads", f"batch_id={batch_id}"))
        apply_weather_payloads(batch.sparkSession, batch, weather_path)

    streams = [
        (file_stream(spark, pages_path, max_files_per_trigger), apply_pages, "pages"),
        (file_stream(spark, payloads_path, max_files_per_trigger), apply_payloads, "payloads"),
    ]
    for stream, fn, name in streams:
        query = (
            stream.writeStream.foreachBatch(fn)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoints", name))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return demand_path, weather_path


def incremental_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Both feeds as streams of landed batches; returns the final demand table."""
    out = out_dir or new_run_dir(spark, "incremental-ingest")
    demand_path, _ = run_incremental_ingest(
        spark, table_path(root, "load_pages"), table_path(root, "weather_payloads"), out
    )
    return read_typed(spark, demand_path, INGESTED_DEMAND_SCHEMA).select("subba", "period", "value", "pull_id")
