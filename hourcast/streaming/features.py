"""The feature table kept current from both live feeds.

Each batch of landed pages or payloads is first merged into the demand or weather table,
as in ``hourcast.streaming.ingest``. Then the features of the series that it touches are
derived from the tables as they now stand, and rows that differ from the stored ones are
upserted. A late or revised hour thus also corrects the lags and means of later rows.

The features follow from the tables alone, and the tables don't depend on how input is cut
into batches or ordered; so neither does the result, and a replayed batch changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import LABEL
from hourcast.operators.tables import create_table, month_of, read_typed, remove_own, table_exists, upsert_table
from hourcast.plans.features import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA, build_features, hours_spanned, join_demand_weather
from hourcast.plans.ingest import (
    INGESTED_DEMAND_SCHEMA,
    INGESTED_WEATHER_SCHEMA,
    apply_demand_pages,
    apply_weather_payloads,
    demand_records_from_pages,
)
from hourcast.plans.staging import MEASURES, stage_weather
from hourcast.session import new_run_dir
from hourcast.sources import feed, weather
from hourcast.sources.tables import read_table, table_path
from hourcast.streaming.ingest import file_stream


class LiveFeatures:
    """The demand, weather and feature tables under one folder, and how batches change them."""

    def __init__(self, spark: SparkSession, out_dir: str, subregions: DataFrame, grids: DataFrame) -> None:
        self.spark, self.out_dir, self.subregions = spark, out_dir, subregions
        self.demand, self.weather, self.features, self.archive = (os.path.join(out_dir, name) for name in ("demand", "weather", "features", "archive"))
        create_table(spark, self.demand, INGESTED_DEMAND_SCHEMA, ["period_month"])
        create_table(spark, self.weather, INGESTED_WEATHER_SCHEMA, ["period_month"])
        create_table(spark, self.features, FEATURE_TABLE_SCHEMA, ["period_month"])
        if not table_exists(spark, os.path.join(self.archive, "_SUCCESS")):
            stage_weather(grids).write.mode("overwrite").parquet(self.archive)

    def apply_pages(self, batch: DataFrame, batch_id: int) -> None:
        self._quarantine(feed.quarantined_pages(batch), "pages", batch_id)
        apply_demand_pages(self.spark, batch, self.demand)
        self._refresh(demand_records_from_pages(batch).select("subba").distinct())

    def apply_payloads(self, batch: DataFrame, batch_id: int) -> None:
        self._quarantine(weather.rejected_payloads(batch), "payloads", batch_id)
        apply_weather_payloads(self.spark, batch, self.weather)
        self._refresh(self.subregions.join(batch.select("point_id").distinct(), "point_id", "left_semi").select("subba"))

    def table(self) -> DataFrame:
        return read_typed(self.spark, self.features, FEATURE_TABLE_SCHEMA).select(*FEATURE_TABLE_COLUMNS)

    def _quarantine(self, rows: DataFrame, feed_name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.out_dir, "quarantine", feed_name, f"batch_id={batch_id}"))

    def _refresh(self, series: DataFrame) -> None:
        """Upserts the feature rows of ``series`` that no longer agree with the tables."""
        demand = read_typed(self.spark, self.demand, INGESTED_DEMAND_SCHEMA).select("subba", "period", F.col("value").alias(LABEL))
        observed = read_typed(self.spark, self.weather, INGESTED_WEATHER_SCHEMA).select("point_id", "period", *MEASURES)
        archive = self.spark.read.parquet(self.archive).join(observed, ["point_id", "period"], "left_anti")
        joined = join_demand_weather(demand.join(series, "subba", "left_semi"), observed.unionByName(archive), self.subregions)
        rows = build_features(joined, hours=hours_spanned(demand)).withColumn("period_month", month_of("period"))
        stored = read_typed(self.spark, self.features, FEATURE_TABLE_SCHEMA).join(series, "subba", "left_semi")
        changed = f"{self.features}.changed-{uuid.uuid4().hex[:12]}"
        rows.exceptAll(stored.select(*rows.columns)).write.parquet(changed)
        upsert_table(self.spark, self.features, self.spark.read.parquet(changed), ["subba", "period"], FEATURE_TABLE_SCHEMA, ["period_month"])
        remove_own(self.spark, changed)


def run_live_features(
    spark: SparkSession,
    pages_path: str,
    payloads_path: str,
    subregions: DataFrame,
    grids: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Applies all landed files that the checkpoints under ``out_dir`` don't name yet, then stops; returns the feature table."""
    live = LiveFeatures(spark, out_dir, subregions, grids)
    for name, path, apply in (("pages", pages_path, live.apply_pages), ("payloads", payloads_path, live.apply_payloads)):
        stream = file_stream(spark, path, max_files_per_trigger).writeStream.foreachBatch(apply)
        stream.option("checkpointLocation", os.path.join(out_dir, "checkpoints", name)).trigger(availableNow=True).start().awaitTermination()
    return live.table()


def live_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The feature table after all landed pages and payloads."""
    pages, payloads = table_path(root, "load_pages"), table_path(root, "weather_payloads")
    subregions, grids = read_table(spark, root, "subregions"), read_table(spark, root, "weather_grids")
    return run_live_features(spark, pages, payloads, subregions, grids, out_dir or new_run_dir(spark, "live-features"))
