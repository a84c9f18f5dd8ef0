"""Jobs over the tuning, run and alias logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import ranking
from hourcast.operators.tables import table_exists, write_partitions
from hourcast.session import new_run_dir
from hourcast.sources.tables import read_table


def study_winners(spark: SparkSession, root: str) -> DataFrame:
    """Best trial of every tuning study."""
    return ranking.best_trial(read_table(spark, root, "tuning_trials"))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Runs of every model ranked by test MAPE."""
    return ranking.leaderboard(read_table(spark, root, "model_runs"))


def promote(spark: SparkSession, root: str, alias_table_path: str | None = None) -> DataFrame:
    """Decide promotions and write the alias table with the new prod versions.

    The incumbents are those of the table at ``alias_table_path`` once it exists,
    before that the stored aliases, so a promotion lasts until a better run comes.
    The updated aliases are written there (by default to a fresh folder); the
    returned rows are the per-model decisions.
    """
    runs = read_table(spark, root, "model_runs")
    folder = new_run_dir(spark, "promotion")
    path = alias_table_path or f"{folder}/aliases"
    aliases = spark.read.parquet(path) if table_exists(spark, path) else read_table(spark, root, "model_aliases")
    ranking.promotion_decisions(runs, aliases).write.parquet(f"{folder}/decisions")
    decisions = spark.read.parquet(f"{folder}/decisions")
    ranking.updated_aliases(aliases, decisions, runs).write.parquet(f"{folder}/updated")
    write_partitions(spark.read.parquet(f"{folder}/updated"), path, ["alias"])
    return decisions
