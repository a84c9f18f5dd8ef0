"""Typed tables on Parquet: create if absent, partitioned writes and upserts.

Parquet has no transactions, so an upsert is staged: the merged rows of the
touched partitions are written to a staging folder first, then swapped in
with a dynamic partition overwrite that leaves every other partition alone.
This assumes one writer at a time and is not atomic across partitions. Where
the table format supports ``MERGE INTO`` (Delta, Iceberg), use that instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators.dedup import latest_per_key


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this module with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def create_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> bool:
    """Create an empty table with exactly ``schema`` unless one exists; True if created.

    An existing table is left untouched: its rows and schema stay as they are.
    """
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], clustered: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it touches.

    Writing the same rows again leaves the same table. Rows are clustered by
    partition before writing so each task writes few files; adaptive execution
    spreads a partition that is larger than its advisory size over more tasks. Rows that are
    ``clustered`` so already are written as they lie.
    """
    rows = df if clustered else df.hint("rebalance", *(F.col(name) for name in partition_by))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two source rows share a key: a merge could not tell which to apply."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        sample = {k: dup[0][k] for k in keys}
        raise ValueError(f"source has several rows for key {sample}; give a version column to pick one")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] | None = None,
) -> DataFrame:
    """The rows of ``target`` after merging ``source``: the upsert as a query.

    Matched keys take the source row whole, even where it holds NULL; new keys
    are inserted; nothing is deleted. Without ``version`` duplicate source keys
    are an error. With ``version`` the source is first reduced to its latest
    row per key, and a target row carrying a newer version than the source row
    is kept, so a stale batch replayed late cannot undo a revision. Applying
    the same source twice gives the same rows.
    """
    keys = list(keys)
    source = source.select(*target.columns)
    if version is None:
        check_unique_keys(source, keys)
        return target.join(source.select(*keys), keys, "left_anti").unionByName(source)
    version = list(version)
    source = latest_per_key(source, keys, version)
    both = target.withColumn("__from_source", F.lit(0)).unionByName(source.withColumn("__from_source", F.lit(1)))
    return latest_per_key(both, keys, [*version, "__from_source"]).drop("__from_source")


def upsert_table(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    schema: T.StructType,
    partition_by: Sequence[str],
    version: Sequence[str] | None = None,
) -> None:
    """Merge ``source`` into the partitioned table at ``path``, rewriting only touched partitions.

    The partitions touched are those of the source rows (a short list of
    partition values, such as months, is all that reaches the driver). The
    merged rows of those partitions are staged beside the table and then
    swapped in with a dynamic partition overwrite.
    """
    create_table(spark, path, schema, partition_by)
    source = source.select(*[f.name for f in schema.fields])
    touched = [tuple(r) for r in source.select(*partition_by).distinct().collect()]
    if not touched:
        return
    target = read_typed(spark, path, schema)
    cond = None
    for values in touched:
        c = None
        for col_name, value in zip(partition_by, values):
            term = F.col(col_name).eqNullSafe(F.lit(value))
            c = term if c is None else c & term
        cond = c if cond is None else cond | c
    merged = merge_rows(target.where(cond), source, keys, version)
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    write_partitions(read_typed(spark, staging, schema), path, partition_by)
    remove_own(spark, staging)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller made in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def month_of(period_col: str = "period") -> F.Column:
    """First day of the UTC month of a naive UTC stamp, the usual partition value."""
    return F.trunc(F.col(period_col).cast("date"), "month")
