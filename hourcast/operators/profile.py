"""Column profiles of raw tables: value counts, constant columns and overviews.

Each profile is aggregated inside Spark and returned as one row per column. Exact distinct
counts take one pass for each column, which reads that column alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value of ``column``, largest count first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(count_col).desc(), F.col(column))
    )


def expected_vs_other(df: DataFrame, column: str, expected: str) -> DataFrame:
    """One row: rows equal to ``expected`` and rows with another non-NULL value; 0 when absent."""
    c = F.col(column)
    return df.agg(
        F.count_if(c == F.lit(expected)).alias("expected_count"),
        F.count_if(c.isNotNull() & (c != F.lit(expected))).alias("other_count"),
    )


def _unpivot(row_df: DataFrame, entries: list[F.Column]) -> DataFrame:
    return row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _rows_per_value(df: DataFrame, column: str) -> DataFrame:
    """The rows that hold each value of a column, NULL among them."""
    return df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: distinct non-NULL values and whether there is exactly one.

    NULLs are ignored, so one value plus NULLs is constant; an all-NULL
    column is not.
    """
    counts = [
        _rows_per_value(df, c).agg(F.count("value").alias("n_distinct")).select(F.lit(c).alias("column_name"), "n_distinct", (F.col("n_distinct") == 1).alias("is_constant"))
        for c in columns or df.columns
    ]
    return reduce(DataFrame.unionByName, counts)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def profile(df: DataFrame, approx_distinct: bool = False, rsd: float = 0.01) -> DataFrame:
    """Table shape and a per-column overview, one row per column.

    n_rows, n_nulls, n_distinct (non-NULL; estimated with HyperLogLog++ when
    ``approx_distinct``), min and max as text in Spark's cast form (strings
    compare by code point), and, beside exact counts, population mean and deviation
    for numeric columns. The exact overview of a column follows from its rows per value, which
    are combined before their shuffle; the estimate is a fixed-size sketch per task and needs none.
    """
    if approx_distinct:
        return _estimated_profile(df, rsd)
    return reduce(DataFrame.unionByName, [_column_profile(df, f) for f in df.schema.fields])


def _column_profile(df: DataFrame, field: T.StructField) -> DataFrame:
    mean = deviation = F.lit(None)
    if _is_numeric(field.dataType):
        c = F.col(f"`{field.name}`")
        least = df.agg(F.min(c).cast("double")).scalar()  # large ids of a narrow range would lose digits
        mean, deviation = df.agg(F.avg(c)).scalar(), df.agg(F.stddev_pop(c.cast("double") - least)).scalar()
    found = _rows_per_value(df, field.name).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
    )
    return found.select(F.lit(field.name).alias("column_name"), "*", mean.cast("double").alias("mean"), deviation.cast("double").alias("stddev"))


def _estimated_profile(df: DataFrame, rsd: float) -> DataFrame:
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.approx_count_distinct(c, rsd).alias(f"d{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            (F.col("n_rows") - F.col(f"n{i}")).cast("bigint").alias("n_nulls"),
            F.col(f"d{i}").cast("bigint").alias("n_distinct_approx"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(df.agg(*aggs), entries)
