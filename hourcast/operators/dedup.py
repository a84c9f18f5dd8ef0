"""Keeping one row per key: the latest version wins whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` tuple, whole.

    Implemented as ``max_by`` of the row over a struct of the version columns,
    which Spark aggregates partially before the shuffle: each task sends at
    most one row per key it saw, so many repeats of a hot key do not pile up
    in one task. Ties on the full version are copies by construction of the
    feeds; among true ties the choice is arbitrary but deterministic per plan.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in version]))
    return df.groupBy(*keys).agg(winner.alias("__w")).select(*keys, *[F.col("__w")[c].alias(c) for c in rest])
