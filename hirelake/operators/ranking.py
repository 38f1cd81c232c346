"""Top-k overall and within groups, with total tie-breaks.

``top_k`` compiles to ``TakeOrderedAndProject`` (each task keeps its own k
best, then one merge), so no full sort happens. ``top_k_per_group`` uses
``row_number`` with a ``<= k`` filter, which Spark turns into a
``WindowGroupLimit`` before the shuffle: a hot group sends at most k rows per
task to the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _order(metric: str, keys) -> list[Column]:
    return [F.col(metric).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, metric: str, keys, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; ties by ``keys`` ascending, nulls last."""
    return df.orderBy(*_order(metric, keys)).limit(k)


def top_k_per_group(df: DataFrame, group: str, metric: str, keys, k: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """Within each ``group`` value (null a group), rows ranked 1..k by ``metric`` descending."""
    w = Window.partitionBy(group).orderBy(*_order(metric, keys))
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
    )
