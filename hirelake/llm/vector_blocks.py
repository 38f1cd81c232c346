"""Comparing a set of query vectors with all vectors, block by block.

Both sides are cut into blocks of bounded size and every pair of blocks is one group, so a task
holds one block of each side however many vectors there are, and a lost task repeats its pair alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hirelake.llm.shared import saved


def comparable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """(id, vector, label) of the rows that can be compared, stored.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no part.
    Of rows that repeat an id, the one with the least vector, then label, stands for it.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    known = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), label.alias("label")).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    one = known.where(finite).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
    return saved(one.select("id", "row.*"))


def compare_in_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                      query_block: int, row_block: int) -> DataFrame:
    """What ``compare(queries, rows)`` returns for every pair of a block of queries and a block of rows.

    Both frames have a column ``id``, which deals them out; blocks hold about the given numbers of rows.
    """
    across, down = (max(1, -(-df.count() // size)) for df, size in ((queries, query_block), (rows, row_block)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        df = df.select(*[F.col(c).alias(c) for c in df.columns])  # both sides may stem from one frame
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, every)

    def one_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        return compare(left.sort_by("id"), right.sort_by("id"))

    pair = ("query_block", "row_block")
    left, right = dealt(queries, pair[0], across, pair[1], down), dealt(rows, pair[1], down, pair[0], across)
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(one_pair, schema)


def matrices(*tables: pa.Table) -> list[np.ndarray]:
    """The column ``vector`` of each table as doubles; vectors shorter than the longest of all end in zeros."""
    lists = [t["vector"].combine_chunks() for t in tables]
    sizes = [np.asarray(v.value_lengths(), np.int64) for v in lists]
    width = max((int(s.max()) for s in sizes if len(s)), default=0)
    out = []
    for v, size in zip(lists, sizes):
        filled = np.zeros((len(v), width))
        filled[np.arange(width) < size[:, None]] = np.asarray(v.flatten())
        out.append(filled)
    return out


def leading(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their ``rank`` from 1; each task keeps ``k`` a group before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)
