"""One page of an ordered result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def paginate(df: DataFrame, order_cols, page: int, size: int, position_col: str = "position") -> DataFrame:
    """Rows ``page*size+1 .. (page+1)*size`` of ``df`` ordered by ``order_cols`` (ascending, nulls last).

    ``orderBy().offset().limit()`` becomes one ``TakeOrderedAndProject``: each
    task keeps its best ``(page+1)*size`` rows, so the whole table is never
    sorted in one place. The 1-based ``position`` is numbered inside the page,
    which holds at most ``size`` rows.
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    page_rows = df.orderBy(*order).offset(page * size).limit(size)
    w = Window.orderBy(*order)
    return page_rows.withColumn(position_col, (F.row_number().over(w) + F.lit(page * size)).cast("long"))
