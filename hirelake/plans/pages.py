"""An ordered list cut into pages, any of which opens without reading those before it.

The list is sorted once and stored with each row's position, in folders of consecutive positions. A
directory table says where each page begins. A page is then a lookup in the directory and a read of one
or two folders, of which Parquet's statistics leave a few row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hirelake.operators.sizing import broadcast_if_few
from hirelake.sources.tables import NewVersions, ensure_database

#: Rows of the list in one folder.
FOLDER = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id: the partition's number, then the row's in 33 bits


def with_positions(df: DataFrame, order: list[str], stage: NewVersions, name: str) -> DataFrame:
    """``df`` with its rows' 1-based ``position`` when sorted by ``order``, ascending with nulls last.

    Rows are dealt out by ranges of ``order``, equal ones too, so that no task gets more than its share.
    The sorted rows are stored under ``name`` before they are counted, as positions rest on both.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = tied.repartitionByRange(*keys, F.col("_tie")).sortWithinPartitions(*keys).drop("_tie")
    stage.write(placed.withColumn("_id", F.monotonically_increasing_id()), name)
    rows = stage[name].withColumn("_part", F.shiftright("_id", _ROW_BITS))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = broadcast_if_few(parts.select("_part", before.alias("_before")), parts)
    position = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return rows.join(starts, "_part").select(*df.columns, position.alias("position"))


def store_pages(df: DataFrame, order: list[str], database: str, name: str, size: int = 50) -> DataFrame:
    """Store ``df`` as the table ``name`` and its directory as ``{name}_pages``; return the directory.

    The directory has (page, first_position, rows) and the first row of each page of ``size`` rows,
    counted from 0. Both tables replace earlier ones.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    new = NewVersions(spark, database)
    pages, sorted_rows = f"{name}_pages", f"_{name}_sorted"
    listed = with_positions(df, order, new, sorted_rows)
    new.write(listed.withColumn("folder", F.floor((F.col("position") - 1) / FOLDER)), name, partition_by="folder")
    last = new[name].agg(F.max("position").alias("_last"))
    starts = new[name].where((F.col("position") - 1) % size == 0).join(F.broadcast(last))  # one row
    new.write(starts.select(F.floor((F.col("position") - 1) / size).alias("page"), F.col("position").alias("first_position"),
                            F.least(F.lit(size), F.col("_last") - F.col("position") + 1).cast("long").alias("rows"), *df.columns), pages)
    new.publish(name, pages)
    new.discard(sorted_rows)
    return spark.table(f"`{database}`.`{pages}`")


def read_page(spark: SparkSession, database: str, name: str, page: int) -> DataFrame:
    """The rows of one page of a list that ``store_pages`` has stored, with their positions, in order; none past the end."""
    found = spark.table(f"`{database}`.`{name}_pages`").where(F.col("page") == page).first()
    first, rows = (found.first_position, found.rows) if found else (0, 0)
    folders = sorted({(first - 1) // FOLDER, (first + rows - 2) // FOLDER})
    listed = spark.table(f"`{database}`.`{name}`").where(F.col("folder").isin(folders) & F.col("position").between(first, first + rows - 1))
    return listed.drop("folder").orderBy("position")
