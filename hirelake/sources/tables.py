"""Reading and replacing stored tables.

Tables are Parquet directories registered in a session-catalog database. A new
version of a table is written to a folder of its own. When it is complete, one
catalog call lets the table read that folder, so a failed load leaves the earlier
version in place and readers find one version or the other. Folders of
versions that earlier runs wrote stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base`` (``{base}/{name}.parquet``)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazily reads named Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)


class CatalogTables:
    """Lazily reads the tables of one session-catalog database by name."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` unless it exists; return the folder that holds its tables."""
    root = (location or f"{warehouse_dir(spark)}/{database}.db").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    return root


def table_location(spark: SparkSession, database: str, name: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
    loc = {r[0]: r[1] for r in rows}.get("Location")
    root = (loc or f"{warehouse_dir(spark)}/{database}.db").rstrip("/")
    return f"{root}/{name}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has made and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def point_table(spark: SparkSession, name: str, folder: str) -> None:
    """Let the table called ``name`` read the Parquet files in ``folder`` from now on; create it if need be.

    An existing table is switched in one catalog call, so a reader sees its earlier rows or the new
    ones. Only a table whose columns differ, or that has buckets or partitions, is dropped first.
    """
    at = "'" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if spark.catalog.tableExists(name):
        columns = spark.catalog.listColumns(name)
        if not any(c.isBucket or c.isPartition for c in columns) and spark.table(name).dtypes == spark.read.parquet(folder).dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {at}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {at}")


class NewVersions:
    """New versions of tables of one database, readable here until ``publish`` gives them their names."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database, self.run = spark, database, uuid.uuid4().hex[:12]
        self.written: dict[str, str] = {}
        self.plain: dict[str, bool] = {}

    def _pending(self, name: str) -> str:
        return f"`{self.database}`.`{name}__{self.run}`"

    def write(self, df: DataFrame, name: str, bucket_by: tuple[str, int] | None = None, partition_by: str | None = None) -> None:
        """Write ``df`` as the next version of ``name``, in one Spark job.

        ``bucket_by=(column, n)`` stores it in ``n`` buckets of ``column`` (one file per bucket):
        later joins and aggregations on that column between tables bucketed the same way read
        co-located data instead of shuffling it.
        """
        path = f"{table_location(self.spark, self.database, name)}-{self.run}"
        if bucket_by is None:
            writer = df.write.partitionBy(partition_by) if partition_by else df.write
        else:
            col, n = bucket_by
            writer = df.repartition(n, col).write.bucketBy(n, col).sortBy(col)
        writer.format("parquet").option("path", path).saveAsTable(self._pending(name))
        self.written[name] = path
        self.plain[name] = bucket_by is None and partition_by is None

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self._pending(name))

    def publish(self, *names: str) -> None:
        """Let the given versions (by default all that were written) take the place of the earlier ones."""
        for name in names or tuple(self.written):
            target = f"`{self.database}`.`{name}`"
            if self.plain[name]:
                point_table(self.spark, target, self.written[name])
                self.spark.sql(f"DROP TABLE {self._pending(name)}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {target}")
                self.spark.sql(f"ALTER TABLE {self._pending(name)} RENAME TO {target}")

    def discard(self, *names: str) -> None:
        """Remove versions that won't be published, with their files."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._pending(name)}")
            remove_folder(self.spark, self.written[name])


def replace_table(df: DataFrame, database: str, name: str, bucket_by: tuple[str, int] | None = None) -> str:
    """Store ``df`` as ``database.name`` in place of any earlier table; return the qualified name.

    If the write fails (for instance on a bad literal in a strict load), the earlier table stays.
    """
    version = NewVersions(df.sparkSession, database)
    version.write(df, name, bucket_by)
    version.publish()
    return f"`{database}`.`{name}`"


def stored_as(df: DataFrame, database: str, name: str) -> DataFrame:
    """Replace ``database.name`` by ``df`` and read it back."""
    ensure_database(df.sparkSession, database)
    return df.sparkSession.table(replace_table(df, database, name))


def create_empty_table(spark: SparkSession, database: str, name: str, schema, partition_by: tuple[str, str] | None = None) -> str:
    """Create ``database.name`` with ``schema`` and no rows, discarding any earlier table.

    ``partition_by=(column, type)`` adds a partition column.
    """
    rows = spark.createDataFrame([], schema)
    if partition_by is None:
        return replace_table(rows, database, name)
    column, kind = partition_by
    version = NewVersions(spark, database)
    version.write(rows.withColumn(column, F.lit(None).cast(kind)), name, partition_by=column)
    version.publish()
    return f"`{database}`.`{name}`"


def insert_rows(spark: SparkSession, database: str, name: str, rows, columns) -> None:
    """Append literal ``rows`` to an existing table, binding them to ``columns`` by name."""
    target = spark.table(f"`{database}`.`{name}`")
    types = {f.name: f.dataType for f in target.schema.fields}
    schema = ", ".join(f"`{c}` {types[c].simpleString()}" for c in columns)
    new = spark.createDataFrame(list(rows), schema)
    ordered = new.select(*[new[c] if c in columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])
    ordered.write.mode("append").insertInto(f"`{database}`.`{name}`")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; stays lazy."""
    return df.toDF(*[c.lower() for c in df.columns])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder) when set; otherwise a folder under the warehouse, which is shared
    storage on a cluster, and records it as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(conf)
    return conf.rstrip("/")


def fresh_subdir(root: str, prefix: str) -> str:
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
