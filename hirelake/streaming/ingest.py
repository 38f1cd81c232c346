"""Continuous ingest of export files arriving in a watched folder.

Each job is a file-source stream whose progress (which files were taken in
which micro-batch) lives in its checkpoint folder, so a stop and restart
resumes without loss or repeats. New files are read as splittable text;
inside ``foreachBatch`` their lines are numbered (``sources.files``) and go
through the same distributed loaders as the batch rebuild, so a large
delivered file is spread over many tasks.

Output is written to ``{table}/batch=<id>``: if a micro-batch is replayed
after a failure (its output written, its commit not yet recorded), the replay
finds that folder committed and leaves it, so every file counts exactly once.
Readers take the committed folders as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.sources import json_docs
from hirelake.sources.csv_loaders import positional_from_records, postings_from_records
from hirelake.sources.csv_records import parsed_records
from hirelake.sources.files import number_lines, text_scan
from hirelake.plans.reports import latest_headcount_per_company


def _file_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    """New files of ``source_dir``: all that wait, or at most ``max_files`` per micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return text_scan(reader, source_dir)


def _batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/batch={batch_id:012d}"


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    success = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return success.getFileSystem(spark._jsc.hadoopConfiguration()).exists(success)


def write_once(df: DataFrame, path: str, stateful: bool = False) -> bool:
    """Write a micro-batch output folder unless an earlier attempt of the same batch committed it; say if it was written.

    A replayed batch reads the same files and so would write the same rows:
    a committed folder is kept as it is. Otherwise the folder can only hold
    this batch's own uncommitted leftovers, which the write replaces. A
    stateful batch is still run (into the no-op sink) when its folder is kept,
    because its state is committed only when the batch executes.
    """
    if not _committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
        return True
    if stateful:
        df.write.format("noop").mode("overwrite").save()
    return False


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_postings_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append typed postings from posting CSV files as they arrive; each file binds by its own header."""

    def handle(files: DataFrame, batch_id: int) -> None:
        rows = postings_from_records(parsed_records(number_lines(files)), kind=None)
        write_once(rows, _batch_path(table_path, batch_id))

    return _run(_file_stream(spark, source_dir, max_files), handle, checkpoint, available_now, "postings_ingest")


def start_json_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                      checkpoint: str, kind: str = "job_industries", available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Flatten well-formed JSON documents into ``table_path``; malformed lines go to ``quarantine_path``."""
    cleaner = json_docs.CLEANERS[kind]

    def handle(files: DataFrame, batch_id: int) -> None:
        lines = number_lines(files).withColumn("file_name", F.concat(F.lit(f"{kind}/"), F.col("file_name")))
        checked = json_docs.classify_lines(lines).persist()
        try:
            write_once(cleaner(checked.where(F.col("ok")).select("data")), _batch_path(table_path, batch_id))
            write_once(checked.where(~F.col("ok")).select(
                "file_name", "kind", "line_no", F.col("line").alias("raw_text")),
                _batch_path(quarantine_path, batch_id))
        finally:
            checked.unpersist()

    return _run(_file_stream(spark, source_dir, max_files), handle, checkpoint, available_now, "json_ingest")


def start_headcount_latest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None,
                           compact_every: int = 20, view: str | None = None) -> StreamingQuery:
    """Keep each company's latest snapshot as headcount CSV files arrive (upsert by company).

    Each micro-batch writes only its own per-company maxima of
    (time, headcount, followers) as ``batch=<id>``; every ``compact_every``
    batches the newest base and the deltas after it are merged into
    ``base=<id>``. ``read_headcount_state`` merges the newest base with the
    later deltas by the same maximum, so a late, older snapshot never replaces
    a newer one, repeats change nothing, and a micro-batch costs its own rows,
    not the whole table. Every output is a pure function of committed inputs,
    so a replayed batch rewrites the same folders. ``view`` names a catalog view
    with one row per company; each batch lets it read the folders that count, in
    one catalog call.
    """

    def handle(files: DataFrame, batch_id: int) -> None:
        rows = positional_from_records(parsed_records(number_lines(files)), None, schemas.EMPLOYEE_COUNTS)
        write_once(latest_headcount_per_company(rows), _batch_path(table_path, batch_id))
        if (batch_id + 1) % compact_every == 0:
            write_once(read_headcount_state(spark, table_path, upto=batch_id), _base_path(table_path, batch_id))
        if view:
            show_headcount_state(spark, table_path, view)

    return _run(_file_stream(spark, source_dir, max_files), handle, checkpoint, available_now, "headcount_latest")


def _base_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/base={batch_id:012d}"


def _state_folders(spark: SparkSession, table_path: str, upto: int | None = None) -> list[str]:
    """The newest base and the deltas written after it."""
    bases = [v for v in _committed_versions(spark, table_path, "base") if upto is None or v <= upto]
    since = bases[-1] if bases else -1
    deltas = [v for v in _committed_versions(spark, table_path)
              if v > since and (upto is None or v <= upto)]
    return ([_base_path(table_path, since)] if bases else []) + [_batch_path(table_path, v) for v in deltas]


def read_headcount_state(spark: SparkSession, table_path: str, upto: int | None = None) -> DataFrame:
    """Latest snapshot per company: the newest base merged with the deltas written after it."""
    paths = _state_folders(spark, table_path, upto)
    if not paths:
        return spark.createDataFrame([], schemas.EMPLOYEE_COUNTS)
    return latest_headcount_per_company(spark.read.schema(schemas.EMPLOYEE_COUNTS).parquet(*paths))


def show_headcount_state(spark: SparkSession, table_path: str, view: str) -> None:
    """Let the catalog view ``view`` return what ``read_headcount_state`` does."""
    rows = " UNION ALL ".join(f"SELECT company_id, time_recorded, employee_count, follower_count FROM parquet.`{p}`" for p in _state_folders(spark, table_path))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT company_id, latest.* FROM (SELECT company_id, "
              f"max(struct(time_recorded, employee_count, follower_count)) AS latest FROM ({rows}) GROUP BY company_id)")


def _committed_versions(spark: SparkSession, table_path: str, prefix: str = "batch") -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith(f"{prefix}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest_version(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed ``batch=<id>`` version of a versioned table (optionally older than ``before``)."""
    versions = [v for v in _committed_versions(spark, table_path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(_batch_path(table_path, versions[-1]))


def read_appended(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All committed micro-batch outputs of an appended table."""
    versions = _committed_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_batch_path(table_path, v) for v in versions])
