"""Running dashboard counts over a stream of posting rows.

Postings arrive as Parquet files in a folder. A streaming aggregation keeps
the counts in Spark's state store (checkpointed), so a stop and restart
resumes from the committed state without counting a row twice. Each
micro-batch writes the complete current result as version ``batch=<id>``
and, when that is complete, lets the result view read it. ``read_latest_version``
returns the newest version without the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.sources.tables import remove_folder
from hirelake.streaming.ingest import _batch_path, write_once


def _posting_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.JOB_POSTINGS)
    return ((reader.option("maxFilesPerTrigger", max_files) if max_files else reader)
            .parquet(source_dir))


def _run_complete(counts: DataFrame, result_path: str, checkpoint: str, available_now: bool,
                  name: str, view: str | None) -> StreamingQuery:
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(result_path, batch_id)
        if write_once(batch, path, stateful=True):
            made.append(path)
        if view:  # a view is resolved anew by every reader, while sessions remember where a table lies
            batch.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
            while len(made) > 2:  # the version before this one may still be read
                remove_folder(batch.sparkSession, made.pop(0))

    writer = (counts.writeStream.queryName(name).outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_work_type_counts(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None, view: str | None = None) -> StreamingQuery:
    """Postings per formatted work type (null a group), kept current as posting files arrive.

    ``view`` names a catalog view that always returns the newest complete result; versions that this
    run wrote and replaced are then removed.
    """
    counts = (_posting_stream(spark, source_dir, max_files)
              .groupBy(F.col("formatted_work_type").alias("work_type"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return _run_complete(counts, result_path, checkpoint, available_now, "work_type_counts", view)


def start_industry_counts(spark: SparkSession, source_dir: str, job_industries: DataFrame,
                          result_path: str, checkpoint: str, available_now: bool = True,
                          max_files: int | None = None, view: str | None = None) -> StreamingQuery:
    """Posting-industry pairs per industry id, kept current as posting files arrive; ``view`` as above.

    Each streamed posting joins the complete, static ``job_industries`` table
    on ``job_id`` (a stream-static inner join; null never matches). Each
    micro-batch plans that join afresh; pass a table stored bucketed by
    ``job_id`` (``rebuild_*(..., buckets=n)``) so the static side is read by
    bucket instead of being shuffled again for every micro-batch.
    """
    inds = job_industries.where(F.col("job_id").isNotNull()).select("job_id", "industry_id")
    posts = _posting_stream(spark, source_dir, max_files).select("job_id").where(F.col("job_id").isNotNull())
    counts = (posts.join(inds, "job_id", "inner")
              .groupBy(F.col("industry_id").alias("industry"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return _run_complete(counts, result_path, checkpoint, available_now, "industry_counts", view)
