"""Postings matched to their industries, and industry labels.

A posting in two industries counts twice and one in none drops out: the
industry figures are over posting-industry pairs. The join is an inner
equi-join on the text ``job_id`` (null never matches); Spark shuffles both
sides on ``job_id`` (or broadcasts a small side under AQE), and ``job_id``
repeats only a handful of times, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelake import schemas


def posting_industry_pairs(postings: DataFrame, job_industries: DataFrame, *cols: str) -> DataFrame:
    """One row per (posting row, industry row) with equal ``job_id``.

    ``cols`` are the posting columns to keep (besides ``industry_id``); only
    those are read from the posting scan.
    """
    left = postings.select("job_id", *cols).where(F.col("job_id").isNotNull())
    right = job_industries.select("job_id", "industry_id").where(F.col("job_id").isNotNull())
    return left.join(right, "job_id", "inner")


def industries_frame(spark: SparkSession) -> DataFrame:
    """The ten seeded industry labels as a DataFrame."""
    return spark.createDataFrame(schemas.INDUSTRY_SEED, schemas.INDUSTRIES)


def with_industry_labels(df: DataFrame, industries: DataFrame | None = None, how: str = "inner",
                         id_col: str = "industry_id") -> DataFrame:
    """Add ``industry_name`` by exact ``industry_id``; ids without a label drop out (``how='inner'``).

    The seeded dimension has ten rows, so it is broadcast: no shuffle of ``df``.
    A caller-supplied dimension is broadcast only as the planner decides.
    """
    spark = df.sparkSession
    if industries is None:
        dim = F.broadcast(industries_frame(spark))
    else:
        dim = industries
    dim = dim.withColumnRenamed("industry_id", "_label_id")
    joined = df.join(dim, df[id_col] == F.col("_label_id"), how)
    return joined.drop("_label_id")
