"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hirelake.sources.tables import checkpoint_dir, fresh_subdir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there from now on.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved_compactly(df: DataFrame, rows_each: int = 250_000) -> DataFrame:
    """``saved``, then read in partitions of about ``rows_each`` rows.

    For frames of narrow rows that can be far smaller than what they were made from: a later shuffle
    then writes a few files in place of one set per original partition.
    """
    kept = saved(df)
    return kept.coalesce(max(1, -(-kept.count() // rows_each)))


def text_key(text: Column) -> Column:
    """A 16-byte key that only equal texts share."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the session's checkpoints, and read back."""
    path = fresh_subdir(checkpoint_dir(df.sparkSession), "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
