"""Row sampling that keeps large result sets light."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirelake.functions.hashing import md5_bucket


def sample_fraction(df: DataFrame, fraction: float = 0.3, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli, per partition)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def stable_sample(df: DataFrame, key: str, percent: int = 30) -> DataFrame:
    """Keep rows whose MD5 bucket of ``key`` is below ``percent``: same rows on every run.

    All rows sharing a key are kept or dropped together; a null key is dropped.
    """
    return df.where(F.col(key).isNotNull() & (md5_bucket(key, 100) < percent))
