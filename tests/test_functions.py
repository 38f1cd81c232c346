"""Column expressions against plain-Python versions of the same rules."""

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from hirelake.functions import (
     md5_bucket, norm_name,
)


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_norm_name_strips_spaces_only(spark):
    values = ["  ACME ", "\tAcme", "Acme ", "A  Cme", "   ", None]
    assert _one(spark, values, norm_name) == ["acme", "\tacme", "acme ", "a  cme", "", None]


def test_md5_bucket_matches_hashlib(spark):
    values = ["5000000001", "3900000018", "", "é"]
    want = [int(hashlib.md5(v.encode("utf-8")).hexdigest()[:8], 16) % 100 for v in values]
    assert _one(spark, values, md5_bucket) == want
