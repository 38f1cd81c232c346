"""Hand-sized postings with known answers, laws between figures, and plan shape."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.plans import reports
from hirelake.sources.tables import TableSet
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    posts = [
        ("j1", "Acme", "Analyst", 100.0, "Full-time"),
        ("j2", " ACME ", "Analyst", 200.0, "Full-time"),
        ("j3", "Borealis", "Nurse", 50.0, "Part-time"),
        ("j4", None, "Nurse", None, "Internship"),
        ("j5", "Nowhere", "Chef", 900.0, None),
        ("j6", "Borealis", "Clerk", None, "Full-time"),
    ]
    cols = {f.name: f.dataType for f in schemas.JOB_POSTINGS.fields}
    postings = spark.createDataFrame(posts, "job_id string, company_name string, title string, "
                                            "max_salary double, formatted_work_type string")
    postings = postings.select(*[F.col(c) if c in postings.columns else F.lit(None).cast(t).alias(c)
                                 for c, t in cols.items()])
    inds = spark.createDataFrame([("j1", "IND001"), ("j1", "IND003"), ("j2", "IND001"), ("j3", "IND002"),
                                  ("j4", "IND002"), ("j6", "IND011"), ("j9", "IND001")], schemas.JOB_INDUSTRIES)
    comps = spark.createDataFrame([("c1", "acme"), ("c2", "Borealis"), ("c3", "Quiet Co")],
                                  "company_id string, name string")
    counts = spark.createDataFrame([("c1", 10), ("c1", 10), ("c1", 12), ("c2", 500), ("c2", None), ("c3", 7),
                                    ("c8", 99)], "company_id string, employee_count bigint")
    return postings, inds, comps, counts


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet(spark, os.path.join(data_root(), "sf0.01"))


def test_salary_percentiles_within_rank_error(tables):
    p = tables["job_postings"]
    groups = {}
    for r in p.where(F.col("max_salary").isNotNull()).select("pay_period", "max_salary").collect():
        groups.setdefault(r.pay_period, []).append(r.max_salary)
    got = reports.salary_percentiles_approx(p).collect()
    assert len(got) == 5 * len(groups)
    for r in got:
        vals = sorted(groups[r.pay_period])
        n = len(vals)
        target = math.ceil(r.q * n)
        ranks = [k + 1 for k, v in enumerate(vals) if v == r.salary]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_titles_within_error(tables):
    p, i = tables["job_postings"], tables["job_industries"]
    exact = {r.industry_id: r.n for r in p.join(i, "job_id").groupBy("industry_id")
             .agg(F.countDistinct("title").alias("n")).collect()}
    for r in reports.approx_distinct_titles(p, i).collect():
        assert abs(r.titles - exact[r.industry]) <= 0.05 * exact[r.industry] + 1


def test_sample_keeps_about_thirty_percent(tables):
    p = tables["job_postings"]
    n = p.count()
    got = reports.sample_postings(p).collect()
    assert abs(len(got) - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    source = Counter(tuple(r) for r in p.select(*reports.LIST_COLUMNS).collect())
    assert all(source[k] >= v for k, v in Counter(tuple(r) for r in got).items())


def test_stable_sample_repeats_across_partitionings(tables):
    p = tables["job_postings"]
    a = sorted(map(repr, reports.sample_postings_stable(p).collect()))
    b = sorted(map(repr, reports.sample_postings_stable(p.repartition(7)).collect()))
    assert a == b


def test_pages_tile_the_order(tables):
    p = tables["job_postings"]
    n = p.count()
    pages = [rows(reports.paginate_postings(p, page, 50)) for page in range(n // 50 + 2)]
    assert pages[-1] == []
    flat = [r for page in pages for r in page]
    assert [r[0] for r in flat] == list(range(1, n + 1))
    whole = sorted((r[1:] for r in flat), key=lambda t: tuple((x is None, x or "") for x in t))
    assert [r[1:] for r in flat] == whole
