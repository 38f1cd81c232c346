"""Yearly US dollar salaries for all postings, stated or estimated.

An estimate starts from the mean of all known salaries and is drawn towards the means of narrower
groups of like postings, the more so the more salaries a group has. Postings are dealt into folds by id.
A posting's estimate uses the salaries of the other folds alone, so neither its own salary nor that of a
repeated row takes part. Means are of logarithms, held as whole numbers so that sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: How many times a year each pay period pays; an hourly year has 2,080 hours.
PERIODS_A_YEAR = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}
#: From wide to narrow; each group's mean is weighed against the estimate so far.
GROUPS = (("experience_level",), ("work_type",), ("industries",), ("location",), ("title",), ("title", "experience_level"), ("title", "experience_level", "location"))
FOLDS = 5
#: Known salaries that the estimate so far counts as.
PRIOR = 20
#: Salaries beyond these bounds, most likely typing errors, count as the bound when learning.
PLAUSIBLE = (5_000.0, 1_000_000.0)
#: The estimate if no salary is known at all.
UNKNOWN = 50_000.0
_UNIT = 1e6


def known_salary() -> Column:
    """``max_salary`` as dollars a year, or null if its period or currency is another or it isn't a finite amount above 0."""
    plain = lambda c: F.upper(F.trim(F.col(c)))
    times = F.coalesce(*[F.when(plain("pay_period") == period, F.lit(float(n))) for period, n in PERIODS_A_YEAR.items()])
    yearly = F.col("max_salary") * times
    return F.when((plain("currency") == "USD") & (yearly > 0) & (yearly < float("inf")), yearly)


def _by_fold() -> list[Column]:
    """Per fold, the sum of logarithms and the number of known salaries."""
    return [F.array(*[f(F.when(F.col("_fold") == i, F.col("_log"))) for i in range(FOLDS)]).alias(name)
            for name, f in (("_sums", lambda c: F.coalesce(F.sum(c), F.lit(0))), ("_counts", F.count))]


def _others(values: Column) -> Column:
    """The sum over all folds but the row's own."""
    own = F.col("_fold")
    return F.aggregate(F.transform(values, lambda v, i: F.when(i != own, v).otherwise(F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)


def salary_estimates(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """(job_id, known_salary, estimated_salary), one row per posting row; the estimate is never null."""
    industries = job_industries.dropna().groupBy("job_id").agg(F.array_join(F.array_sort(F.collect_set("industry_id")), ",").alias("industries"))
    plain = lambda c: F.lower(F.trim(F.coalesce(F.col(c), F.lit(""))))
    rows = (postings.join(industries, "job_id", "left").select(
        "job_id", known_salary().alias("known_salary"), F.pmod(F.xxhash64(F.coalesce("job_id", F.lit(""))), F.lit(FOLDS)).cast("int").alias("_fold"),
        plain("title").alias("title"), plain("location").alias("location"), plain("formatted_work_type").alias("work_type"),
        plain("formatted_experience_level").alias("experience_level"), F.coalesce("industries", F.lit("")).alias("industries")))
    log = F.round(F.ln(F.greatest(F.lit(PLAUSIBLE[0]), F.least(F.lit(PLAUSIBLE[1]), "known_salary"))) * _UNIT).cast("long")
    learned = rows.where("known_salary is not null").withColumn("_log", log)
    everything = learned.agg(*_by_fold()).first()
    sums, counts = (F.array(*map(F.lit, everything[name])).cast("array<bigint>") for name in ("_sums", "_counts"))
    base = F.when(_others(counts) > 0, _others(sums) / _others(counts)).otherwise(F.lit(_UNIT) * F.ln(F.lit(UNKNOWN)))
    out = rows.withColumn("_estimate", base)
    for group in GROUPS:
        means = learned.groupBy(*group).agg(*_by_fold())
        drawn = (_others(F.col("_sums")) + PRIOR * F.col("_estimate")) / (_others(F.col("_counts")) + PRIOR)
        out = out.join(means, list(group), "left").withColumn("_estimate", F.coalesce(drawn, "_estimate")).drop("_sums", "_counts")
    return out.select("job_id", "known_salary", F.exp(F.col("_estimate") / _UNIT).alias("estimated_salary"))
