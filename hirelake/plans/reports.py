"""Further job-market breakdowns: salaries, engagement, skills, benefits, companies.

All are grouped aggregates (partial + final, so hot groups are combined
map-side before the shuffle) or joins on ``job_id`` / ``company_id`` of
pre-deduplicated sides. Distinct counts are computed as a group on
(group, id) followed by a count, which Spark also splits into partial
aggregates, instead of gathering id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirelake.functions.numbers import loose_double
from hirelake.functions.text import norm_name
from hirelake.functions.time import epoch_millis_month
from hirelake.operators.pairs import posting_industry_pairs
from hirelake.operators.paging import paginate
from hirelake.operators.sampling import sample_fraction, stable_sample

PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SALARY_SLIDER = (50_000.0, 150_000.0)
PAGE_ORDER = ("job_id", "title", "company_name", "listed_time")
LIST_COLUMNS = ("job_id", "title", "company_name", "max_salary")


def _cnt():
    return F.count(F.lit(1))


def _share(num: str, den: str):
    return (F.col(num) / F.col(den)).cast("double")


def postings_by_experience_level(postings: DataFrame) -> DataFrame:
    return (postings.groupBy(F.col("formatted_experience_level").alias("level"))
            .agg(_cnt().alias("cnt"), F.count("max_salary").alias("salaried"),
                 F.avg("max_salary").alias("avg_salary")))


def salary_by_pay_period_currency(postings: DataFrame) -> DataFrame:
    return (postings.where(F.col("max_salary").isNotNull())
            .groupBy("pay_period", "currency")
            .agg(_cnt().alias("cnt"), F.min("max_salary").alias("lowest_salary"),
                 F.max("max_salary").alias("highest_salary"), F.avg("max_salary").alias("avg_salary")))


def remote_share_by_work_type(postings: DataFrame) -> DataFrame:
    return (postings.groupBy(F.col("formatted_work_type").alias("work_type"))
            .agg(_cnt().alias("cnt"),
                 F.count(F.when(F.col("remote_allowed") == 1.0, F.lit(1))).alias("remote"))
            .withColumn("share", _share("remote", "cnt")))


def engagement_by_industry(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    pairs = posting_industry_pairs(postings, job_industries, "views", "applies")
    return (pairs.groupBy(F.col("industry_id").alias("industry"))
            .agg(_cnt().alias("pairs"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views_total"),
                 F.coalesce(F.sum(loose_double("applies")), F.lit(0.0)).alias("applies_total")))


def sponsored_share_by_industry(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    pairs = posting_industry_pairs(postings, job_industries, "sponsored")
    return (pairs.groupBy(F.col("industry_id").alias("industry"))
            .agg(_cnt().alias("pairs"),
                 F.count(F.when(F.col("sponsored"), F.lit(1))).alias("sponsored"))
            .withColumn("share", _share("sponsored", "pairs")))


def postings_by_listed_month(postings: DataFrame) -> DataFrame:
    return (postings.groupBy(epoch_millis_month("listed_time").alias("month"))
            .agg(_cnt().alias("cnt"))
            .orderBy(F.col("month").asc_nulls_last()))


def salary_percentiles_approx(postings: DataFrame, percentiles=PERCENTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quantiles per pay period (Greenwald-Khanna sketches, merged per group).

    Rank error is at most about ``N / accuracy`` per group; the sketches are
    built per task and merged, so a hot pay period never gathers its rows.
    """
    qs = F.array(*[F.lit(float(q)) for q in percentiles])
    sketch = (postings.where(F.col("max_salary").isNotNull())
              .groupBy("pay_period")
              .agg(F.percentile_approx("max_salary", qs, accuracy).alias("_vals")))
    return sketch.select(
        "pay_period",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("salary"))),
    )


def approx_distinct_titles(postings: DataFrame, job_industries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact titles per industry id (null titles not counted)."""
    pairs = posting_industry_pairs(postings, job_industries, "title")
    return (pairs.groupBy(F.col("industry_id").alias("industry"))
            .agg(F.approx_count_distinct("title", rsd).alias("titles")))


def benefits_by_type(benefits: DataFrame) -> DataFrame:
    per_job = (benefits.groupBy("type", "job_id")
               .agg(_cnt().alias("_rows"), F.count(F.when(F.col("inferred"), F.lit(1))).alias("_inf")))
    return (per_job.groupBy("type")
            .agg(F.sum("_rows").cast("long").alias("rows"), F.count("job_id").alias("postings"),
                 F.sum("_inf").cast("long").alias("inferred_rows")))


def benefit_share_by_industry(job_industries: DataFrame, benefits: DataFrame) -> DataFrame:
    carried = (job_industries.where(F.col("industry_id").isNotNull() & F.col("job_id").isNotNull())
               .select("industry_id", "job_id").distinct())
    offered = (benefits.where(F.col("job_id").isNotNull()).select("job_id").distinct()
               .withColumn("_b", F.lit(1)))
    return (carried.join(offered, "job_id", "left")
            .groupBy(F.col("industry_id").alias("industry"))
            .agg(_cnt().alias("postings"), F.count("_b").alias("with_benefits"))
            .withColumn("share", _share("with_benefits", "postings")))


def postings_by_skill(job_skills: DataFrame) -> DataFrame:
    per_job = (job_skills.where(F.col("skill_abr").isNotNull())
               .groupBy("skill_abr", "job_id").agg(_cnt().alias("_rows")))
    return (per_job.groupBy("skill_abr")
            .agg(F.count("job_id").alias("postings"), F.sum("_rows").cast("long").alias("rows"))
            .orderBy(F.col("postings").desc(), F.col("skill_abr").asc()))


def skills_by_industry(job_skills: DataFrame, job_industries: DataFrame) -> DataFrame:
    skills = (job_skills.where(F.col("job_id").isNotNull() & F.col("skill_abr").isNotNull())
              .select("job_id", "skill_abr").distinct())
    inds = (job_industries.where(F.col("job_id").isNotNull() & F.col("industry_id").isNotNull())
            .select("job_id", "industry_id").distinct())
    return (skills.join(inds, "job_id", "inner")
            .groupBy(F.col("industry_id").alias("industry"), "skill_abr")
            .agg(_cnt().alias("postings")))


def _companies_per(df: DataFrame, keys) -> DataFrame:
    """Distinct non-null ``company_id`` values and rows per ``keys`` (null a group)."""
    per_id = df.groupBy(*keys, "company_id").agg(_cnt().alias("_rows"))
    return per_id.groupBy(*keys).agg(
        F.count("company_id").alias("companies"), F.sum("_rows").cast("long").alias("rows"))


def company_industry_counts(company_industries: DataFrame) -> DataFrame:
    return _companies_per(company_industries, ["industry"])


def company_speciality_counts(company_specialities: DataFrame) -> DataFrame:
    normed = (company_specialities.where(F.col("speciality").isNotNull())
              .select(norm_name("speciality").alias("speciality"), "company_id"))
    return _companies_per(normed, ["speciality"])


def companies_by_location(companies: DataFrame) -> DataFrame:
    return _companies_per(companies, ["country", "state"])


def postings_by_company_size_band(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings per declared ``company_size``, matching postings to companies by normalised name.

    Postings are counted per normalised name before the join, so the join has
    one row per name on the posting side whatever the skew.
    """
    per_name = (postings.where(F.col("company_name").isNotNull() & F.col("job_id").isNotNull())
                .groupBy(norm_name("company_name").alias("_nm")).agg(_cnt().alias("_n")))
    comp = companies.select("company_size", F.when(F.col("name").isNotNull(), norm_name("name")).alias("_nm"))
    return (comp.join(per_name, "_nm", "left")
            .groupBy("company_size")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("postings_count"))
            .orderBy(F.col("company_size").asc_nulls_last()))


def latest_headcount_per_company(employee_counts: DataFrame) -> DataFrame:
    """Each company's latest snapshot: greatest time, then greatest headcount, then followers (nulls lowest).

    ``max(struct(...))`` is an ordinary partial aggregate, so a company with a
    huge number of snapshots is reduced inside each task before the shuffle.
    """
    best = (employee_counts.where(F.col("company_id").isNotNull() & F.col("time_recorded").isNotNull())
            .groupBy("company_id")
            .agg(F.max(F.struct("time_recorded", "employee_count", "follower_count")).alias("_b")))
    return best.select("company_id", "_b.time_recorded", "_b.employee_count", "_b.follower_count")


def headcount_growth_per_company(employee_counts: DataFrame) -> DataFrame:
    rows = employee_counts.where(F.col("company_id").isNotNull() & F.col("time_recorded").isNotNull()
                                 & F.col("employee_count").isNotNull())
    g = rows.groupBy("company_id").agg(
        F.min(F.struct(F.col("time_recorded").alias("t"), (-F.col("employee_count")).alias("neg"))).alias("_f"),
        F.max(F.struct(F.col("time_recorded").alias("t"), F.col("employee_count").alias("c"))).alias("_l"),
    )
    return (g.where(F.col("_f.t") < F.col("_l.t"))
            .select("company_id", F.col("_f.t").alias("first_time"), F.col("_l.t").alias("last_time"),
                    (-F.col("_f.neg")).alias("first_count"), F.col("_l.c").alias("last_count"))
            .withColumn("change", F.col("last_count") - F.col("first_count")))


def postings_in_salary_range(postings: DataFrame, lo: float = SALARY_SLIDER[0],
                             hi: float = SALARY_SLIDER[1]) -> DataFrame:
    """The salary slider's rows: ``lo <= max_salary <= hi``, pushed down to the Parquet scan."""
    return (postings.where(F.col("max_salary").between(lo, hi))
            .select("job_id", "title", "company_name", "max_salary", "pay_period"))


def sample_postings(postings: DataFrame, fraction: float = 0.3, seed: int | None = None) -> DataFrame:
    return sample_fraction(postings.select(*LIST_COLUMNS), fraction, seed)


def sample_postings_stable(postings: DataFrame, percent: int = 30) -> DataFrame:
    return stable_sample(postings.select(*LIST_COLUMNS), "job_id", percent)


def paginate_postings(postings: DataFrame, page: int = 3, size: int = 50) -> DataFrame:
    page_df = paginate(postings.select(*PAGE_ORDER), PAGE_ORDER, page, size)
    return page_df.select("position", *PAGE_ORDER)


# Pay periods converted to a year: 40 hours a week, 52 weeks a year.
YEARLY_FACTORS = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}


def yearly_salary(salary: str = "max_salary", period: str = "pay_period"):
    """``max_salary`` scaled to a year by its pay period; null for an unknown period."""
    factor = F.lit(None).cast("double")
    for name, mult in reversed(list(YEARLY_FACTORS.items())):
        factor = F.when(F.col(period) == name, F.lit(float(mult))).otherwise(factor)
    return F.col(salary) * factor


def annualised_salary_by_title_industry(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Mean yearly salary per (title, industry id, currency) over salaried pairs with a known pay period.

    The dashboard's salary ranking averages hourly and yearly figures together;
    this converts each to a year first and keeps currencies apart (case and
    surrounding spaces ignored), so like is compared with like.
    """
    salaried = (postings.where(F.col("max_salary").isNotNull())
                .withColumn("_yearly", yearly_salary())
                .where(F.col("_yearly").isNotNull()))
    pairs = posting_industry_pairs(salaried, job_industries, "title", "currency", "_yearly")
    return (pairs.groupBy("title", F.col("industry_id").alias("industry"),
                          F.upper(F.trim(F.col("currency"))).alias("currency"))
            .agg(_cnt().alias("cnt"), F.avg("_yearly").alias("avg_yearly_salary")))


def yearly_salary_histogram(postings: DataFrame, width: float = 10_000.0, lo: float = 0.0,
                            hi: float = 300_000.0) -> DataFrame:
    """Yearly-equivalent salaries in ``[lo, hi]`` counted in bins of ``width``, per currency.

    Unlike the dashboard histogram, hourly, weekly and monthly pay are converted
    to a year first and currencies (case and surrounding spaces ignored) are not
    mixed; postings with an unknown pay period are left out.
    """
    yearly = yearly_salary()
    kept = postings.where(yearly.between(lo, hi))
    return (kept.groupBy(F.upper(F.trim(F.col("currency"))).alias("currency"),
                         (F.floor(yearly / F.lit(width)) * F.lit(width)).cast("double").alias("bin_start"))
            .agg(_cnt().alias("cnt"))
            .orderBy(F.col("currency").asc_nulls_last(), "bin_start"))


def postings_by_state(postings: DataFrame) -> DataFrame:
    """Postings per US state code taken from ``City, ST`` locations; other locations form the null group."""
    state = F.regexp_extract(F.col("location"), r",\s*([A-Z]{2})\s*$", 1)
    return (postings.groupBy(F.when(state != "", state).alias("state"))
            .agg(_cnt().alias("cnt"), F.count("max_salary").alias("salaried"))
            .orderBy(F.col("cnt").desc(), F.col("state").asc_nulls_last()))


# The same results stated in DuckDB SQL over the stored tables; the tests compare the two.
ANNUALISED_SALARY_SQL = """
SELECT jp.title AS title, ji.industry_id AS industry, upper(trim(jp.currency)) AS currency, COUNT(*) AS cnt,
       AVG(jp.max_salary * CASE jp.pay_period WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12 WHEN 'BIWEEKLY' THEN 26
                                            WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END) AS avg_yearly_salary
FROM job_postings jp JOIN job_industries ji ON jp.job_id = ji.job_id
WHERE jp.max_salary IS NOT NULL AND jp.pay_period IN ('YEARLY', 'MONTHLY', 'BIWEEKLY', 'WEEKLY', 'HOURLY')
GROUP BY 1, 2, 3
"""

YEARLY_SALARY_HISTOGRAM_SQL = """
WITH y AS (
  SELECT upper(trim(currency)) AS currency,
         max_salary * CASE pay_period WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12 WHEN 'BIWEEKLY' THEN 26
                                      WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END AS yearly
  FROM job_postings)
SELECT currency, CAST(floor(yearly / 10000.0) * 10000.0 AS DOUBLE) AS bin_start, COUNT(*) AS cnt
FROM y WHERE yearly BETWEEN 0 AND 300000 GROUP BY 1, 2 ORDER BY currency ASC NULLS LAST, bin_start
"""

POSTINGS_BY_STATE_SQL = r"""
SELECT NULLIF(regexp_extract(location, ',\s*([A-Z]{2})\s*$', 1), '') AS state, COUNT(*) AS cnt,
       COUNT(max_salary) AS salaried
FROM job_postings GROUP BY 1 ORDER BY cnt DESC, state ASC NULLS LAST
"""

POSTINGS_BY_EXPERIENCE_LEVEL_SQL = """
SELECT formatted_experience_level AS level, COUNT(*) AS cnt, COUNT(max_salary) AS salaried,
       AVG(max_salary) AS avg_salary
FROM job_postings GROUP BY 1
"""

SALARY_BY_PAY_PERIOD_CURRENCY_SQL = """
SELECT pay_period, currency, COUNT(*) AS cnt, MIN(max_salary) AS lowest_salary,
       MAX(max_salary) AS highest_salary, AVG(max_salary) AS avg_salary
FROM job_postings WHERE max_salary IS NOT NULL GROUP BY 1, 2
"""

REMOTE_SHARE_BY_WORK_TYPE_SQL = """
SELECT formatted_work_type AS work_type, COUNT(*) AS cnt,
       COUNT(*) FILTER (WHERE remote_allowed = 1.0) AS remote,
       CAST(COUNT(*) FILTER (WHERE remote_allowed = 1.0) AS DOUBLE) / COUNT(*) AS share
FROM job_postings GROUP BY 1
"""

ENGAGEMENT_BY_INDUSTRY_SQL = """
SELECT ji.industry_id AS industry, COUNT(*) AS pairs,
       CAST(COALESCE(SUM(jp.views), 0) AS BIGINT) AS views_total,
       COALESCE(SUM(TRY_CAST(trim(jp.applies) AS DOUBLE)), 0.0) AS applies_total
FROM job_postings jp JOIN job_industries ji ON jp.job_id = ji.job_id GROUP BY 1
"""

SPONSORED_SHARE_BY_INDUSTRY_SQL = """
SELECT ji.industry_id AS industry, COUNT(*) AS pairs,
       COUNT(*) FILTER (WHERE jp.sponsored) AS sponsored,
       CAST(COUNT(*) FILTER (WHERE jp.sponsored) AS DOUBLE) / COUNT(*) AS share
FROM job_postings jp JOIN job_industries ji ON jp.job_id = ji.job_id GROUP BY 1
"""

POSTINGS_BY_LISTED_MONTH_SQL = """
SELECT CASE WHEN regexp_full_match(listed_time, '[0-9]+(\\.[0-9]+)?')
            THEN strftime(epoch_ms(CAST(floor(CAST(listed_time AS DECIMAL(38,6))) AS BIGINT)), '%Y-%m') END AS month,
       COUNT(*) AS cnt
FROM job_postings GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

BENEFITS_BY_TYPE_SQL = """
SELECT type, COUNT(*) AS rows, COUNT(DISTINCT job_id) AS postings,
       COUNT(*) FILTER (WHERE inferred) AS inferred_rows
FROM benefits GROUP BY 1
"""

BENEFIT_SHARE_BY_INDUSTRY_SQL = """
SELECT industry_id AS industry, COUNT(DISTINCT job_id) AS postings,
       COUNT(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT job_id FROM benefits WHERE job_id IS NOT NULL)) AS with_benefits,
       CAST(COUNT(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT job_id FROM benefits WHERE job_id IS NOT NULL)) AS DOUBLE)
         / COUNT(DISTINCT job_id) AS share
FROM job_industries WHERE industry_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1
"""

POSTINGS_BY_SKILL_SQL = """
SELECT skill_abr, COUNT(DISTINCT job_id) AS postings, COUNT(*) AS rows
FROM job_skills WHERE skill_abr IS NOT NULL GROUP BY 1 ORDER BY postings DESC, skill_abr
"""

SKILLS_BY_INDUSTRY_SQL = """
SELECT ji.industry_id AS industry, js.skill_abr AS skill_abr, COUNT(DISTINCT js.job_id) AS postings
FROM job_skills js JOIN job_industries ji ON js.job_id = ji.job_id
WHERE ji.industry_id IS NOT NULL AND js.skill_abr IS NOT NULL GROUP BY 1, 2
"""

COMPANY_INDUSTRY_COUNTS_SQL = """
SELECT industry, COUNT(DISTINCT company_id) AS companies, COUNT(*) AS rows
FROM company_industries GROUP BY 1
"""

COMPANY_SPECIALITY_COUNTS_SQL = """
SELECT lower(trim(speciality, ' ')) AS speciality, COUNT(DISTINCT company_id) AS companies, COUNT(*) AS rows
FROM company_specialities WHERE speciality IS NOT NULL GROUP BY 1
"""

COMPANIES_BY_LOCATION_SQL = """
SELECT country, state, COUNT(DISTINCT company_id) AS companies, COUNT(*) AS rows
FROM companies GROUP BY 1, 2
"""

POSTINGS_BY_COMPANY_SIZE_BAND_SQL = """
SELECT c.company_size AS company_size, COUNT(jp.job_id) AS postings_count
FROM companies c
LEFT JOIN job_postings jp ON lower(trim(jp.company_name, ' ')) = lower(trim(c.name, ' '))
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

LATEST_HEADCOUNT_SQL = """
SELECT company_id, time_recorded, employee_count, follower_count FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC,
         employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS rn
  FROM employee_counts WHERE company_id IS NOT NULL AND time_recorded IS NOT NULL) s
WHERE rn = 1
"""

HEADCOUNT_GROWTH_SQL = """
WITH s AS (SELECT * FROM employee_counts
           WHERE company_id IS NOT NULL AND time_recorded IS NOT NULL AND employee_count IS NOT NULL),
b AS (SELECT company_id, MIN(time_recorded) AS first_time, MAX(time_recorded) AS last_time
      FROM s GROUP BY 1 HAVING COUNT(DISTINCT time_recorded) >= 2)
SELECT b.company_id, b.first_time, b.last_time,
       (SELECT MAX(employee_count) FROM s WHERE s.company_id = b.company_id AND s.time_recorded = b.first_time) AS first_count,
       (SELECT MAX(employee_count) FROM s WHERE s.company_id = b.company_id AND s.time_recorded = b.last_time) AS last_count,
       (SELECT MAX(employee_count) FROM s WHERE s.company_id = b.company_id AND s.time_recorded = b.last_time)
     - (SELECT MAX(employee_count) FROM s WHERE s.company_id = b.company_id AND s.time_recorded = b.first_time) AS change
FROM b
"""

POSTINGS_IN_SALARY_RANGE_SQL = """
SELECT job_id, title, company_name, max_salary, pay_period FROM job_postings
WHERE max_salary BETWEEN 50000 AND 150000
"""

SAMPLE_POSTINGS_STABLE_SQL = """
SELECT job_id, title, company_name, max_salary FROM job_postings
WHERE job_id IS NOT NULL AND ('0x' || substr(md5(job_id), 1, 8))::UBIGINT % 100 < 30
"""

PAGINATE_POSTINGS_SQL = """
SELECT position, job_id, title, company_name, listed_time FROM (
  SELECT CAST(row_number() OVER (ORDER BY job_id ASC NULLS LAST, title ASC NULLS LAST,
              company_name ASC NULLS LAST, listed_time ASC NULLS LAST) AS BIGINT) AS position,
         job_id, title, company_name, listed_time FROM job_postings) p
WHERE position BETWEEN 151 AND 200
"""
