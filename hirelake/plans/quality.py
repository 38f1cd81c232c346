"""Data-quality reports: what the dashboard figures silently drop or split.

These explain the figures: postings without an industry, ids without a
label, company names that match nothing or several companies, repeated
posting ids, title spellings, and disagreeing work-type columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirelake import schemas
from hirelake.functions.text import norm_name
from hirelake.operators.pairs import industries_frame


def postings_without_industry(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Posting rows whose ``job_id`` no industry row points to; a null ``job_id`` always counts."""
    linked = job_industries.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    return postings.select("job_id", "title", "company_name").join(linked, "job_id", "left_anti")


def industry_ids_without_label(job_industries: DataFrame) -> DataFrame:
    """Used industry ids that are not exactly one of the seeded ids (case and spaces matter)."""
    seeded = F.broadcast(industries_frame(job_industries.sparkSession).select("industry_id"))
    per_job = (job_industries.where(F.col("industry_id").isNotNull())
               .join(seeded, "industry_id", "left_anti")
               .groupBy("industry_id", "job_id").agg(F.count(F.lit(1)).alias("_rows")))
    return per_job.groupBy("industry_id").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count("job_id").alias("postings"))


def unmatched_company_names(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Normalised posting company names that match no company name; null names count as unmatched.

    Postings are counted per name before the anti-join, so a name holding a
    third of the postings is one row at the join.
    """
    per_name = (postings.groupBy(F.when(F.col("company_name").isNotNull(), norm_name("company_name")).alias("company"))
                .agg(F.count(F.lit(1)).alias("cnt")))
    known = (companies.where(F.col("name").isNotNull())
             .select(norm_name("name").alias("company")).distinct())
    return per_name.join(known, "company", "left_anti")


def company_name_collisions(companies: DataFrame) -> DataFrame:
    """Normalised company names held by two or more distinct company ids."""
    pairs = (companies.where(F.col("name").isNotNull() & F.col("company_id").isNotNull())
             .select(norm_name("name").alias("name"), "company_id").distinct())
    return (pairs.groupBy("name")
            .agg(F.count(F.lit(1)).alias("companies"), F.sort_array(F.collect_list("company_id")).alias("company_ids"))
            .where(F.col("companies") >= 2))


def duplicate_postings_report(postings: DataFrame) -> DataFrame:
    """Posting ids on more than one row, with their number of distinct versions (null equals null).

    Rows are compared by a digest of all 25 columns, so only ids and digests are shuffled.
    """
    row = F.to_json(F.struct(*[f.name for f in schemas.JOB_POSTINGS.fields]), {"ignoreNullFields": "false"})
    versions = (postings.where(F.col("job_id").isNotNull())
                .groupBy("job_id", F.sha2(row, 256).alias("_row")).agg(F.count(F.lit(1)).alias("_rows")))
    return (versions.groupBy("job_id").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def title_variants(postings: DataFrame) -> DataFrame:
    """Titles that differ only in case or surrounding spaces."""
    exact = (postings.where(F.col("title").isNotNull())
             .groupBy("title").agg(F.count(F.lit(1)).alias("_rows")))
    return (exact.groupBy(norm_name("title").alias("title_key"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list("title")).alias("titles"),
                 F.sum("_rows").cast("long").alias("cnt"))
            .where(F.col("spellings") >= 2))


def work_type_crosstab(postings: DataFrame) -> DataFrame:
    return postings.groupBy("formatted_work_type", "work_type").agg(F.count(F.lit(1)).alias("cnt"))


# The same results stated in DuckDB SQL over the stored tables; the tests compare the two.
POSTINGS_WITHOUT_INDUSTRY_SQL = """
SELECT job_id, title, company_name FROM job_postings jp
WHERE jp.job_id IS NULL OR NOT EXISTS (SELECT 1 FROM job_industries ji WHERE ji.job_id = jp.job_id)
"""

INDUSTRY_IDS_WITHOUT_LABEL_SQL = """
SELECT industry_id, COUNT(*) AS rows, COUNT(DISTINCT job_id) AS postings FROM job_industries
WHERE industry_id IS NOT NULL AND industry_id NOT IN
  ('IND001','IND002','IND003','IND004','IND005','IND006','IND007','IND008','IND009','IND010')
GROUP BY 1
"""

UNMATCHED_COMPANY_NAMES_SQL = """
SELECT lower(trim(company_name, ' ')) AS company, COUNT(*) AS cnt FROM job_postings jp
WHERE company_name IS NULL OR NOT EXISTS (
  SELECT 1 FROM companies c WHERE c.name IS NOT NULL
   AND lower(trim(c.name, ' ')) = lower(trim(jp.company_name, ' ')))
GROUP BY 1
"""

COMPANY_NAME_COLLISIONS_SQL = """
SELECT lower(trim(name, ' ')) AS name, COUNT(DISTINCT company_id) AS companies,
       list_sort(list(DISTINCT company_id)) AS company_ids
FROM companies WHERE name IS NOT NULL AND company_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT company_id) >= 2
"""

DUPLICATE_POSTINGS_SQL = """
SELECT job_id, COUNT(*) AS rows,
       COUNT(DISTINCT (job_id, company_name, title, description, max_salary, pay_period, formatted_work_type,
         location, applies, original_listed_time, remote_allowed, views, job_posting_url, application_url,
         application_type, expiry, closed_time, formatted_experience_level, skills_desc, listed_time,
         posting_domain, sponsored, work_type, currency, compensation_type)) AS versions
FROM job_postings WHERE job_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

TITLE_VARIANTS_SQL = """
SELECT lower(trim(title, ' ')) AS title_key, COUNT(DISTINCT title) AS spellings,
       list_sort(list(DISTINCT title)) AS titles, COUNT(*) AS cnt
FROM job_postings WHERE title IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT title) >= 2
"""

WORK_TYPE_CROSSTAB_SQL = """
SELECT formatted_work_type, work_type, COUNT(*) AS cnt FROM job_postings GROUP BY 1, 2
"""
