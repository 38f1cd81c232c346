"""Wide per-entity views: a posting with its industries, skills and benefits; a company profile.

Each side list is aggregated per id first (one small array per posting or
company), then left-joined on that id. The aggregates come out partitioned
by the id, so the chain of joins shuffles the wide table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirelake.functions.text import norm_name
from hirelake.operators.pairs import industries_frame
from hirelake.plans.reports import latest_headcount_per_company


def _distinct_list(df: DataFrame, key: str, value, alias: str) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return (df.where(F.col(key).isNotNull()).select(key, v.alias(alias)).where(F.col(alias).isNotNull())
            .groupBy(key).agg(F.array_sort(F.collect_set(alias)).alias(alias)))


def _empty_if_null(*cols):
    return [F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c) for c in cols]


def postings_enriched(postings: DataFrame, job_industries: DataFrame, job_skills: DataFrame,
                      benefits: DataFrame) -> DataFrame:
    spark = postings.sparkSession
    labels = F.broadcast(industries_frame(spark))
    ind = job_industries.where(F.col("job_id").isNotNull() & F.col("industry_id").isNotNull())
    ids = _distinct_list(ind, "job_id", "industry_id", "industry_ids")
    names = _distinct_list(ind.join(labels, "industry_id", "inner"), "job_id", "industry_name", "industry_names")
    skills = _distinct_list(job_skills, "job_id", "skill_abr", "skills")
    bens = _distinct_list(benefits, "job_id", "type", "benefits")
    wide = (postings.select("job_id", "title", "company_name")
            .join(ids, "job_id", "left").join(names, "job_id", "left")
            .join(skills, "job_id", "left").join(bens, "job_id", "left"))
    return wide.select("job_id", "title", "company_name",
                       *_empty_if_null("industry_ids", "industry_names", "skills", "benefits"))


def company_profiles(companies: DataFrame, company_industries: DataFrame,
                     company_specialities: DataFrame, employee_counts: DataFrame) -> DataFrame:
    inds = _distinct_list(company_industries, "company_id", "industry", "industries")
    specs = _distinct_list(company_specialities, "company_id", norm_name("speciality"), "specialities")
    latest = latest_headcount_per_company(employee_counts)
    wide = (companies.select("company_id", "name", "company_size")
            .join(inds, "company_id", "left").join(specs, "company_id", "left")
            .join(latest, "company_id", "left"))
    return wide.select("company_id", "name", "company_size",
                       *_empty_if_null("industries", "specialities"),
                       "time_recorded", "employee_count", "follower_count")


# The same results stated in DuckDB SQL over the stored tables; the tests compare the two.
POSTINGS_ENRICHED_SQL = """
SELECT jp.job_id, jp.title, jp.company_name,
  COALESCE((SELECT list_sort(list(DISTINCT ji.industry_id)) FROM job_industries ji
            WHERE ji.job_id = jp.job_id AND ji.industry_id IS NOT NULL), []) AS industry_ids,
  COALESCE((SELECT list_sort(list(DISTINCT ind.industry_name)) FROM job_industries ji
            JOIN (VALUES ('IND001', 'Technologie'), ('IND002', 'Santé'), ('IND003', 'Finance'),
              ('IND004', 'Éducation'), ('IND005', 'Commerce de détail'), ('IND006', 'Construction'),
              ('IND007', 'Transport'), ('IND008', 'Services juridiques'), ('IND009', 'Médias'),
              ('IND010', 'Énergie')) AS ind(industry_id, industry_name) ON ji.industry_id = ind.industry_id
            WHERE ji.job_id = jp.job_id), []) AS industry_names,
  COALESCE((SELECT list_sort(list(DISTINCT js.skill_abr)) FROM job_skills js
            WHERE js.job_id = jp.job_id AND js.skill_abr IS NOT NULL), []) AS skills,
  COALESCE((SELECT list_sort(list(DISTINCT b.type)) FROM benefits b
            WHERE b.job_id = jp.job_id AND b.type IS NOT NULL), []) AS benefits
FROM job_postings jp
"""

COMPANY_PROFILES_SQL = """
WITH latest AS (
  SELECT company_id, time_recorded, employee_count, follower_count FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC,
           employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS rn
    FROM employee_counts WHERE company_id IS NOT NULL AND time_recorded IS NOT NULL) s WHERE rn = 1)
SELECT c.company_id, c.name, c.company_size,
  COALESCE((SELECT list_sort(list(DISTINCT ci.industry)) FROM company_industries ci
            WHERE ci.company_id = c.company_id AND ci.industry IS NOT NULL), []) AS industries,
  COALESCE((SELECT list_sort(list(DISTINCT lower(trim(cs.speciality, ' ')))) FROM company_specialities cs
            WHERE cs.company_id = c.company_id AND cs.speciality IS NOT NULL), []) AS specialities,
  l.time_recorded, l.employee_count, l.follower_count
FROM companies c LEFT JOIN latest l ON c.company_id = l.company_id
"""
