"""Every analytic agrees with the DuckDB SQL stating the same result over the same tables."""

import os

import pytest

from hirelake.plans import jobs, profiles, quality, reports
from tests.conftest import data_root
from tests.helpers import compare, duck

# (job, DuckDB SQL, whether the row order is part of the result)
CASES = {
    "postings_by_experience_level": (jobs.postings_by_experience_level, reports.POSTINGS_BY_EXPERIENCE_LEVEL_SQL, False),
    "salary_by_pay_period_currency": (jobs.salary_by_pay_period_currency, reports.SALARY_BY_PAY_PERIOD_CURRENCY_SQL, False),
    "remote_share_by_work_type": (jobs.remote_share_by_work_type, reports.REMOTE_SHARE_BY_WORK_TYPE_SQL, False),
    "engagement_by_industry": (jobs.engagement_by_industry, reports.ENGAGEMENT_BY_INDUSTRY_SQL, False),
    "sponsored_share_by_industry": (jobs.sponsored_share_by_industry, reports.SPONSORED_SHARE_BY_INDUSTRY_SQL, False),
    "postings_by_listed_month": (jobs.postings_by_listed_month, reports.POSTINGS_BY_LISTED_MONTH_SQL, True),
    "benefits_by_type": (jobs.benefits_by_type, reports.BENEFITS_BY_TYPE_SQL, False),
    "benefit_share_by_industry": (jobs.benefit_share_by_industry, reports.BENEFIT_SHARE_BY_INDUSTRY_SQL, False),
    "postings_by_skill": (jobs.postings_by_skill, reports.POSTINGS_BY_SKILL_SQL, True),
    "skills_by_industry": (jobs.skills_by_industry, reports.SKILLS_BY_INDUSTRY_SQL, False),
    "company_industry_counts": (jobs.company_industry_counts, reports.COMPANY_INDUSTRY_COUNTS_SQL, False),
    "company_speciality_counts": (jobs.company_speciality_counts, reports.COMPANY_SPECIALITY_COUNTS_SQL, False),
    "companies_by_location": (jobs.companies_by_location, reports.COMPANIES_BY_LOCATION_SQL, False),
    "postings_by_company_size_band": (jobs.postings_by_company_size_band, reports.POSTINGS_BY_COMPANY_SIZE_BAND_SQL, True),
    "latest_headcount_per_company": (jobs.latest_headcount_per_company, reports.LATEST_HEADCOUNT_SQL, False),
    "headcount_growth_per_company": (jobs.headcount_growth_per_company, reports.HEADCOUNT_GROWTH_SQL, False),
    "postings_in_salary_range": (jobs.postings_in_salary_range, reports.POSTINGS_IN_SALARY_RANGE_SQL, False),
    "annualised_salary_by_title_industry": (jobs.annualised_salary_by_title_industry,
                                            reports.ANNUALISED_SALARY_SQL, False),
    "postings_by_state": (jobs.postings_by_state, reports.POSTINGS_BY_STATE_SQL, True),
    "yearly_salary_histogram": (jobs.yearly_salary_histogram, reports.YEARLY_SALARY_HISTOGRAM_SQL, True),
    "sample_postings_stable": (jobs.sample_postings_stable, reports.SAMPLE_POSTINGS_STABLE_SQL, False),
    "paginate_postings": (jobs.paginate_postings, reports.PAGINATE_POSTINGS_SQL, False),
    "postings_without_industry": (jobs.postings_without_industry, quality.POSTINGS_WITHOUT_INDUSTRY_SQL, False),
    "industry_ids_without_label": (jobs.industry_ids_without_label, quality.INDUSTRY_IDS_WITHOUT_LABEL_SQL, False),
    "unmatched_company_names": (jobs.unmatched_company_names, quality.UNMATCHED_COMPANY_NAMES_SQL, False),
    "company_name_collisions": (jobs.company_name_collisions, quality.COMPANY_NAME_COLLISIONS_SQL, False),
    "duplicate_postings_report": (jobs.duplicate_postings_report, quality.DUPLICATE_POSTINGS_SQL, False),
    "title_variants": (jobs.title_variants, quality.TITLE_VARIANTS_SQL, False),
    "work_type_crosstab": (jobs.work_type_crosstab, quality.WORK_TYPE_CROSSTAB_SQL, False),
    "postings_enriched": (jobs.postings_enriched, profiles.POSTINGS_ENRICHED_SQL, False),
    "company_profiles": (jobs.company_profiles, profiles.COMPANY_PROFILES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql, ordered = CASES[name]
    compare(job(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)
