"""Named jobs: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

``tables_dir`` holds the stored tables as ``{name}.parquet``. These are the
entry points a scheduler or notebook calls; the functions they wrap take
DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelake import schemas
from hirelake.operators.pairs import industries_frame
from hirelake.plans import (appends, columns, company_names, filter_cube, headcounts, kpis, links, merges, open_postings, pages, profiles,
                            quality, rebuild, relations, reports, salaries, search, sql)
from hirelake.sources import audit, csv_loaders, exports, json_docs
from hirelake.sources.tables import CatalogTables, TableSet, stored_as


def _t(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


# Dashboard figures.
def top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_top_titles(t["job_postings"], t["job_industries"])


def top_paid_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_top_paid_titles(t["job_postings"], t["job_industries"])


def postings_by_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_postings_by_company_size(t["employee_counts"], t["companies"], t["job_postings"])


def postings_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_postings_by_industry(t["job_postings"], t["job_industries"])


def postings_by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_postings_by_work_type(_t(spark, tables_dir)["job_postings"])


def work_type_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_work_type_total(_t(spark, tables_dir)["job_postings"])


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_salary_histogram(_t(spark, tables_dir)["job_postings"])


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_top_companies(_t(spark, tables_dir)["job_postings"])


def postings_by_industry_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_postings_by_industry_name(t["job_postings"], t["job_industries"])


def top_titles_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_top_titles_labelled(t["job_postings"], t["job_industries"])


def top_paid_titles_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.kpi_top_paid_titles_labelled(t["job_postings"], t["job_industries"])


def postings_by_title_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.postings_by_title_industry(t["job_postings"], t["job_industries"])


def salary_by_title_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.salary_by_title_industry(t["job_postings"], t["job_industries"])


def top_titles_per_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.top_titles_per_industry(t["job_postings"], t["job_industries"])


def top_paid_titles_per_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.top_paid_titles_per_industry(t["job_postings"], t["job_industries"])


def postings_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.postings_by_company(_t(spark, tables_dir)["job_postings"])


def top_companies_by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_companies_by_work_type(_t(spark, tables_dir)["job_postings"])


def top_companies_by_sort_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_companies_by_sort_key(_t(spark, tables_dir)["job_postings"])


def dashboard_filter_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures behind the dashboard's filters, stored so that filtering needn't read the postings."""
    t = _t(spark, tables_dir)
    return _stored(filter_cube.filter_cube(t["job_postings"], t["job_industries"]), "dashboard_filter_cube")


# Postings matched to companies, and salaries.
def headcount_when_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return headcounts.headcount_when_listed(t["job_postings"], t["companies"], t["employee_counts"])


def company_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return company_names.company_name_suggestions(t["job_postings"], t["companies"])


def posting_company_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return links.posting_company_links(t["job_postings"], t["companies"])


def open_postings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return open_postings.open_postings_by_day(t["job_postings"], t["job_industries"])


def posting_page_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the postings list in order, and where each page of 50 begins; ``pages.read_page`` then opens any page."""
    order = ["job_id", "title", "company_name", "listed_time"]
    return pages.store_pages(_t(spark, tables_dir)["job_postings"].select(order), order, rebuild.DEFAULT_DATABASE, "postings_list")


#: Searches that show what the index finds, one of them with accents.
SEARCHES = ("registered nurse night shift", "data engineer", "ingénieur logiciel")


def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a word index of all postings and answer ``SEARCHES`` from it."""
    search.store_index(_t(spark, tables_dir)["job_postings"], rebuild.DEFAULT_DATABASE)
    return search.search(spark, list(SEARCHES), rebuild.DEFAULT_DATABASE)


def salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return salaries.salary_estimates(t["job_postings"], t["job_industries"])


# Breakdowns.
def postings_by_experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.postings_by_experience_level(_t(spark, tables_dir)["job_postings"])


def salary_by_pay_period_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_by_pay_period_currency(_t(spark, tables_dir)["job_postings"])


def remote_share_by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.remote_share_by_work_type(_t(spark, tables_dir)["job_postings"])


def engagement_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.engagement_by_industry(t["job_postings"], t["job_industries"])


def sponsored_share_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sponsored_share_by_industry(t["job_postings"], t["job_industries"])


def postings_by_listed_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.postings_by_listed_month(_t(spark, tables_dir)["job_postings"])


def salary_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_percentiles_approx(_t(spark, tables_dir)["job_postings"])


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.approx_distinct_titles(t["job_postings"], t["job_industries"])


def benefits_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.benefits_by_type(_t(spark, tables_dir)["benefits"])


def benefit_share_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.benefit_share_by_industry(t["job_industries"], t["benefits"])


def postings_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.postings_by_skill(_t(spark, tables_dir)["job_skills"])


def skills_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.skills_by_industry(t["job_skills"], t["job_industries"])


def company_industry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_industry_counts(_t(spark, tables_dir)["company_industries"])


def company_speciality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_speciality_counts(_t(spark, tables_dir)["company_specialities"])


def companies_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.companies_by_location(_t(spark, tables_dir)["companies"])


def postings_by_company_size_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.postings_by_company_size_band(t["companies"], t["job_postings"])


def latest_headcount_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_headcount_per_company(_t(spark, tables_dir)["employee_counts"])


def headcount_growth_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.headcount_growth_per_company(_t(spark, tables_dir)["employee_counts"])


def postings_in_salary_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.postings_in_salary_range(_t(spark, tables_dir)["job_postings"])


def sample_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_postings(_t(spark, tables_dir)["job_postings"])


def sample_postings_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_postings_stable(_t(spark, tables_dir)["job_postings"])


def paginate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.paginate_postings(_t(spark, tables_dir)["job_postings"])


def annualised_salary_by_title_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.annualised_salary_by_title_industry(t["job_postings"], t["job_industries"])


def yearly_salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_salary_histogram(_t(spark, tables_dir)["job_postings"])


def postings_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.postings_by_state(_t(spark, tables_dir)["job_postings"])


# Data-quality reports.
def postings_without_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.postings_without_industry(t["job_postings"], t["job_industries"])


def industry_ids_without_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.industry_ids_without_label(_t(spark, tables_dir)["job_industries"])


def unmatched_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.unmatched_company_names(t["job_postings"], t["companies"])


def company_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.company_name_collisions(_t(spark, tables_dir)["companies"])


def duplicate_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_postings_report(_t(spark, tables_dir)["job_postings"])


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.title_variants(_t(spark, tables_dir)["job_postings"])


def work_type_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.work_type_crosstab(_t(spark, tables_dir)["job_postings"])


# Wide views.
def postings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.postings_enriched(t["job_postings"], t["job_industries"], t["job_skills"], t["benefits"])


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.company_profiles(t["companies"], t["company_industries"],
                                     t["company_specialities"], t["employee_counts"])


# Loading the export files.
def _exports(spark: SparkSession, tables_dir: str):
    t = _t(spark, tables_dir)
    return t["csv_exports"], t["json_exports"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The result stored as a table of the default database, replacing the earlier one if the load succeeds."""
    return stored_as(df, rebuild.DEFAULT_DATABASE, name)


def load_postings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(csv_loaders.load_postings(_exports(spark, tables_dir)[0]), "job_postings")


def load_benefits_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(csv_loaders.load_benefits(_exports(spark, tables_dir)[0]), "benefits")


def load_employee_counts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(csv_loaders.load_employee_counts(_exports(spark, tables_dir)[0]), "employee_counts")


def load_job_skills_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(csv_loaders.load_job_skills(_exports(spark, tables_dir)[0]), "job_skills")


def posting_header_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_loaders.posting_header_binding(_exports(spark, tables_dir)[0])


def ragged_posting_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_loaders.ragged_posting_records(_exports(spark, tables_dir)[0])


def export_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.file_inventory(*_exports(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.load_audit(*_exports(spark, tables_dir))


def land_json_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every well-formed document as a variant, the other lines, and both counts per file."""
    lines = _exports(spark, tables_dir)[1]
    landed = _stored(json_docs.land_documents(lines), "json_documents")
    rejected = _stored(json_docs.rejected_lines(lines), rebuild.QUARANTINE_TABLE)
    both = landed.select("file_name", F.lit(1).alias("loaded"), F.lit(0).alias("rejected")).unionAll(rejected.select("file_name", F.lit(0), F.lit(1)))
    _stored(both.groupBy("file_name").agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")), "json_file_counts")
    return landed.drop("data")


def json_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(json_docs.rejected_lines(_exports(spark, tables_dir)[1]), rebuild.QUARANTINE_TABLE)


def _clean(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    landing = json_docs.landing_table(_exports(spark, tables_dir)[1], kind)
    return _stored(json_docs.CLEANERS[kind](landing), kind)


def clean_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "companies")


def clean_company_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "company_industries")


def clean_company_specialities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "company_specialities")


def clean_job_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "job_industries")


# Pipelines that store tables in the session catalog (database ``hirelake``).
def rebuild_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.rebuild_all_tables(spark, tables_dir, rebuild.DEFAULT_DATABASE)


def rebuild_from_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables from the files ``{table}.csv`` and ``{table}.json`` in ``folder``; how each column is filled."""
    rebuild.rebuild_from_files(spark, folder, rebuild.DEFAULT_DATABASE)
    stored = CatalogTables(spark, rebuild.DEFAULT_DATABASE)
    return columns.column_profile({name: stored[name] for name in schemas.EXPORT_KINDS})


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.dashboard_refresh(spark, tables_dir, rebuild.DEFAULT_DATABASE)


def relation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    names = {name for child, _, parent in relations.LINKS for name in (child, parent)} - {"industries"}
    return relations.relation_audit({name: t[name] for name in names} | {"industries": industries_frame(spark)})


def merge_posting_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current postings after merging every posting export, one row per posting id."""
    return merges.merge_each_file(_exports(spark, tables_dir)[0])


def append_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the export files to empty tables one at a time; what each load did, and the rows its table then held.

    The tables have a database of their own, so that those of a rebuild stay.
    """
    ledger = appends.append_exports(*_exports(spark, tables_dir), database=f"{rebuild.DEFAULT_DATABASE}_appended")
    return ledger.select("file_name", "table_name", "status", "added_rows", "table_rows")


def sql_query_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql.run_sql(spark, sql.WORK_TYPE_QUERY, tables_dir)
