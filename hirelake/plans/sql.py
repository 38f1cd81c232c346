"""Run SQL text over stored tables and return a lazy result with lower-cased column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.pairs import industries_frame
from hirelake.sources.tables import TableSet, lowercase_columns

DASHBOARD_TABLES = ("job_postings", "job_industries", "companies", "employee_counts", "benefits",
                    "job_skills", "company_industries", "company_specialities")


def register_tables(spark: SparkSession, tables_dir: str, names=DASHBOARD_TABLES) -> None:
    """Expose the tables in ``tables_dir`` as temporary views under their own names.

    The seeded industry labels are exposed as ``industries`` too, so a query
    can show labels with ``JOIN industries USING (industry_id)``.
    """
    t = TableSet(spark, tables_dir)
    for n in names:
        t[n].createOrReplaceTempView(n)
    industries_frame(spark).createOrReplaceTempView("industries")


def run_sql(spark: SparkSession, sql: str, tables_dir: str | None = None) -> DataFrame:
    """``spark.sql(sql)`` with lower-case column names; nothing runs until the caller acts."""
    if tables_dir is not None:
        register_tables(spark, tables_dir)
    return lowercase_columns(spark.sql(sql))


# A caller's query, written with upper-case names: postings per displayed work type.
WORK_TYPE_QUERY = """
SELECT formatted_work_type AS WORK_TYPE, COUNT(*) AS CNT
FROM job_postings GROUP BY formatted_work_type
"""

WORK_TYPE_QUERY_SQL = """
SELECT formatted_work_type AS work_type, COUNT(*) AS cnt FROM job_postings GROUP BY formatted_work_type
"""
