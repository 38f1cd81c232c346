"""Posting figures for every combination of the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FIGURES = ("postings", "salaried", "views_total")


def filter_cube(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Postings, salaried postings and views for each subset of industry, work type and experience level.

    ``all_industries``, ``all_work_types`` and ``all_levels`` say which dimensions a row sums over;
    null is a value of its own. A posting counts once in each row, however many industries it has,
    and those without an industry form the null industry. The postings are aggregated once, to the
    finest combinations; the coarser ones add those up.
    """
    per_job = job_industries.dropna().groupBy("job_id").agg(F.collect_set("industry_id").alias("_ids"))
    entry = lambda every, industry: F.struct(F.lit(every).alias("all_industries"), industry.alias("industry"))
    nothing = F.lit(None).cast("string")
    own = F.transform(F.coalesce("_ids", F.array(nothing)), lambda i: entry(False, i))
    rows = (postings.select("job_id", "formatted_work_type", "formatted_experience_level", "max_salary", "views").join(per_job, "job_id", "left")
            .select("*", F.explode(F.array_append(own, entry(True, nothing))).alias("_in")))
    finest = rows.groupBy("_in.all_industries", "_in.industry", F.col("formatted_work_type").alias("work_type"), F.col("formatted_experience_level").alias("experience_level")).agg(
        F.count(F.lit(1)).alias("postings"), F.count("max_salary").alias("salaried"), F.coalesce(F.sum("views"), F.lit(0)).alias("views_total"))
    fixed, free = ["all_industries", "industry"], ["work_type", "experience_level"]
    subsets = [fixed + free, fixed + free[:1], fixed + free[1:], fixed]
    cube = finest.groupingSets(subsets, *fixed, *free).agg(
        (F.grouping("work_type") == 1).alias("all_work_types"), (F.grouping("experience_level") == 1).alias("all_levels"), *[F.sum(f).cast("long").alias(f) for f in FIGURES])
    return cube.select("all_industries", "all_work_types", "all_levels", "industry", "work_type", "experience_level", *FIGURES)
