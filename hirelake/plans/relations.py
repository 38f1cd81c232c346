"""Audit of the id links between tables, which no key enforces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

#: (child table, id column, parent table)
LINKS = (
    ("benefits", "job_id", "job_postings"), ("job_skills", "job_id", "job_postings"), ("job_industries", "job_id", "job_postings"),
    ("employee_counts", "company_id", "companies"), ("company_industries", "company_id", "companies"), ("company_specialities", "company_id", "companies"),
    ("job_industries", "industry_id", "industries"),
)


def relation_audit(tables, links=LINKS) -> DataFrame:
    """Per link: child rows, those with a null id, those whose id no parent has, such ids, and parent ids no child has.

    ``tables[name]`` gives a table. Each is read once, for all of its ids, and one shuffle brings
    together which tables hold an id and how often; counts are summed before it.
    """
    columns: dict[str, set[str]] = {}
    for child, column, parent in links:
        columns.setdefault(child, set()).add(column)
        columns.setdefault(parent, set()).add(column)

    def ids(name: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("id")) for c in sorted(columns[name])])
        return tables[name].select(F.explode(each).alias("_")).select("_.*", F.lit(name).alias("_table"))

    held = [F.sum((F.col("_table") == name).cast("long")).alias(name) for name in columns]
    per_id = reduce(DataFrame.unionByName, map(ids, columns)).groupBy("column", "id").agg(*held)

    def figures(child: str, column: str, parent: str):
        mine = F.col("column") == column
        rows, known = F.when(mine, F.col(child)), F.col("id").isNotNull()
        total = lambda test: F.coalesce(F.sum(F.when(test, rows)), F.lit(0).cast("long"))
        orphan = known & (F.col(parent) == 0)
        return F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("id_column"), F.lit(parent).alias("parent_table"),
                        total(F.lit(True)).alias("child_rows"), total(~known).alias("null_rows"), total(orphan).alias("orphan_rows"),
                        F.count(F.when(mine & orphan & (F.col(child) > 0), 1)).alias("orphan_ids"),
                        F.count(F.when(mine & known & (F.col(parent) > 0) & (F.col(child) == 0), 1)).alias("unused_ids"))

    summed = per_id.agg(F.array(*[figures(*link) for link in links]).alias("_links"))
    return summed.select(F.explode("_links").alias("_")).select("_.*")
