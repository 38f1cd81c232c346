"""One company record for each posting, found by name and, among companies that share it, by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirelake.functions.text import norm_name


def posting_company_links(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """(job_id, company_name, location, candidates, company_id, fit), one row per posting row.

    Candidates are the ids of companies with the posting's name, ignoring case and surrounding spaces.
    ``fit`` is 2 if the company has the posting's city and state, 1 if it has the state, else 0; a location
    names its city before the last comma and its state after it. The best fit wins, then the smallest id.
    The answer depends on name and place alone, so it is found once for each distinct pair of them and
    then joined to the postings.
    """
    comma = F.col("location").contains(",")
    state = F.when(comma, norm_name(F.substring_index("location", ",", -1)))
    city = F.when(comma, norm_name(F.expr("left(location, length(location) - length(substring_index(location, ',', -1)) - 1)")))
    rows = postings.select("job_id", "company_name", "location", norm_name("company_name").alias("_name"), city.alias("_city"), state.alias("_state"))
    records = (companies.select(norm_name("name").alias("_name"), "company_id", norm_name("city").alias("_at"), norm_name("state").alias("_in"))
               .dropna(subset=["_name", "company_id"]).distinct())
    asked = rows.select("_name", "_city", "_state").dropna(subset=["_name"]).distinct()
    same_state = F.coalesce(F.col("_in") == F.col("_state"), F.lit(False))
    fit = F.when(same_state & F.coalesce(F.col("_at") == F.col("_city"), F.lit(False)), 2).when(same_state, 1).otherwise(0)
    best = (asked.join(records, "_name").groupBy("_name", "_city", "_state", "company_id").agg(F.max(fit).alias("fit"))
            .groupBy("_name", "_city", "_state").agg(F.count(F.lit(1)).alias("candidates"), F.min(F.struct((-F.col("fit")).alias("order"), "company_id")).alias("_best")))
    known = best.select(*[F.col(c).alias(f"_k{c}") for c in ("_name", "_city", "_state")], "candidates", "_best.company_id", (-F.col("_best.order")).alias("fit"))
    same = [F.col(c).eqNullSafe(F.col(f"_k{c}")) for c in ("_city", "_state")]
    linked = rows.join(known, [F.col("_name") == F.col("_k_name"), *same], "left")
    return linked.select("job_id", "company_name", "location", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "company_id", "fit")
