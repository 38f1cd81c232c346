"""Nearest company names for posting names that match no company.

Two names within two edits of each other have a text in common that deleting at most two characters
from either gives. Names are therefore matched by hashes of all texts that such deletions give, an
equi-join, and only those pairs are compared in full. Long names would give very many such texts;
they are matched by thirds instead, one of which two edits must leave whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hirelake.functions.text import norm_name
from hirelake.plans.quality import unmatched_company_names

#: Pairs whose shorter name has up to this many characters are found by deletions, others by thirds.
LONG = 48


def _deletions() -> Column:
    """Hashes of ``name`` and of all texts that deleting one or two characters from it gives.

    ``_once`` holds the texts without one character and where it was; the second one is taken from there on.
    """
    again = "if(x.i > length(x.s), array(), transform(sequence(x.i, length(x.s)), j -> concat(left(x.s, j - 1), substring(x.s, j + 1))))"
    texts = F.expr(f"concat(array(name), _once.s, flatten(transform(_once, x -> {again})))")
    return F.transform(F.array_distinct(texts), lambda s: F.xxhash64(s))


def _thirds(shifted: bool) -> Column:
    """Hashes of the thirds of ``name``; if ``shifted``, of all its texts that could be a third of a name two edits away."""
    lengths = "sequence(length(name) - 2, length(name) + 2)" if shifted else "array(length(name))"
    shifts = "sequence(-2, 2)" if shifted else "array(0)"
    third = f"transform({shifts}, d -> xxhash64(n, k, substring(name, greatest(1, k * (n div 3) + 1 + d), if(k = 2, n - 2 * (n div 3), n div 3))))"
    return F.array_distinct(F.expr(f"flatten(transform({lengths}, n -> flatten(transform(sequence(0, 2), k -> {third}))))"))


def _signed(names: DataFrame, shifted: bool) -> DataFrame:
    """One row per name and hash. Lengths differ by two at most, so names near the limit get both kinds."""
    size = F.length("name")
    none = F.array().cast("array<bigint>")
    names = names.select("name", F.expr(f"if(name = '' or length(name) > {LONG + 2}, array(), transform(sequence(1, length(name)), "
                                        "i -> struct(i, concat(left(name, i - 1), substring(name, i + 1)) as s)))").alias("_once"))
    hashes = F.concat(F.when(size <= LONG + 2, _deletions()).otherwise(none), F.when(size > LONG, _thirds(shifted)).otherwise(none))
    return names.select("name", F.explode(hashes).alias("_hash"))


def company_name_suggestions(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """(company, suggestion, distance, cnt): the nearest company names of each unmatched posting name.

    Names are compared lower-cased and without surrounding spaces. The distance is the number of
    characters to insert, delete or replace; names that have none within 2 are left out, and all
    names at the smallest distance are kept. ``cnt`` is the number of posting rows with the name.
    """
    unmatched = unmatched_company_names(postings, companies).where("company is not null")
    known = companies.select(norm_name("name").alias("name")).dropna().distinct()
    asked = _signed(unmatched.select(F.col("company").alias("name")), shifted=True).withColumnRenamed("name", "company")
    # A name gives up to about 1,300 hashes, which the planner doesn't foresee: it must not broadcast them.
    offered = _signed(known, shifted=False).withColumnRenamed("name", "suggestion").hint("merge")
    pairs = asked.join(offered, "_hash")
    distance = F.levenshtein("company", "suggestion", 2)
    near = pairs.select("company", "suggestion", distance.alias("distance")).where("distance between 1 and 2").distinct()
    least = F.min("distance").over(Window.partitionBy("company"))
    best = near.withColumn("_least", least).where("distance = _least").drop("_least")
    return best.join(unmatched, "company").select("company", "suggestion", "distance", "cnt")
