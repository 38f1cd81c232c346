"""Full-text search over postings: a stored word index, and rankings answered from it.

The index has a row for each word of each posting, sorted by word, so a search reads the row groups of
its own words and no description. Scores are Okapi BM25: rare words count more, repeated ones
ever less, and long postings need more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hirelake.sources.tables import NewVersions, ensure_database

#: How fast repeats of a word saturate, and how much a posting's length counts.
SATURATION, LENGTH = 1.2, 0.75
#: Rows of the word index that one task sorts, and one file holds.
PART_ROWS = 2_000_000


def _words(text: Column) -> Column:
    """Runs of letters and digits of any script, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.lower(w))


def _counted(words: Column) -> Column:
    """Each different word of an array with its number of occurrences, from the places where the sorted words change."""
    def runs(w: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: (i == 0) | (F.get(w, i) != F.get(w, i - 1)))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda i, k: F.struct(
            F.get(w, i).alias("word"), (F.coalesce(F.get(s, k + 1), F.size(w)) - i).cast("long").alias("times"))))[0]

    # Inside transform, the sorted array is made once and not again for every place.
    return F.when(F.size(words) > 0, F.transform(F.array(F.sort_array(words)), runs)[0])


def store_index(postings: DataFrame, database: str, name: str = "posting_search") -> None:
    """Store the tables ``{name}_documents`` and ``{name}_words`` for the distinct (job_id, title, description) of ``postings``."""
    ensure_database(postings.sparkSession, database)
    new = NewVersions(postings.sparkSession, database)
    documents, words, texts = f"{name}_documents", f"{name}_words", f"_{name}_texts"
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    distinct = postings.select("job_id", "title", "description").distinct()
    # Stored first: ids are given out as rows come, and must be the same in both tables.
    found = F.transform(F.array(_words(text)), lambda w: F.struct(F.size(w).alias("length"), _counted(w).alias("counts")))[0]
    new.write(distinct.select(F.monotonically_increasing_id().alias("document"), "job_id", "title", found.alias("_")).select("document", "job_id", "title", "_.*"), texts)
    new.write(new[texts].select("document", "job_id", "title", "length"), documents)
    # A document's words are counted in its own row; only the sort sees rows of several documents.
    rows = new[texts].agg(F.sum(F.size("counts"))).first()[0] or 0
    counts = new[texts].select("document", "length", F.explode("counts").alias("_")).select("_.word", "document", "length", "_.times")
    new.write(counts.repartitionByRange(rows // PART_ROWS + 1, "word", "document").sortWithinPartitions("word", "document"), words)
    new.publish(documents, words)
    new.discard(texts)


def search(spark: SparkSession, texts: list[str], database: str, name: str = "posting_search", k: int = 10) -> DataFrame:
    """(search, rank, job_id, title, score): the ``k`` postings that best match each of ``texts``.

    A posting needs one of the words. Equal scores go by id, then title. Only postings that can be
    among the first ``k`` are looked up by number.
    """
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search string").select("search", F.explode(F.array_distinct(_words(F.col("search")))).alias("word"))
    wanted = sorted({r.word for r in asked.collect()})
    documents = spark.table(f"`{database}`.`{name}_documents`")
    totals = documents.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    found = spark.table(f"`{database}`.`{name}_words`").where(F.col("word").isin(wanted))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.ln(1 + (F.lit(totals.n) - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    terms = F.broadcast(asked.join(holding, "word").select("word", "search", rarity.alias("rarity")))  # a row per word asked for
    size = SATURATION * (1 - LENGTH + LENGTH * F.col("length") / F.lit(totals.mean or 1.0))
    scored = (found.join(terms, "word").groupBy("search", "document")
              .agg(F.sum(F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + size)).alias("score")))
    near = scored.withColumn("_place", F.rank().over(Window.partitionBy("search").orderBy(F.desc("score")))).where(F.col("_place") <= k)
    order = [F.desc("score"), F.col("job_id").asc_nulls_last(), F.col("title").asc_nulls_last()]
    ranked = near.join(documents, "document").withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("search", "rank", "job_id", "title", "score")
