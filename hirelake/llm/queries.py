"""Named corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the tables as ``{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelake.llm import (decontaminate, license_scan, line_quality, near_duplicates, nearest_vectors, packing, phrase_dedup,
                          secret_scan, suffix_dedup, url_filter)
from hirelake.sources.tables import read_table


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the line rules."""
    return line_quality.line_quality(read_table(spark, tables_dir, "documents")).drop("clean_text")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates and the group's size."""
    return near_duplicates.duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 words."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by kind, how many look live, and its spans as text.

    ``spans`` lists kind:start:end by start, then kind; ``base_sha256`` is the digest of the same
    list for the kinds assign, access and hex alone.
    """
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    base = [p.kind for p in secret_scan.PATTERNS]
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_example"))


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the passage's place."""
    return decontaminate.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that are licence notices, with the licence and how well they match."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with its host, path, rule and verdict.

    A page counts as labelled through the document that its path names by number: good if that
    document has quality and isn't toxic.
    """
    labels = read_table(spark, tables_dir, "labels").where("quality is not null").groupBy(F.col("doc_id").alias("document")).agg(
        F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    document = F.expr("try_cast(nullif(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1), '') as bigint)")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", document.alias("document"))
    return url_filter.judge_urls(pages.join(labels, "document", "left"))


def passages_found_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur elsewhere too, with their place in each document."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a phrase of 20 words seen before, and a digest of the rest."""
    found = phrase_dedup.remove_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20, by inner product."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
