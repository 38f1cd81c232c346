"""Rebuild every stored table from the export files, and refresh the dashboard tables.

``rebuild_all_tables`` is one rerunnable run: it ensures the database
exists, marks the CSV export lines with their records once into a staging
table (each load then parses only its own kind's records from it) and checks
the JSON export lines once into a staging table of documents (each written
table cuts the lineage, so a lost executor recomputes from the stage, not
from the raw lines), then replaces the 13 tables whole, plus the quarantine
of malformed JSON lines and the per-file load audit. Every step overwrites,
so a rerun, or a restart after a stop part-way, gives the same tables.
Writes that do not depend on each other are submitted together as
concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelake import schemas
from hirelake.plans import kpis
from hirelake.sources import json_docs
from hirelake.sources.audit import load_audit_from
from hirelake.sources.csv_loaders import POSITIONAL, load_positional, load_postings, positional_from_records, postings_from_records
from hirelake.sources.csv_records import parsed_from_marks, record_counts_from_marks, record_marks
from hirelake.sources.files import number_lines, read_export_documents, read_export_lines, text_scan
from hirelake.sources.tables import (
    CatalogTables, NewVersions, TableSet, ensure_database, lowercase_columns, replace_table, stored_as,
)

DEFAULT_DATABASE = "hirelake"

LANDING_TABLES = ["companies_json", "company_industries_json", "company_specialities_json",
                  "job_industries_json"]
REBUILT_TABLES = ["job_postings", "benefits", "employee_counts", "job_skills", *LANDING_TABLES,
                  "companies", "company_industries", "company_specialities", "job_industries", "industries"]
QUARANTINE_TABLE = "json_rejected_lines"

# The join key of each typed table, for bucketed storage. A bucketed scan has no shuffle, so
# AQE cannot split a hot bucket: headcount snapshots, where one company keeps adding rows,
# stay unbucketed and are pre-aggregated per (company, headcount) by the queries instead.
BUCKET_KEYS = {
    "job_postings": "job_id", "job_industries": "job_id", "job_skills": "job_id", "benefits": "job_id",
    "companies": "company_id", "company_industries": "company_id", "company_specialities": "company_id",
}
AUDIT_TABLE = "load_audit"

DASHBOARD = {
    "kpi_top_titles": lambda t: kpis.kpi_top_titles(t["job_postings"], t["job_industries"]),
    "kpi_top_paid_titles": lambda t: kpis.kpi_top_paid_titles(t["job_postings"], t["job_industries"]),
    "kpi_postings_by_company_size": lambda t: kpis.kpi_postings_by_company_size(
        t["employee_counts"], t["companies"], t["job_postings"]),
    "kpi_postings_by_industry": lambda t: kpis.kpi_postings_by_industry(t["job_postings"], t["job_industries"]),
    "kpi_postings_by_work_type": lambda t: kpis.kpi_postings_by_work_type(t["job_postings"]),
}


def run_concurrently(tasks, workers: int = 8) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def _row_counts(spark: SparkSession, database: str, names, label: str) -> DataFrame:
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias(label), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_all_tables(spark: SparkSession, base_path: str, database: str = DEFAULT_DATABASE,
                       buckets: int | None = None) -> DataFrame:
    """Load the export line tables under ``base_path`` (``csv_exports``, ``json_exports``) into ``database``.

    Returns (table_name, row_count) for the 13 tables.
    """
    exports = TableSet(spark, base_path)
    return rebuild_from_lines(spark, exports["csv_exports"], exports["json_exports"], database, buckets)


def rebuild_from_files(spark: SparkSession, base_path: str, database: str = DEFAULT_DATABASE,
                       buckets: int | None = None, json_layout: str = "lines") -> DataFrame:
    """Load the raw export files (CSV and JSON) of ``base_path`` into ``database``.

    They lie in folders named for their kind (``benefits/2024.csv``) or, named for it themselves,
    directly in ``base_path`` (``benefits.csv``).
    ``json_layout`` is ``"lines"`` (one document per line) or ``"file"`` (one
    document per file, e.g. a pretty-printed array).
    """
    if json_layout == "lines":
        json_lines = read_export_lines(spark, base_path, "json")
    elif json_layout == "file":
        json_lines = read_export_documents(spark, base_path, "json")
    else:
        raise ValueError(f"json_layout must be 'lines' or 'file', not {json_layout!r}")
    return rebuild_from_lines(spark, read_export_lines(spark, base_path, "csv"), json_lines, database, buckets)


def load_file(spark: SparkSession, path: str, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the rows of one export file (or of all that ``path`` matches) as ``table``, and return them.

    The rows replace those of an earlier table, which stays if the load fails.
    """
    lines = number_lines(text_scan(spark.read, path, F.concat_ws("/", F.lit(table), F.col("_metadata.file_name"))))
    if table == "job_postings":
        rows = load_postings(lines)
    elif table in POSITIONAL:
        rows = load_positional(lines, table, POSITIONAL[table])
    elif table in json_docs.CLEANERS:
        rows = json_docs.CLEANERS[table](json_docs.landing_table(lines, table))
    else:
        raise ValueError(f"no export file holds {table!r}; choose from {', '.join(schemas.EXPORT_KINDS)}")
    return stored_as(rows, database, table)


def rebuild_from_lines(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame,
                       database: str = DEFAULT_DATABASE, buckets: int | None = None) -> DataFrame:
    """Replace the 13 tables of ``database`` from CSV and JSON export lines ``(file_name, line_no, line)``.

    With ``buckets``, the typed tables are stored bucketed on their join key
    (``job_id`` or ``company_id``, ``BUCKET_KEYS``), so the dashboard joins
    over the stored tables need no shuffle of either side. Choose it so that
    a bucket of the largest table is a few hundred megabytes.
    """
    ensure_database(spark, database)
    new = NewVersions(spark, database)

    def store(df: DataFrame, name: str) -> None:
        key = BUCKET_KEYS.get(name)
        new.write(df, name, bucket_by=(key, buckets) if buckets and key else None)

    try:
        # Stage 1: mark CSV records and check JSON lines once.
        stages = ("_stage_csv_lines", "_stage_json_lines")
        run_concurrently([
            lambda: new.write(record_marks(csv_lines), stages[0]),
            lambda: new.write(json_docs.classify_lines(json_lines), stages[1]),
        ])
        marks, checked = (new[stage] for stage in stages)
        good = checked.where(F.col("ok"))
        csv_files = csv_lines.select("file_name").distinct()

        # Stage 2: typed CSV tables, JSON landing tables, quarantine, seeded dimension, load audit.
        run_concurrently(
            [lambda: store(postings_from_records(parsed_from_marks(marks, "job_postings"), files=csv_files),
                           "job_postings")]
            + [lambda k=k, sc=sc: store(positional_from_records(parsed_from_marks(marks, k), k, sc), k)
               for k, sc in POSITIONAL.items()]
            + [lambda k=k: new.write(good.where(F.col("kind") == k).select("data"), f"{k}_json")
               for k in json_docs.CLEANERS]
            + [lambda: new.write(checked.where(~F.col("ok")).select(
                   "file_name", "kind", "line_no", F.col("line").alias("raw_text")), QUARANTINE_TABLE),
               lambda: new.write(spark.createDataFrame(list(schemas.INDUSTRY_SEED), schemas.TYPED_TABLES["industries"]), "industries"),
               lambda: new.write(load_audit_from(record_counts_from_marks(marks), checked, csv_lines, json_lines), AUDIT_TABLE)])

        # Stage 3: clean tables from the landed documents.
        run_concurrently([lambda k=k, c=c: store(c(new[f"{k}_json"]), k) for k, c in json_docs.CLEANERS.items()])
    except Exception:
        new.discard(*new.written)
        raise

    # Every load has succeeded: the new versions take the tables' names.
    new.publish(*[name for name in new.written if name not in stages])
    new.discard(*stages)
    return _row_counts(spark, database, REBUILT_TABLES, "table_name")


def dashboard_refresh(spark: SparkSession, tables_dir: str | None, database: str = DEFAULT_DATABASE,
                      source_database: str | None = None) -> DataFrame:
    """Recompute the five dashboard results and store each in ``database`` under its name.

    Inputs come from the Parquet tables in ``tables_dir`` or, when it is None,
    from the tables stored in ``source_database`` (by default ``database``,
    as left by ``rebuild_all_tables``). Column names are stored lower-case.
    Empty inputs give empty, typed tables. Returns (kpi, row_count) read back
    from the stored tables.
    """
    ensure_database(spark, database)
    t = TableSet(spark, tables_dir) if tables_dir is not None else CatalogTables(spark, source_database or database)
    run_concurrently([lambda n=n, b=b: replace_table(lowercase_columns(b(t)), database, n)
                      for n, b in DASHBOARD.items()])
    return _row_counts(spark, database, list(DASHBOARD), "kpi")

